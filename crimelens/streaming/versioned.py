"""A table kept as one complete parquet snapshot per micro-batch.

Writing batch N's snapshot into its own folder and marking it complete last makes the
sink idempotent: a batch replayed after a failure rewrites the same folder from the
snapshot before it, so nothing is applied twice. Readers take the newest complete
snapshot. Listing goes through Hadoop's FileSystem API, so it works on any shared
storage the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v="
DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete snapshots under `path`, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), DONE)):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def version_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{PREFIX}{batch_id:020d}"


def latest_before(spark: SparkSession, path: str, batch_id: int | None = None) -> int | None:
    """Newest complete snapshot id, or the newest one older than `batch_id`."""
    ids = [v for v in committed_versions(spark, path) if batch_id is None or v < batch_id]
    return ids[-1] if ids else None


def read_snapshot(spark: SparkSession, path: str, schema, batch_id: int | None = None) -> DataFrame:
    """The newest complete snapshot (older than `batch_id` if given), or an empty table."""
    v = latest_before(spark, path, batch_id)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, v))


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write batch `batch_id`'s snapshot; a replay overwrites its own unfinished or finished copy."""
    df.write.mode("overwrite").parquet(version_path(path, batch_id))


def read_all_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Union of every complete per-batch folder (for append-only outputs), or of those `before` a batch."""
    ids = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(path, v) for v in ids])
