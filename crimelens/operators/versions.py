"""Record versions: current rows, repeated rows and the audit of changed records.

An offense record (pd_id) may be filed several times; the version with the greatest
reported_at is current. Nearly every key has one version only, so rows are shuffled by key
first and reduced once, with a single sort, rather than also before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.presets import INCIDENT_COLUMNS


def current_versions(df: DataFrame, key: str = "pd_id", version: str = "reported_at") -> DataFrame:
    """One row per key: its row with the greatest `version`; file order never matters."""
    others = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return df.repartition(key).groupBy(key).agg(latest.alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in others])


def repeated_rows(df: DataFrame, columns=INCIDENT_COLUMNS, key=("pd_id", "reported_at")) -> DataFrame:
    """Distinct rows occurring at least twice, nulls equal to nulls, with their number of copies.

    Copies agree in `key`, which is never null: it is counted first, so that only rows
    whose key occurs again are compared as a whole.
    """
    again = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
    return df.join(again, list(key), "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def changed_records(df: DataFrame, key: str = "pd_id", version: str = "reported_at",
                    watched=("category", "resolution")) -> DataFrame:
    """Records whose watched columns differ (null-safe) between their first and latest versions."""
    payload = F.struct(*[F.col(c) for c in watched])
    agg = df.repartition(key).groupBy(key).agg(
        F.min(version).alias(f"first_{version}"),
        F.max(version).alias(f"last_{version}"),
        F.min_by(payload, F.col(version)).alias("first"),
        F.max_by(payload, F.col(version)).alias("last"),
    )
    differs = None
    for c in watched:
        d = ~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}"))
        differs = d if differs is None else differs | d
    out = agg.where((F.col(f"first_{version}") < F.col(f"last_{version}")) & differs)
    cols = [key, f"first_{version}", f"last_{version}"]
    for c in watched:
        cols += [F.col(f"first.{c}").alias(f"first_{c}"), F.col(f"last.{c}").alias(f"last_{c}")]
    return out.select(*cols)


def write_keyed_table(df: DataFrame, path: str, key: str = "pd_id", buckets: int | None = None) -> None:
    """Write `df` as parquet hash-partitioned and sorted by `key`.

    Each output file holds one hash range of keys in key order, so a reader can join or
    look up by key without re-sorting the whole table. Without `buckets` the file count
    follows the session's shuffle partitioning (and an aggregate already partitioned by
    `key` is not shuffled again).
    """
    parts = df.repartition(key) if buckets is None else df.repartition(buckets, key)
    parts.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
