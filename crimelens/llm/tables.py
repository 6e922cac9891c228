"""Small helpers that the operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crimelens.workspace import run_folder

BATCH = 1000
BATCH_BYTES = 1 << 26


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh shared folder and read it back.

    Later steps then start from files that every executor reaches: nothing before them
    runs again, whether several plans use the rows or an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_batch(df: DataFrame, columns: list[Column], fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Rows made from `columns` by `fn`, which turns an Arrow batch into new columns by name.

    Every column gets the type that `schema` declares, whatever a batch holds of it.
    """
    declared = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(declared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = fn(batch)
            yield pa.RecordBatch.from_arrays([_array(made[f.name], f.type) for f in fields], names=[f.name for f in fields])

    small_batches(df.sparkSession)
    return df.select(*columns).mapInArrow(run, declared)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of `BATCH` rows and `BATCH_BYTES`, unless the session asks for less: what executors hold is bounded by it."""
    for name, most in (("maxRecordsPerBatch", BATCH), ("maxBytesPerBatch", BATCH_BYTES)):
        name = f"spark.sql.execution.arrow.{name}"
        if not 0 < int(re.sub("[^0-9-]", "", spark.conf.get(name))) <= most:
            spark.conf.set(name, most)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder laid out as `<folder>/<name>.parquet`."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out(key: str) -> Column:
    """A fixed quarter of the rows, kept from training to measure models on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))
