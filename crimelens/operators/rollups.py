"""Totals at every level of some dimensions, kept as summaries that new rows are added to.

A load writes one summary row for each combination of dimension values among its rows: their
number, and theta sketches of the values to be counted once. Reading adds up the loads, and
every coarser level follows from the finest. A union of theta sketches keeps the least hashes of
all rows, however they were dealt to loads, so totals after any number of loads equal
those of a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRECISION = 14  # 2**14 hashes a sketch: a standard error of 0.8 %, and none up to that many values


def summaries(rows: DataFrame, dimensions: list[str], distinct: list[str], precision: int = PRECISION) -> DataFrame:
    """(dimensions..., n, distinct...): the rows of each combination, and a sketch of each column's values."""
    return rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("n"), *[F.theta_sketch_agg(c, precision).alias(c) for c in distinct])


def add_rows(rows: DataFrame, path: str, load: str, dimensions: list[str], distinct: list[str], precision: int = PRECISION) -> None:
    """Store the summaries of one load's rows; loading the same rows again under the same name changes nothing."""
    summaries(rows, dimensions, distinct, precision).write.mode("overwrite").parquet(f"{path.rstrip('/')}/load={load}")


def rollup(spark: SparkSession, path: str, dimensions: list[str], distinct: list[str], precision: int = PRECISION) -> DataFrame:
    """(by_<dimension>..., dimensions..., n, distinct...): totals for every subset of the dimensions, estimates as numbers."""
    stored = spark.read.parquet(path).select(*dimensions, "n", *distinct)
    union = lambda c: F.theta_union_agg(c, precision)
    finest = stored.groupBy(*dimensions).agg(F.sum("n").alias("n"), *[union(c).alias(c) for c in distinct])
    levels = finest.cube(*dimensions).agg(*[(F.grouping(d) == 0).alias(f"by_{d}") for d in dimensions], F.sum("n").alias("n"),
                                          *[F.theta_sketch_estimate(union(c)).cast("double").alias(c) for c in distinct])
    return levels.select(*[f"by_{d}" for d in dimensions], *dimensions, "n", *distinct)
