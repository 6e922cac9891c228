"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """(group, name): HyperLogLog++ estimate of distinct non-null values per group.

    Each task keeps one fixed-size sketch per group and only sketches are shuffled.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def heavy_hitters(df: DataFrame, value: str, min_share: float) -> DataFrame:
    """(value, n) for values holding at least `min_share` of all rows (nulls ignored but counted in N).

    Counts are exact: the per-value count is a partial (map-side) aggregate, so each task
    ships one row per distinct value it saw and a dominant value costs one row per task.
    The threshold is a fraction of the table, so at most 1 / min_share values qualify.
    """
    per = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("total"))
    return (per.where(F.col(value).isNotNull())
            .join(F.broadcast(total), F.col("n") >= F.col("total") * F.lit(min_share))
            .select(value, F.col("n").cast("double").alias("n")))


def approx_quantiles(df: DataFrame, group: str, value: Column, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 100_000) -> DataFrame:
    """(group, names...) Greenwald-Khanna style quantile estimates per group (rank error 1/accuracy)."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(group).agg(q.alias("q"))
    return agg.select(group, *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])
