"""Outcome shares per group: counts, totals and ratios of an outcome label.

Totals come from a window over the small count table instead of a second
aggregate joined back, so the incident table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimelens.functions.outcomes import arrest_status, is_arrested


def outcome_shares(df: DataFrame, group: str, outcome: str) -> DataFrame:
    """(group, outcome, n, total, inverse_share, share) for every pair that occurs.

    Null groups are dropped; total is all rows of the group; inverse_share = total / n
    (at least 1) and share = n / total.
    """
    parts = df.where(F.col(group).isNotNull()).groupBy(group, outcome).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(group))
    return (
        parts.withColumn("total", total.cast("bigint"))
        .withColumn("inverse_share", F.col("total").cast("double") / F.col("n"))
        .withColumn("share", F.col("n").cast("double") / F.col("total"))
    )


def arrest_shares(df: DataFrame, group: str = "category") -> DataFrame:
    labelled = df.select(group, arrest_status("resolution").alias("arrest_status"))
    return outcome_shares(labelled, group, "arrest_status")


def arrest_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., rows, arrested, share) with nulls in the keys kept as groups."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_arrested("resolution")).alias("arrested"))
        .withColumn("share", F.col("arrested").cast("double") / F.col("rows"))
    )


def outcome_extremes(df: DataFrame, group: str = "category", k: int = 5) -> DataFrame:
    """(side, group, share, rank): the k groups with the greatest and the smallest arrest share.

    Ties break by group ascending; a share of 0 counts. Ranking runs over the per-group
    table (one row per distinct label).
    """
    shares = (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg((F.count_if(is_arrested("resolution")) / F.count(F.lit(1))).alias("share"))
    )
    most = shares.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("share"), F.asc(group))))
    least = shares.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("share"), F.asc(group))))
    def pick(t: DataFrame, side: str) -> DataFrame:
        return t.where(F.col("rank") <= k).select(
            F.lit(side).alias("side"), group, F.col("share").cast("double"), F.col("rank").cast("int"))

    return pick(most, "most").unionByName(pick(least, "least"))
