"""Daily forecasts per group: its yearly level, shaped by the kind of day.

Weekdays differ, and the first of a month stands for all days of it that nobody remembered.
These shapes are learned from all groups together, since a single one has too few records
a day to tell shape from noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 52 whole weeks, so that every weekday occurs equally often.
LEVEL_DAYS = 364
# Records of an average kind of day that the shape of a kind starts from.
PRIOR_RECORDS = 50


def day_kind(day: str = "day") -> Column:
    """0 on the first of a month, else the weekday from 1 (Sunday) to 7."""
    return F.when(F.dayofmonth(day) == 1, F.lit(0)).otherwise(F.dayofweek(day))


def expected_daily(past: DataFrame, start: Column, days: int, group: str = "district") -> DataFrame:
    """(group, day, expected) for `days` days from `start`, for every group in `past` (group, day, n).

    `past` holds the records known before `start`, at most one row per group and day.
    """
    recent = F.col("day") >= F.date_sub(start, LEVEL_DAYS)
    levels = past.groupBy(group).agg((F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / LEVEL_DAYS).alias("level"))

    calendar = past.sparkSession.range(1).select(F.explode(F.sequence(F.date_sub(start, LEVEL_DAYS), F.date_sub(start, 1))).alias("day"))
    daily = calendar.join(past.where(recent).groupBy("day").agg(F.sum("n").alias("n")), "day", "left").fillna(0, ["n"])
    kinds = daily.groupBy(day_kind().alias("kind")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"))
    everything = F.struct(F.sum("n").alias("n"), F.sum("days").alias("days"))
    shapes = kinds.agg(everything.alias("all"), F.collect_list(F.struct("kind", "n", "days")).alias("kinds")).select("all", F.inline("kinds"))
    usual = F.col("all.n") * F.col("days") / F.col("all.days")
    shapes = shapes.select("kind", ((F.col("n") + PRIOR_RECORDS) / (usual + PRIOR_RECORDS)).alias("shape"))

    ahead = levels.select(group, "level", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
    return ahead.join(shapes, day_kind() == F.col("kind")).select(group, "day", (F.col("level") * F.col("shape")).alias("expected"))
