"""Data-quality checks: per-row rule failures and per-column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import TIME_PATTERN, parse_date, weekday_name
from crimelens.functions.geometry import in_viewport


def incident_rules(known_categories: Sequence[str], date: Column | None = None) -> list[tuple[str, Column]]:
    """(rule, failed) pairs; `failed` is true when the row breaks the rule, never null.

    `date` is the parsed incident date; pass a column computed once upstream so the
    date rules share one parse (default: parse `date_text` in each rule).
    """
    d = parse_date("date_text") if date is None else date
    t = F.col("time_text")
    return [
        ("category_missing", F.col("category").isNull()),
        ("category_unknown", F.col("category").isNotNull() & ~F.col("category").isin(*known_categories)),
        ("district_missing", F.col("district").isNull()),
        ("date_invalid", d.isNull()),
        ("time_invalid", ~F.coalesce(t.rlike(TIME_PATTERN), F.lit(False))),
        ("weekday_mismatch", d.isNotNull() & ~F.coalesce(F.col("day_of_week") == weekday_name(d), F.lit(False))),
        ("outside_viewport", ~in_viewport()),
    ]


def failed_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row fails (empty when it passes)."""
    return F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules]), lambda r: r.isNotNull())


def write_unsorted(df: DataFrame, path: str, column: str, values: int) -> None:
    """Write `df` partitioned by `column`, which has at most `values` values.

    Each task keeps a file open for every value. Otherwise Spark sorts a task's rows by `column`
    first, which holds them all in memory.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name, None)
    conf.set(name, values)
    try:
        df.write.partitionBy(column).parquet(path)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def split_by_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined): rows failing no rule, unchanged; and failing rows with a `rules` array."""
    tagged = df.withColumn("rules", failed_rules(df, rules))
    return (tagged.where(F.size("rules") == 0).drop("rules"), tagged.where(F.size("rules") > 0))


def rule_failures(df: DataFrame, rules: list[tuple[str, Column]], keys: Sequence[str]) -> DataFrame:
    """(keys..., rule): one row per input row and rule it fails, in one scan with no shuffle.

    Every row yields one slot per rule (the rule name when it fails, else null) and the
    null slots are filtered out, which keeps the scan, explode and filter in one
    generated-code stage.
    """
    slots = F.array(*[F.when(failed, F.lit(name)) for name, failed in rules])
    return df.select(*keys, F.explode(slots).alias("rule")).where(F.col("rule").isNotNull())


def column_profile(df: DataFrame) -> DataFrame:
    """(column_name, rows, nulls, distinct_values) per column, exact.

    Each column is profiled by its own branch: a parquet scan of that column alone, a
    partially aggregated count per value, then one summary row. The branches together
    read each column once, and no row is duplicated per column as a multi-column
    `count(DISTINCT ...)` would do.
    """
    branches = []
    for c in df.columns:
        per_value = df.select(F.col(c).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("k"))
        branches.append(per_value.agg(
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("k"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.count("v").alias("distinct_values"),
        ))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out
