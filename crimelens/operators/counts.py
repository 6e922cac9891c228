"""Frequency tables, wide crosstabs, top-k and frequency tiers.

Counts follow one rule throughout: a frequency counts its *counted* key column, not
rows, so a group whose counted key is null appears with n = 0 while a null in any
other key counts normally. Every count is a hash aggregate with map-side partial
aggregation, so a dominant key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def only(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose `column` is exactly one of `values` (null never matches)."""
    return df.where(F.col(column).isin(*values))


def frequency(df: DataFrame, keys: Sequence[str], counted: str | None = None, name: str = "n") -> DataFrame:
    """One row per distinct key tuple that occurs, with `count(counted)`.

    `counted` defaults to the first key; pass "*" to count rows.
    """
    counted = keys[0] if counted is None else counted
    measure = F.count(F.lit(1)) if counted == "*" else F.count(F.col(counted))
    return df.groupBy(*keys).agg(measure.alias(name))


def crosstab(df: DataFrame, row: str, column: str, labels: Sequence[tuple[str, str]]) -> DataFrame:
    """Wide two-way table: one conditional count per (output name, label), 0 when absent.

    One scan and one partial/final aggregate; `count_if` gives 0 rather than the null a
    pivot would give for an empty cell.
    """
    counters = [F.count_if(F.col(column) == F.lit(label)).alias(name) for name, label in labels]
    return df.groupBy(row).agg(*counters).select(*[name for name, _ in labels], row)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """First k rows in a total order (planned as TakeOrderedAndProject, no global sort)."""
    return df.orderBy(*order).limit(k)


def ranked_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                  rank: str = "rank") -> DataFrame:
    """First k rows per partition key, ranked from 1 without ties.

    Spark plans the `rank <= k` filter as a window group limit that keeps only k rows
    per key in each task before the shuffle, so a heavy key costs k rows, not its size.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def frequency_tiers(df: DataFrame, key: str = "category", size: int = 10) -> DataFrame:
    """(key, n, rank, tier): rows per non-null key ranked by n descending then key ascending.

    The global ranking runs over the count table, whose size is the number of distinct
    labels, not the number of rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("tier", (F.floor((F.col("rank") - 1) / size) + 1).cast("int"))


def counts_by_value(df: DataFrame, alone: Mapping[str, Column], by_category: Mapping[str, Column],
                    category: str = "category") -> DataFrame:
    """(analysis, value, category, n): many frequency tables in one scan and one shuffle.

    Each entry names an analysis and what it counts: over all rows (`alone`, its category
    is null) or within each category. Values become text; n counts values, so a null has 0.
    """
    cell = lambda name, value, kind: F.struct(F.lit(name).alias("analysis"), value.cast("string").alias("value"),
                                              kind.cast("string").alias("category"))
    cells = [cell(name, value, F.lit(None)) for name, value in alone.items()]
    cells += [cell(name, value, F.col(category)) for name, value in by_category.items()]
    return frequency(df.select(F.inline(F.array(*cells))), ["analysis", "value", "category"], counted="value")
