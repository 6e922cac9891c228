"""Association statistics of two-way count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chi_square(df: DataFrame, row: str, column: str) -> DataFrame:
    """One row (n, dof, chi_square, cramers_v) for the row-by-column table of `df`.

    Uses chi² = n * (sum over occupied cells of O² / (R C) - 1), which equals the sum of
    (O - E)² / E over every cell, empty ones included, without building the empty cells.
    Only the occupied-cell table (a few rows per label pair) is shuffled.
    """
    cells = df.groupBy(row, column).agg(F.count(F.lit(1)).alias("o"))
    with_totals = cells.withColumns({
        "r": F.sum("o").over(Window.partitionBy(row)),
        "c": F.sum("o").over(Window.partitionBy(column)),
    })
    summary = with_totals.agg(
        F.sum("o").alias("n"),
        F.count_distinct(row).alias("d"),
        F.count_distinct(column).alias("k"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("r").cast("double") * F.col("c"))).alias("s"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    dof = F.when(F.col("n").isNull(), F.lit(0)).otherwise((F.col("d") - 1) * (F.col("k") - 1)).cast("bigint")
    chi = F.when(F.col("n").isNull(), F.lit(0.0)).otherwise(F.col("n") * F.col("s") - F.col("n"))
    m = F.least(F.col("d") - 1, F.col("k") - 1)
    v = F.when(m > 0, F.sqrt(F.greatest(chi, F.lit(0.0)) / (F.col("n") * m)))
    return summary.select(n.alias("n"), dof.alias("dof"), chi.alias("chi_square"), v.alias("cramers_v"))
