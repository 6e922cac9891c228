"""Parquet tables of a data folder: incidents, report_lines, neighborhoods, category_sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.presets import INCIDENT_COLUMNS

# Up to this many labels a category set is listed in the query; a longer one is joined.
MAX_SET_SIZE = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder laid out as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The incident table with its 13 canonical columns, in order, every row as received."""
    return read_table(spark, folder, "incidents").select(*INCIDENT_COLUMNS)


def category_set(sets: DataFrame, names: str | Iterable[str]) -> list[str]:
    """Labels of one or more named sets, in set order, for use within expressions.

    The size is checked so an oversized table fails loudly instead of flooding the driver;
    to filter rows by sets of any size, use `in_category_sets`.
    """
    wanted = [names] if isinstance(names, str) else list(names)
    rows = (
        sets.where(F.col("set_name").isin(*wanted))
        .select("set_name", "position", "category")
        .distinct()
        .limit(MAX_SET_SIZE + 1)
        .collect()
    )
    if len(rows) > MAX_SET_SIZE:
        raise ValueError(f"category sets {wanted} hold more than {MAX_SET_SIZE} labels")
    rows.sort(key=lambda r: (wanted.index(r["set_name"]), r["position"]))
    labels: list[str] = []
    for r in rows:
        if r["category"] not in labels:
            labels.append(r["category"])
    return labels


def in_category_sets(df: DataFrame, sets: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows of `df` whose category is exactly a label of the named sets.

    Up to MAX_SET_SIZE labels become a list that is pushed into the scan; more are joined.
    """
    labels = sets.where(F.col("set_name").isin(*names) & F.col("category").isNotNull()).select("category").distinct()
    listed = [r["category"] for r in labels.limit(MAX_SET_SIZE + 1).collect()]
    if len(listed) > MAX_SET_SIZE:
        return df.join(labels, "category", "left_semi")
    return df.where(F.col("category").isin(*listed))


def crosstab_columns(sets: DataFrame, set_name: str = "CROSSTAB") -> list[tuple[str, str]]:
    """(column_name, category) pairs of a wide-table set, in position order."""
    rows = (
        sets.where(F.col("set_name") == set_name)
        .select("position", "column_name", "category")
        .distinct()
        .limit(MAX_SET_SIZE + 1)
        .collect()
    )
    if len(rows) > MAX_SET_SIZE:
        raise ValueError(f"set {set_name} holds more than {MAX_SET_SIZE} labels")
    return [(r["column_name"], r["category"]) for r in sorted(rows, key=lambda r: r["position"])]
