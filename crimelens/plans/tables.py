"""Input bundle shared by the analyses, and the decorator that accepts a folder or a bundle."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crimelens.sources.geojson import boundaries_from_features
from crimelens.sources.tables import category_set, crosstab_columns, in_category_sets, read_incidents, read_table


class Tables:
    """Lazily loaded input tables of one data folder, or DataFrames given directly."""

    def __init__(self, spark: SparkSession, folder: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames)

    def _get(self, name: str, load: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no {name} table given")
            self._frames[name] = load()
        return self._frames[name]

    @property
    def incidents(self) -> DataFrame:
        return self._get("incidents", lambda: read_incidents(self.spark, self.folder))

    @property
    def category_sets(self) -> DataFrame:
        return self._get("category_sets", lambda: read_table(self.spark, self.folder, "category_sets"))

    @property
    def neighborhoods(self) -> DataFrame:
        return self._get("neighborhoods", lambda: read_table(self.spark, self.folder, "neighborhoods"))

    @property
    def report_lines(self) -> DataFrame:
        return self._get("report_lines", lambda: read_table(self.spark, self.folder, "report_lines"))

    @property
    def boundaries(self) -> DataFrame:
        return self._get("boundaries", lambda: boundaries_from_features(self.neighborhoods))

    @property
    def calendar_counts(self) -> DataFrame | None:
        """Counts by calendar part and category, if they were made beforehand."""
        return self._frames.get("calendar_counts")

    @property
    def placed_incidents(self) -> DataFrame | None:
        """Located incidents with the neighborhoods containing them, if they were matched beforehand."""
        return self._frames.get("placed_incidents")

    def within(self, df: DataFrame, *set_names: str) -> DataFrame:
        """Rows of `df` whose category is in the named sets; all rows if none is named."""
        return in_category_sets(df, self.category_sets, set_names) if set_names else df

    def labels(self, *set_names: str) -> list[str]:
        """Category labels of the named sets, in set order."""
        return category_set(self.category_sets, set_names)

    def crosstab(self, set_name: str = "CROSSTAB") -> list[tuple[str, str]]:
        return crosstab_columns(self.category_sets, set_name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, **merged)


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an analysis of `Tables` also be called as `fn(spark, folder, **options)`."""

    @functools.wraps(fn)
    def run(source, folder: str | None = None, **options):
        tables = source if isinstance(source, Tables) else Tables(source, folder)
        return fn(tables, **options)

    return run
