"""Waiting times, past states, hot spots and stored totals against reference SQL and hand-made rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from crimelens.operators import rollups
from crimelens.operators.concentration import concentrated, tail
from crimelens.operators.survival import event_shares
from crimelens.plans import histories, maps, operations
from crimelens.plans.tables import Tables
from tests.helpers import duck, rows_of, sql_rows

CASES = {
    "resolution_time_by_category": (histories.resolution_time_by_category, histories.RESOLUTION_TIME_BY_CATEGORY_SQL),
    "month_end_arrest_status": (histories.month_end_arrest_status, histories.MONTH_END_ARREST_STATUS_SQL),
    "significant_hot_spots": (maps.significant_hot_spots, maps.SIGNIFICANT_HOT_SPOTS_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    got, want = fn(spark, folder), duck(folder).sql(sql)
    assert got.columns == want.columns
    assert rows_of(got) == sql_rows(duck(folder), sql)


def test_open_cases_count_while_they_are_observed(spark):
    cases = [("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 3, True), ("a", 9, False), ("b", 5, False), (None, 0, True)]
    found = event_shares(spark.createDataFrame(cases, "kind string, days int, arrested boolean"), "kind", "days", "arrested").collect()
    assert {tuple(r)[:4]: r["share"] for r in found} == pytest.approx({("a", 1, 5, 1): 1 / 5, ("a", 3, 3, 2): 1 - 4 / 5 * 1 / 3, (None, 0, 1, 1): 1.0})


def test_planted_clusters_stand_out(spark):
    assert tail([3, 10, 400], [1.5, 10.5, 100]).tolist() == pytest.approx(
        [1 - math.exp(-1.5) * (1 + 1.5 + 1.125), 1.0, sum(math.exp(k * math.log(100) - 100 - math.lgamma(k + 1)) for k in range(400, 600))])
    even = [(kind, x, 0, 10 + (x * 7 + i) % 4) for i, kind in enumerate("abc") for x in range(50)]
    columns = "kind string, x int, y int, n bigint"
    assert concentrated(spark.createDataFrame(even, columns), "kind", ["x", "y"]).count() == 0
    planted = [(k, x, y, 60 if (k, x) == ("b", 7) else n) for k, x, y, n in even]
    assert [tuple(r)[:4] for r in concentrated(spark.createDataFrame(planted, columns), "kind", ["x", "y"]).collect()] == [("b", 7, 0, 60)]
    assert concentrated(spark.createDataFrame([], columns), "kind", ["x", "y"]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_totals(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    exact = {r[:6]: r[6:] for r in duck(folder).sql(operations.INCIDENT_ROLLUP_SQL).fetchall()}
    found = {tuple(r)[:6]: tuple(r)[6:] for r in operations.incident_rollup(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for key, (n, *counts) in exact.items():
        assert found[key][0] == n and all(abs(a - b) <= max(2, 0.05 * b) for a, b in zip(found[key][1:], counts))
    tables = Tables(spark, folder)
    parts = tables.incidents.withColumn("part", F.pmod(F.xxhash64("pd_id", "reported_at"), F.lit(3)))
    for k in (2, 0, 1, 0):  # in any order, one load twice
        made = operations.incident_rollup(tables.replace(incidents=parts.where(F.col("part") == k).drop("part")), path=f"file://{scratch}/totals", load=str(k))
    assert {tuple(r)[:6]: tuple(r)[6:] for r in made.collect()} == found


def test_updates_equal_a_rebuild_beyond_the_sketches_size(spark, scratch):
    rows = spark.range(40_000).selectExpr("cast(id % 2 as string) AS kind", "id AS value")
    for name, parts in (("one", [rows]), ("many", [rows.where(f"value % 5 = {k}") for k in range(5)])):
        for k, part in enumerate(parts):
            rollups.add_rows(part, f"file://{scratch}/{name}", str(k), ["kind"], ["value"], precision=8)
    read = lambda name: rows_of(rollups.rollup(spark, f"file://{scratch}/{name}", ["kind"], ["value"], precision=8))
    assert read("one") == read("many")
