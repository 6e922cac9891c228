"""The operations tables against their reference SQL, on clean and odd tables."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from crimelens.operators.near_repeats import near_repeats, neighbours
from crimelens.plans import operations as ops
from crimelens.plans import report
from crimelens.plans.tables import Tables

CASES = {
    "district_hour_arrest_shares": (ops.district_hour_arrest_shares, ops.DISTRICT_HOUR_ARREST_SHARES_SQL),
    "report_lag_by_category": (ops.report_lag_by_category, ops.REPORT_LAG_BY_CATEGORY_SQL),
    "period_comparison": (ops.period_comparison, ops.PERIOD_COMPARISON_SQL),
    "clean_incidents": (ops.clean_incidents, ops.CLEAN_INCIDENTS_SQL),
    "near_repeat_burglaries": (ops.near_repeat_burglaries, ops.NEAR_REPEAT_BURGLARIES_SQL),
    "extract_insight_report": (report.extract_insight_report, report.EXTRACT_INSIGHT_REPORT_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    for table in ("incidents", "report_lines"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    fn, sql = CASES[name]
    got, want = fn(spark, folder), con.sql(sql)
    assert got.columns == want.columns
    tidy = lambda rows: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)
    assert tidy(map(tuple, got.collect())) == tidy(want.fetchall())


def test_near_repeats_without_burglaries(spark, small_dir):
    tables = Tables(spark, small_dir)
    found = ops.near_repeat_burglaries(tables.replace(incidents=tables.incidents.where("false"))).collect()
    assert len(found) == 16 and {(r["pairs"], r["expected"], r["ratio"]) for r in found} == {(0, 0.0, None)}


def test_forecast_knows_only_the_past(spark, mid_dir):
    tables = Tables(spark, mid_dir)
    made = ops.daily_incident_forecast(tables).collect()
    last = max(r["day"] for r in made)
    start = last - dt.timedelta(27)
    assert {r["day"] for r in made} == {start + dt.timedelta(i) for i in range(28)}

    con = duckdb.connect()
    con.sql(f"CREATE VIEW incidents AS SELECT district, {ops.q.INCIDENT_DATE} AS day, reported_at FROM '{mid_dir}/incidents.parquet'")
    actual = dict(con.sql(f"SELECT (district, day), count(*) FROM incidents WHERE day >= DATE '{start}' AND district IS NOT NULL GROUP BY ALL").fetchall())
    level = dict(con.sql(f"""SELECT district, count_if(day >= DATE '{start}' - 364) / 364 FROM incidents
                             WHERE day < DATE '{start}' AND reported_at < DATE '{start}' AND district IS NOT NULL GROUP BY ALL""").fetchall())
    assert len(made) == 28 * len(level)
    assert all(r["actual"] == actual.get((r["district"], r["day"]), 0) for r in made)
    error = lambda guess: sum((guess(r) - r["actual"]) ** 2 for r in made)
    assert error(lambda r: r["expected"]) <= 1.1 * error(lambda r: level[r["district"]])

    day = f"to_date('{last}')"
    known = f"reported_at < date_sub({day}, 27)"
    again = ops.daily_incident_forecast(tables.replace(incidents=tables.incidents.where(
        f"{known} or date_text = date_format({day}, 'MM/dd/yyyy')"))).collect()
    expected = lambda rows: {(r["district"], r["day"]): round(r["expected"], 9) for r in rows}
    assert expected(again) == expected(made)


def test_extract_report_order_and_quarantine(spark, small_dir, scratch):
    made = report.extract_insight_report(spark, small_dir, path=f"{scratch}/report").collect()
    hours = [r["value"] for r in made if r["analysis"] == "hour" and r["value"] is not None]
    assert hours == sorted(hours, key=int)
    names = list(dict.fromkeys(r["value"] for r in made if r["analysis"] == "weekday"))
    assert names[:3] == ["Monday", "Tuesday", "Wednesday"]
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet").where("line_no > 1 and line <> ''").count()
    bad = spark.read.parquet(f"{scratch}/report/quarantine")
    assert bad.columns == ["file_name", "line_no", "line", "reason"]
    assert bad.count() + sum(r["n"] for r in made if r["analysis"] == "arrest") == lines


def test_near_pairs_meet_by_cell(spark):
    """Places 250 m apart in a row: each is near the next one only, and no plan compares all with all."""
    day = dt.date(2015, 3, 1)
    events = spark.createDataFrame([(-122.4 + i * 250 / 88_000, 37.75, day + dt.timedelta(i % 2 * 10)) for i in range(40)] * 2,
                                   "x double, y double, day date")
    made = near_repeats(events)
    assert "NestedLoop" not in made._jdf.queryExecution().executedPlan().toString()
    pairs = {(r["max_metres"], r["max_days"]): r["pairs"] for r in made.collect() if r["pairs"]}
    assert pairs == {(100, 7): 40, (300, 14): 39 * 4}


def test_no_points_are_broadcast_to_find_near_pairs(spark):
    """Even a small table of points may stand for many rows, so both sides of the join are shuffled."""
    points = spark.createDataFrame([(i, 1) for i in range(50)], "day int, n long")
    met = neighbours(points, [F.floor(F.col("day") / 10)])
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.count() == 50 + 10 * 9 // 2 * 5 + 4 * 100
