"""The daily extract load and address alerts against plain Python, reference SQL and hand-made rows."""

import csv
import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from crimelens.operators.bursts import bursts
from crimelens.plans import records
from crimelens.plans.tables import Tables
from crimelens.streaming import jobs, versioned
from tests.helpers import duck, rows_of, sql_rows
from tests.test_semantics import SCHEMA, incident

NAMES = {"IncidntNum": "incident_num", "Category": "category", "Descript": "descript", "DayOfWeek": "day_of_week", "Date": "date_text",
         "Time": "time_text", "PdDistrict": "district", "Resolution": "resolution", "Address": "address", "X": "x", "Y": "y", "PdId": "pd_id"}


def loaded(folder):
    """What the load should give, and the lines it should set aside."""
    con = duck(folder)
    columns = con.sql("SELECT * FROM incidents").columns
    known = {r[0]: r for r in con.sql(records.CURRENT_INCIDENTS_SQL).fetchall()}
    headers, latest, bad = {}, {}, set()
    for name, number, line in con.sql("SELECT file_name, line_no, line FROM report_lines ORDER BY line_no, file_name").fetchall():
        fields = next(csv.reader([line]), [])
        if number == 1:
            headers[name] = fields
            continue
        row = {NAMES[h]: v or None for h, v in zip(headers[name], fields) if h in NAMES}
        whole = len(fields) == len(headers[name]) and all(re.fullmatch("[0-9]+", row[c] or "") for c in ("incident_num", "pd_id"))
        if not whole or not all(row[c] is None or re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", row[c]) for c in ("x", "y")):
            bad |= {(name, number, line)} if line else set()
            continue
        row |= {c: int(row[c]) for c in ("pd_id", "incident_num")} | {c: row[c] and float(row[c]) for c in ("x", "y")}
        latest[row["pd_id"]] = max(latest.get(row["pd_id"], ("",)), (name, number, tuple(row.get(c) for c in columns)), key=lambda v: v[:2])
    return {k: v[-1] for k, v in latest.items()} | known, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_load(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    want, bad = loaded(folder)
    tables, path = Tables(spark, folder), f"file://{scratch}/offenses"
    half = F.crc32("file_name") % 2
    for part in (1, 0, 1):  # the later files first, and some twice
        found = records.load_new_extracts(tables.replace(report_lines=tables.report_lines.where(half == part)), path=path)
    assert {r["pd_id"]: tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert rows_of(found) == rows_of(records.load_new_extracts(tables))
    aside = spark.read.parquet(versioned.version_path(f"{path}/quarantine", 2)).collect()
    assert sorted(tuple(r)[:3] for r in aside) == sorted(bad)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_address_alerts_match_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert rows_of(jobs.stream_address_bursts(spark, folder)) == sql_rows(duck(folder), jobs.STREAM_ADDRESS_BURSTS_SQL)


def test_alerts_start_when_a_place_gets_busy(spark):
    hour = lambda h: dt.datetime(2015, 1, 1) + dt.timedelta(hours=h)
    times = {"a": [0, 1, 2, 3, 26, 27, 28], "b": [0, 0, 24], "c": [5, 5, 5, 200, 200, 200, 300, 400, 400, 400], "d": [23, 24, 47]}
    rows = spark.createDataFrame([(p, hour(h)) for p, some in times.items() for h in some], "place string, at timestamp_ntz")
    found = [tuple(r) for r in bursts(rows, "place", "at").orderBy("place", "alert_at").collect()]
    assert found == [("a", hour(2), 3), ("a", hour(28), 3), ("c", hour(5), 3), ("c", hour(400), 3)]


def test_finding_alerts_shuffles_events_once(spark):
    """A first shuffle by place and day, and one by place for what is left; null places and times raise no alert."""
    hour = lambda h: dt.datetime(2015, 1, 1) + dt.timedelta(hours=h)
    times = [("a", hour(h / 100)) for h in range(9000)] + [("a", None), (None, None), (None, hour(1))] * 3
    rows = spark.createDataFrame(times, "place string, at timestamp_ntz")
    assert [tuple(r) for r in bursts(rows, "place", "at").collect()] == [("a", hour(0.02), 3)]
    assert bursts(rows, "place", "at")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("hours", [5, 24, 30])
def test_alerts_of_random_times_match_a_plain_count(spark, hours):
    rng = random.Random(hours)
    start = dt.datetime(1969, 12, 20)
    rows = [(p, start + dt.timedelta(hours=rng.randrange(24 * days))) for p, days in (("quiet", 200), ("mixed", 40), ("busy", 9)) for _ in range(150)]
    want = []
    for place in ("quiet", "mixed", "busy"):
        times, was = [t for p, t in rows if p == place], False
        for t in sorted(set(times)):
            n = sum(t - dt.timedelta(hours=hours) < u <= t for u in times)
            want += [(place, t, n)] if n >= 3 and not was else []
            was = n >= 3
    found = bursts(spark.createDataFrame(rows, "place string, at timestamp_ntz"), "place", "at", hours=hours).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_late_rows_correct_alerts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    hour = lambda h: dt.datetime(2015, 1, 1) + dt.timedelta(hours=h)

    def run(name, rows):
        made = [incident(100 * k + 1, at=hour(h)) for k, h in rows]
        spark.createDataFrame(made, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        found = jobs.stream_address_bursts(spark, None, output=out, checkpoint=ckpt, source=os.path.join(landing, "*")).collect()
        return sorted((r["alert_at"], r["incidents"]) for r in found)

    assert run("a", [(1, 50), (2, 51)]) == []
    assert run("b", [(3, 52)]) == [(hour(52), 3)]
    assert run("c", [(4, 49)]) == [(hour(51), 3)]  # the alert was due earlier
    assert run("d", [(1, 10), (2, 10)]) == []  # two incidents had been filed before
