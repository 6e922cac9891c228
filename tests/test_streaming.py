"""Streaming jobs: batches arriving over time, stop and resume from the checkpoint, replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from crimelens.sources.extracts import parse_extract_lines
from crimelens.streaming import jobs
from tests.test_semantics import SCHEMA, incident


def test_counts_resume_without_double_counting(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    first = [incident(101), incident(102, category=None), incident(103)]
    second = [incident(201), incident(202, category="THEFT")]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    # stream the files of one sub-folder at a time, as they would land
    def run():
        return jobs.stream_category_counts(spark, None, output=out, checkpoint=ckpt,
                                           source=os.path.join(landing, "*"))
    got = {r["category"]: r["n"] for r in run().collect()}
    assert got == {"ASSAULT": 2, None: 1}
    again = {r["category"]: r["n"] for r in run().collect()}
    assert again == got
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    got = {r["category"]: r["n"] for r in run().collect()}
    assert got == {"ASSAULT": 3, None: 1, "THEFT": 1}


def test_merge_ignores_older_versions_arriving_later(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    new = dt.datetime(2016, 1, 1)
    old = dt.datetime(2015, 1, 1)
    spark.createDataFrame([incident(101, resolution="ARREST, BOOKED", at=new), incident(102, at=old)],
                          SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "a"))
    def run():
        return jobs.merge_incident_updates(spark, None, output=out, checkpoint=ckpt,
                                           source=os.path.join(landing, "*"))
    run()
    spark.createDataFrame([incident(101, resolution="NONE", at=old), incident(102, resolution=None, at=new),
                           incident(103, at=old)], SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "b"))
    got = {r["pd_id"]: (r["resolution"], r["reported_at"]) for r in run().collect()}
    assert got == {101: ("ARREST, BOOKED", new), 102: (None, new), 103: ("NONE", old)}
    assert {r["pd_id"] for r in run().collect()} == {101, 102, 103}


def test_daily_windows_count_every_row(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    days = [dt.datetime(2015, 1, 1, 23, 59), dt.datetime(2015, 1, 2, 0, 0), dt.datetime(2015, 1, 2, 12)]
    spark.createDataFrame([incident(100 + i, at=d) for i, d in enumerate(days)], SCHEMA) \
        .coalesce(1).write.parquet(os.path.join(landing, "a"))
    spark.createDataFrame([incident(200, at=dt.datetime(2015, 1, 5)), incident(201, district=None,
                                                                              at=dt.datetime(2015, 1, 5))],
                          SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "b"))
    got = jobs.stream_daily_district_counts(spark, None, output=out, checkpoint=ckpt,
                                            source=os.path.join(landing, "*"))
    assert sorted(((r["day"], r["district"], r["n"]) for r in got.collect()), key=repr) == sorted([
        (dt.date(2015, 1, 1), "NORTH", 1), (dt.date(2015, 1, 2), "NORTH", 2),
        (dt.date(2015, 1, 5), None, 1), (dt.date(2015, 1, 5), "NORTH", 1)], key=repr)


def test_ingest_waits_for_a_header_that_arrives_later(spark, scratch, small_dir):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    lines = spark.read.parquet(os.path.join(small_dir, "report_lines.parquet"))
    data = lines.where("line_no > 1")
    heads = lines.where("line_no = 1")
    data.coalesce(1).write.parquet(os.path.join(landing, "a"))
    def run():
        return jobs.stream_ingest_extracts(spark, None, output=out, checkpoint=ckpt,
                                           source=os.path.join(landing, "*"))
    assert run().count() == 0
    heads.coalesce(1).write.parquet(os.path.join(landing, "b"))
    got = run()
    want, _ = parse_extract_lines(lines)
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)
    assert got.groupBy("file_name", "line_no").count().where(F.col("count") > 1).count() == 0


def test_changes_merge_into_growing_blocks(spark, scratch, monkeypatch):
    """Eleven batches, two blocks merged into one at a time; every third one brings back older versions."""
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    want = {}
    for i in range(11):
        at = dt.datetime(2015, 1, 1 + (i if i % 3 else 0), i)
        rows = [incident(101 + k, resolution=f"{i}", at=at) for k in (0, i % 4, 10 + i)]
        for row in {r[0]: r for r in rows}.values():
            want[row[0]] = max(want.get(row[0], (at, "")), (at, f"{i}"))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"{i:02d}"))
    merged = jobs.merge_incident_updates(spark, None, output=out, checkpoint=ckpt, source=os.path.join(landing, "*"), files_per_batch=1)
    assert {r["pd_id"]: (r["reported_at"], r["resolution"]) for r in merged.collect()} == want
    assert len(jobs._blocks(spark, out, 0, 11)) == 3
    assert len(os.listdir(os.path.join(out, "changes_8"))) == 1
