"""Readers: CSV round trip by header name, GeoJSON files, and a Python date parser agreeing with the native one."""

import collections
import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from crimelens.functions import parse_date
from crimelens.sources import read_geojson_file, read_incident_csv
from crimelens.sources.csv_files import records
from crimelens.sources.tables import read_incidents

HEADER = {"incident_num": "IncidntNum", "category": "Category", "descript": "Descript", "day_of_week": "DayOfWeek",
          "date_text": "Date", "time_text": "Time", "district": "PdDistrict", "resolution": "Resolution",
          "address": "Address", "x": "X", "y": "Y", "pd_id": "PdId"}


def test_csv_round_trip_keeps_text_and_binds_by_name(spark, small_dir, scratch):
    inc = read_incidents(spark, small_dir).drop("reported_at")
    out = os.path.join(scratch, "csv")
    # columns written in a different order than read, plus an extra column
    shuffled = inc.select(*[F.col(c).alias(HEADER[c]) for c in reversed(inc.columns)], F.lit("x").alias("Extra"))
    (shuffled.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_incident_csv(spark, out, multi_line=True)
    cols = [c for c in inc.columns]
    a = sorted(map(tuple, back.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, inc.select(*cols).na.replace("", None).collect()), key=repr)
    assert a == b


def test_geojson_file_reader(spark, scratch):
    coll = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"nhood": "A ", "rev": 2},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"nhood": "B"}, "geometry": None},
    ]}
    path = os.path.join(scratch, "n.geojson")
    with open(path, "w") as f:
        json.dump(coll, f)
    rows = read_geojson_file(spark, path).orderBy("nhood_id").collect()
    assert [(r["nhood_id"], r["neighborhood_name"]) for r in rows] == [(1, "A "), (2, "B")]
    assert rows[0]["polygons"] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]] and rows[1]["polygons"] is None


def test_python_parser_agrees_with_native_parser(spark, small_dir):
    @udf("date")
    def strptime_date(text):
        try:
            return dt.datetime.strptime(text, "%m/%d/%Y").date()
        except (TypeError, ValueError):
            return None

    inc = read_incidents(spark, small_dir).where(F.col("date_text").rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"))
    diff = inc.where(~parse_date("date_text").eqNullSafe(strptime_date("date_text")))
    assert diff.count() == 0


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_files_with_line_breaks_are_read_in_parts(spark, scratch, end):
    """Records that reach over one or many parts come back whole. The rows are made up for the test."""
    rng = random.Random(7)
    texts = ["plain", 'a ""quoted"" word', "two" + end + "lines", "\n\n", "x" * 900 + "\n" + "y" * 900, "", " é ", "\rlone", "a,b"]
    for name in "ab":
        rows = [f'{i},"{rng.choice(texts)}",{name}' for i in range(400)] + ["IncidntNum,Descript,Category"]
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(end.join(['IncidntNum,Descript,Category', *rows, ""]))
    whole = spark.read.csv(scratch, header=True, escape='"', multiLine=True)
    want = collections.Counter((r[0] if r[0].isdigit() else None, r[1], r[2]) for r in whole.collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        found = read_incident_csv(spark, scratch, multi_line=True)
        assert records(spark, scratch).rdd.getNumPartitions() > 100
        got = collections.Counter((r[0] if r[0] is None else str(r[0]), r[1], r[2]) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(got.values()) == 802 and got == want
