"""Extract-line parsing against Python's csv module, on real lines and built odd lines."""

import csv
import os
import re

import pytest

from crimelens.sources.extracts import parse_extract_lines

NAMES = {"IncidntNum": "incident_num", "PdId": "pd_id", "Category": "category", "Descript": "descript",
         "DayOfWeek": "day_of_week", "Date": "date_text", "Time": "time_text", "PdDistrict": "district",
         "Resolution": "resolution", "Address": "address", "X": "x", "Y": "y"}
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
WELL = re.compile(r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*')


def brute_force(lines):
    headers = {f: next(csv.reader([l])) for f, n, l in lines if n == 1}
    out = {}
    for f, n, l in lines:
        if n == 1 or l == "" or f not in headers or not WELL.fullmatch(l):
            continue
        fields = next(csv.reader([l]))
        head = headers[f]
        if len(fields) != len(head):
            continue
        rec = {NAMES[h]: (v if v != "" else None) for h, v in zip(head, fields) if h in NAMES}
        if not all(rec.get(k) and INT.match(rec[k]) for k in ("incident_num", "pd_id")):
            continue
        if any(rec.get(k) is not None and not DEC.match(rec[k]) for k in ("x", "y")):
            continue
        for k in ("incident_num", "pd_id"):
            rec[k] = int(rec[k])
        for k in ("x", "y"):
            rec[k] = float(rec[k]) if rec.get(k) is not None else None
        out[(f, n)] = tuple(rec.get(c) for c in NAMES.values())
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_matches_csv_module(spark, data_root, scale):
    lines_df = spark.read.parquet(os.path.join(data_root, scale, "report_lines.parquet"))
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in lines_df.collect()]
    parsed, quarantine = parse_extract_lines(lines_df)
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in NAMES.values()) for r in parsed.collect()}
    want = brute_force(lines)
    assert got == want
    data_lines = sum(1 for f, n, l in lines if n > 1 and l != "")
    assert len(got) + quarantine.count() == data_lines


def test_odd_lines_bind_by_header(spark):
    # made-up extract files for the test
    h1 = "IncidntNum,Category,Descript,DayOfWeek,Date,Time,PdDistrict,Resolution,Address,X,Y,PdId"
    h2 = "PdId,IncidntNum,Category,Descript,DayOfWeek,Date,Time,PdDistrict,Resolution,Address,X,Y,Location"
    rows = [
        ("a.csv", 1, h1),
        ("a.csv", 2, '7,"DRUG, MISC","SAID ""HI""",Monday,1/5/2015,1:00,NORTH,"ARREST, BOOKED",X ST,-122.4,37.7,701'),
        ("a.csv", 3, '8,ASSAULT,"TRUNCATED,Monday'),
        ("a.csv", 4, ""),
        ("a.csv", 5, "9,ASSAULT,D,Monday,1/5/2015,1:00,,NONE,Y ST,N/A,37.7,901"),
        ("a.csv", 6, "10,ASSAULT,D,Monday,1/5/2015,1:00,,NONE,Y ST,,,1001"),
        ("b.csv", 1, h2),
        ("b.csv", 2, '1101,11,THEFT,D,Tuesday,1/6/2015,2:00,SOUTH,NONE,Z ST,-122.5,37.8,"(37.8, -122.5)"'),
        ("c.csv", 2, "12,THEFT,D,Tuesday,1/6/2015,2:00,SOUTH,NONE,Z ST,-122.5,37.8,1201"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed, quarantine = parse_extract_lines(df)
    got = {(r["file_name"], r["line_no"]): r for r in parsed.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 6), ("b.csv", 2)}
    r = got[("a.csv", 2)]
    assert (r["category"], r["descript"], r["resolution"], r["pd_id"]) == ("DRUG, MISC", 'SAID "HI"', "ARREST, BOOKED", 701)
    assert got[("a.csv", 6)]["x"] is None and got[("a.csv", 6)]["district"] is None
    assert (got[("b.csv", 2)]["pd_id"], got[("b.csv", 2)]["incident_num"]) == (1101, 11)
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert bad == {("a.csv", 3): "malformed csv", ("a.csv", 5): "bad X", ("c.csv", 2): "no header"}


def test_long_quoted_empty_first_and_stray_quotes(spark):
    # made-up lines for the test
    long = "A" * 100_000 + '""' * 20_000
    rows = [("a.csv", 1, "Category,IncidntNum,PdId,Descript"), ("a.csv", 2, ",7,701,D"), ("a.csv", 3, 'THEFT,8,801,6" PIPE'),
            ("a.csv", 4, f'THEFT,9,901,"{long}"'), ("a.csv", 5, 'THEFT,10,1001,"D"X'), ("a.csv", 6, ",,,")]
    parsed, quarantine = parse_extract_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    got = {r["line_no"]: (r["category"], r["pd_id"], r["descript"]) for r in parsed.collect()}
    assert got == {2: (None, 701, "D"), 3: ("THEFT", 801, '6" PIPE'), 4: ("THEFT", 901, "A" * 100_000 + '"' * 20_000)}
    assert {r["line_no"]: r["reason"] for r in quarantine.collect()} == {5: "malformed csv", 6: "bad IncidntNum"}
