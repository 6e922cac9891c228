"""Edge cases of the counting, outcome and calendar rules on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimelens.functions import arrest_status, hour_of, parse_date, season, weekday_number
from crimelens.functions.geometry import grid_cell, in_viewport, point
from crimelens.operators import counts
from crimelens.plans import Tables, arrests, calendar, categories, maps
from crimelens.presets import INCIDENT_COLUMNS

SCHEMA = ("pd_id bigint, incident_num bigint, category string, descript string, day_of_week string, "
          "date_text string, time_text string, district string, resolution string, address string, "
          "x double, y double, reported_at timestamp_ntz")
T0 = dt.datetime(2015, 1, 1, 10, 0)


def incident(pd_id, category="ASSAULT", district="NORTH", resolution="NONE", date="1/5/2015",
             time="18:30", day="Monday", x=-122.41, y=37.77, address="1 Block of A ST", at=T0):
    return (pd_id, pd_id // 100, category, "made-up description", day, date, time, district, resolution,
            address, x, y, at)


@pytest.fixture
def odd_rows(spark):
    rows = [
        incident(101), incident(101),  # a repeated row
        incident(201, category=None, district=None, resolution=None),
        incident(301, category="assault ", resolution="none"),
        incident(401, category="DRUG/NARCOTIC", resolution="NOT PROSECUTED", x=-122.36, y=37.83),
        incident(501, category="DRUG/NARCOTIC", x=float("nan"), y=37.75),
        incident(601, category="DRUG/NARCOTIC", x=None, y=None),
        incident(701, category="PROSTITUTION", day="sunday", date="12/31/2016", time="7:05:09"),
        incident(801, category="PROSTITUTION", day=None, date="02/30/2015", time="25:00"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_counts_of_the_key_column_give_zero_for_null(spark, odd_rows):
    got = {r["category"]: r["n"] for r in counts.frequency(odd_rows, ["category"]).collect()}
    assert got[None] == 0 and got["ASSAULT"] == 2 and got["assault "] == 1


def test_arrest_status_is_exact_and_null_is_arrest(spark, odd_rows):
    got = {r["pd_id"]: r["arrest_status"] for r in
           odd_rows.select("pd_id", arrest_status().alias("arrest_status")).collect()}
    assert got[101] == "NOT ARRESTED" and got[201] == "ARRESTED" and got[301] == "ARRESTED"
    assert got[401] == "NOT ARRESTED"


def test_shares_are_total_over_part_and_part_over_total(spark, odd_rows):
    t = Tables(spark, incidents=odd_rows)
    rows = {(r["category"], r["arrest_status"]): r for r in arrests.arrest_shares(t).collect()}
    r = rows[("ASSAULT", "NOT ARRESTED")]
    assert (r["n"], r["total"], r["inverse_share"], r["share"]) == (2, 2, 1.0, 1.0)
    assert all(k[0] is not None for k in rows)


@pytest.mark.parametrize("text,expected", [
    ("1/5/2015", dt.date(2015, 1, 5)), ("01/05/2015", dt.date(2015, 1, 5)), ("2/29/2016", dt.date(2016, 2, 29)),
    ("02/30/2015", None), ("13/01/2011", None), ("2015-01-05", None), ("01/05/15", None), ("", None),
    ("N/A", None), (None, None), (" 1/5/2015", None),
])
def test_date_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_date("t").alias("d")).first()["d"]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("0:00", 0), ("7:05", 7), ("07:05:09", 7), ("23:59", 23), ("24:00", None), ("25:00", None),
    ("12:60", None), ("12:5", None), ("noon", None), (None, None),
])
def test_hour_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(hour_of("t").alias("h")).first()["h"]
    assert got == expected


@pytest.mark.parametrize("date,expected", [
    (dt.date(2015, 3, 20), "winter"), (dt.date(2015, 3, 21), "spring"), (dt.date(2016, 3, 20), "spring"),
    (dt.date(2015, 12, 31), "fall"), (dt.date(2015, 1, 1), "winter"), (None, None),
])
def test_season_boundaries(spark, date, expected):
    got = spark.createDataFrame([(date,)], "d date").select(season("d").alias("s")).first()["s"]
    assert got == expected


def test_weekday_number_catches_everything_else_as_seven(spark):
    names = ["Monday", "Saturday", "Sunday", "sunday", "Mon", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r["w"] for r in df.select(weekday_number("n").alias("w")).collect()] == [1, 6, 7, 7, 7, 7]


def test_crosstab_gives_zero_not_null(spark, odd_rows):
    wide = counts.crosstab(odd_rows.where(F.col("district").isNotNull()), "district", "category",
                           [("drug", "DRUG/NARCOTIC"), ("theft", "LARCENY/THEFT")]).first()
    assert wide["theft"] == 0 and wide["drug"] == 3


def test_grid_edges_fall_in_last_cells_and_nan_is_outside(spark, odd_rows):
    inside = odd_rows.where(in_viewport())
    cells = {r["pd_id"]: (r["cell_x"], r["cell_y"]) for r in inside.select("pd_id", *grid_cell()).collect()}
    assert cells[401] == (31, 25)
    assert 501 not in cells and 601 not in cells


def test_point_is_null_for_nan_and_labelled(spark, odd_rows):
    df = odd_rows.select("pd_id", point())
    got = {r["pd_id"]: r["point"] for r in df.collect()}
    assert got[501] is None and got[601] is None and got[101]["x"] == -122.41
    assert df.schema["point"].metadata["crs"] == "EPSG:4326"


def test_top_categories_breaks_ties_by_name_and_puts_null_last(spark):
    rows = [incident(i * 100 + 1, category=c) for i, c in enumerate(["B", "A", "C", "C", None, None])]
    t = Tables(spark, incidents=spark.createDataFrame(rows, SCHEMA))
    got = [(r["category"], r["n"]) for r in categories.top_categories(t, k=4).collect()]
    assert got == [("C", 2), ("A", 1), ("B", 1), (None, 0)]


def test_calendar_features_replace_date_text_in_place(spark, odd_rows):
    df = calendar.calendar_features(Tables(spark, incidents=odd_rows))
    assert df.columns[:6] == list(INCIDENT_COLUMNS[:5]) + ["incident_date"]
    row = {r["pd_id"]: r for r in df.collect()}[701]
    assert (row["year"], row["month"], row["day_of_month"], row["day_of_year"], row["hour"], row["season"]) == \
        (2016, 12, 31, 366, 7, "fall")


def test_strict_calendar_refuses_bad_dates(spark, odd_rows):
    good = odd_rows.where(F.col("pd_id") != 801)
    assert calendar.strict_calendar_features(Tables(spark, incidents=good)).count() == good.count()
    with pytest.raises(Exception, match="unparseable incident date"):
        calendar.strict_calendar_features(Tables(spark, incidents=odd_rows)).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_or_time_zone(spark, small_dir, ansi):
    before = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        a = sorted(map(tuple, calendar.hour_all(spark, small_dir).collect()), key=repr)
        b = sorted(map(tuple, maps.drug_overlay(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    assert a == sorted(map(tuple, calendar.hour_all(spark, small_dir).collect()), key=repr)
    assert b == sorted(map(tuple, maps.drug_overlay(spark, small_dir).collect()), key=repr)


def test_parts_sum_to_totals_and_crosstab_agrees_with_long_counts(spark, small_dir):
    shares = arrests.arrest_shares(spark, small_dir)
    bad = (shares.groupBy("category").agg(F.sum("n").alias("s"), F.first("total").alias("t"),
                                          F.sum("share").alias("p"))
           .where((F.col("s") != F.col("t")) | (F.abs(F.col("p") - 1) > 1e-9)))
    assert bad.count() == 0
    wide = {r["district"]: r["drug"] for r in categories.district_crosstab(spark, small_dir).collect()}
    long = {r["district"]: r["n"] for r in categories.district_category_counts(spark, small_dir)
            .where("category = 'DRUG/NARCOTIC'").collect()}
    assert all(wide[d] == long.get(d, 0) for d in wide)


def test_split_by_rules_passes_clean_rows_unchanged_and_quarantines_the_rest(spark, data_root):
    import os

    from crimelens.operators import quality
    from crimelens.plans import quality as quality_plans
    from crimelens.presets import TIERS

    t = Tables(spark, os.path.join(data_root, "odd"))
    rules = quality.incident_rules(t.labels(*TIERS))
    passed, held = quality.split_by_rules(t.incidents, rules)
    assert passed.columns == t.incidents.columns
    assert passed.count() + held.count() == t.incidents.count()
    assert passed.exceptAll(t.incidents).count() == 0
    assert held.where(F.size("rules") == 0).count() == 0
    # The quarantined rows carry exactly the failures the validation report lists.
    from_held = sorted((r["pd_id"], r["rule"]) for r in
                       held.select("pd_id", F.explode("rules").alias("rule")).collect())
    reported = sorted((r["pd_id"], r["rule"]) for r in
                      quality_plans.validate_incidents(t).select("pd_id", "rule").collect())
    assert from_held == reported
