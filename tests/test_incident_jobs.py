"""Tables of many files, written results, refusals and orders of the incident analyses."""

import os

import pytest
from pyspark.sql import functions as F

from crimelens.operators import clusters, spatial
from crimelens.operators import quality as checks
from crimelens.plans import arrests, calendar, maps, quality, records, report
from crimelens.plans.tables import Tables
from crimelens.sources import read_incident_csv, tables
from crimelens.sources.csv_files import CSV_COLUMNS
from crimelens.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def many_files(spark, small_dir, scratch):
    """The incidents as a folder of files, those filed last coming first."""
    incidents = spark.read.parquet(f"{small_dir}/incidents.parquet")
    (incidents.repartitionByRange(4, F.desc("reported_at")).write.parquet(os.path.join(scratch, "incidents.parquet")))
    return scratch


def test_streams_read_table_folders_in_any_order(spark, many_files):
    inc = spark.read.parquet(f"{many_files}/incidents.parquet")
    daily = inc.groupBy(F.to_date("reported_at").alias("day"), "district").count()
    assert rows(jobs.stream_daily_district_counts(spark, many_files, files_per_batch=1)) == rows(daily)
    assert rows(jobs.stream_category_counts(spark, many_files, files_per_batch=1)) == rows(inc.groupBy("category").count())
    merged = jobs.merge_incident_updates(spark, many_files, files_per_batch=1)
    assert merged.count() == inc.select("pd_id").distinct().count()
    assert rows(merged.select("pd_id", "reported_at")) == rows(inc.groupBy("pd_id").agg(F.max("reported_at")))


def test_validation_writes_every_row_once(spark, small_dir, scratch):
    found = quality.validate_incidents(spark, small_dir, path=f"{scratch}/checked")
    passed, bad = (spark.read.parquet(f"{scratch}/checked/passed={n}") for n in ("true", "false"))
    assert passed.where(F.size("rules") > 0).isEmpty() and bad.where(F.size("rules") == 0).isEmpty()
    passed = passed.drop("rules")
    inc = spark.read.parquet(f"{small_dir}/incidents.parquet").select(*passed.columns)
    assert rows(passed.unionByName(bad.drop("rules"))) == rows(inc)
    assert found.count() == bad.agg(F.sum(F.size("rules"))).first()[0]


def test_overlay_with_a_tiny_index_bound(spark, small_dir, monkeypatch):
    want = rows(maps.suspicious_overlay(spark, small_dir))
    monkeypatch.setattr(spatial, "MAX_INDEX_EDGES", 10)
    assert want and rows(maps.suspicious_overlay(spark, small_dir)) == want


def test_unfinished_or_ambiguous_clusters_are_refused(spark):
    line = spark.createDataFrame([(x, 1, 1) for x in range(30)], "cell_x int, cell_y int, n bigint")
    with pytest.raises(RuntimeError):
        clusters.connected_cells(line, max_rounds=1)
    with pytest.raises(ValueError):
        clusters.connected_cells(line.withColumn("cell_y", F.lit(100)))


def test_strict_dates_refuse_whatever_is_read(spark, small_dir):
    with pytest.raises(Exception, match="unparseable incident date"):
        calendar.strict_calendar_features(spark, small_dir).count()


def test_calendar_order(spark, small_dir):
    hours = [r["hour"] for r in calendar.hour_top(spark, small_dir).collect()]
    assert hours == sorted(hours, key=lambda h: -1 if h is None else h)
    counts = [r["n"] for r in calendar.season_all(spark, small_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_long_category_sets_are_joined(spark, small_dir, monkeypatch):
    want = rows(calendar.season_top(spark, small_dir))
    monkeypatch.setattr(tables, "MAX_SET_SIZE", 3)
    joined = calendar.season_top(spark, small_dir)
    assert "LeftSemi" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert want and rows(joined) == want


def test_neighborhood_counts_add_up(spark, small_dir):
    located = maps.neighborhood_overlay(spark, small_dir)
    assert maps.neighborhood_category_counts(spark, small_dir).agg(F.sum("n")).first()[0] == located.count()
    plan = maps.neighborhood_arrest_shares(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_extract_ingestion_writes_all_lines(spark, small_dir, scratch):
    parsed = records.ingest_report_extracts(spark, small_dir)
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet").where("line_no > 1 and line <> ''")
    assert 0 < parsed.count() <= lines.count()


def test_report_runs_without_filing_time(spark, small_dir, scratch):
    given = Tables(spark, small_dir)
    made = report.insight_report(given.replace(incidents=given.incidents.drop("reported_at")), path=f"{scratch}/report")
    names = {r["table_name"] for r in made.collect()}
    assert "late_report_counts" not in names and names == set(report.REPORT_TABLES) - {"late_report_counts"}


def test_report_of_a_csv_file_equals_the_single_analyses(spark, small_dir, scratch):
    header = {name: source for source, (name, _) in CSV_COLUMNS.items()}
    given = Tables(spark, small_dir)
    (given.incidents.drop("reported_at").withColumnsRenamed(header).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{scratch}/csv"))
    from_csv = given.replace(incidents=read_incident_csv(spark, f"{scratch}/csv"))
    report.insight_report(from_csv, path=f"{scratch}/report", persist=True)
    for analysis in (calendar.season_all, calendar.hour_top, calendar.month_top, calendar.day_of_month_top, calendar.weekday_top,
                     calendar.weekday_vice, calendar.season_vice_alcohol, arrests.arrest_shares_high, maps.drug_density, maps.drug_overlay,
                     maps.neighborhood_category_counts, maps.neighborhood_arrest_shares):
        written = spark.read.parquet(f"{scratch}/report/{analysis.__name__}")
        single = analysis(spark, small_dir)
        assert written.dtypes == single.dtypes and rows(written) == rows(single), analysis.__name__


def test_rows_are_written_by_value_without_a_sort(spark, scratch):
    """Rows keep their order within each file, and the session keeps its settings."""
    before = dict(spark.sparkContext.getConf().getAll()), spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    rows = spark.range(1000, numPartitions=1).selectExpr("id", "id % 3 = 0 AS passed")
    checks.write_unsorted(rows, f"{scratch}/rows", "passed", 2)
    for passed in (True, False):
        ids = [r["id"] for r in spark.read.parquet(f"{scratch}/rows/passed={str(passed).lower()}").collect()]
        assert ids == [i for i in range(1000) if (i % 3 == 0) == passed]
    assert before == (dict(spark.sparkContext.getConf().getAll()), spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None))
