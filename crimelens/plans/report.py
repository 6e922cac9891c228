"""The full incident report: every count table and map table, computed once and written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import hour_of, parse_date, season, weekday_number
from crimelens.functions.outcomes import arrest_status
from crimelens.operators.counts import counts_by_value
from crimelens.plans import arrests, calendar, categories, maps, sketches
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job
from crimelens.sources.extracts import parse_extract_lines
from crimelens.workspace import run_folder

# Every analysis the report writes, by output table name.
REPORT_TABLES = {
    "category_counts": categories.category_counts,
    "top_categories": categories.top_categories,
    "resolution_counts": categories.resolution_counts,
    "district_category_counts": categories.district_category_counts,
    "drug_by_district": categories.drug_by_district,
    "district_crosstab": categories.district_crosstab,
    "frequency_tiers": categories.frequency_tiers,
    "distinct_incidents_by_category": categories.distinct_incidents_by_category,
    "top_addresses": categories.top_addresses,
    "offense_pairs": categories.offense_pairs,
    "chi_square_district_category": categories.chi_square_district_category,
    "arrest_counts": arrests.arrest_counts,
    "arrest_shares": arrests.arrest_shares,
    "arrest_shares_high": arrests.arrest_shares_high,
    "arrest_shares_low": arrests.arrest_shares_low,
    "arrest_shares_sex_offenses": arrests.arrest_shares_sex_offenses,
    "outcome_extremes": arrests.outcome_extremes,
    "district_arrest_shares": arrests.district_arrest_shares,
    "season_arrest_shares": arrests.season_arrest_shares,
    "yearly_arrest_rates": arrests.yearly_arrest_rates,
    "weekday_top": calendar.weekday_top,
    "weekday_alcohol": calendar.weekday_alcohol,
    "weekday_vice": calendar.weekday_vice,
    "weekday_hour_counts": calendar.weekday_hour_counts,
    "season_all": calendar.season_all,
    "season_top": calendar.season_top,
    "season_rare": calendar.season_rare,
    "season_vice_alcohol": calendar.season_vice_alcohol,
    "hour_all": calendar.hour_all,
    "hour_top": calendar.hour_top,
    "month_top": calendar.month_top,
    "day_of_month_top": calendar.day_of_month_top,
    "monthly_trend": calendar.monthly_trend,
    "late_report_counts": calendar.late_report_counts,
    "drug_density": maps.drug_density,
    "suspicious_density": maps.suspicious_density,
    "category_density": maps.category_density,
    "hot_cells": maps.hot_cells,
    "hotspot_clusters": maps.hotspot_clusters,
    "neighborhood_outlines": maps.neighborhood_outlines,
    "drug_overlay": maps.drug_overlay,
    "suspicious_overlay": maps.suspicious_overlay,
    "neighborhood_category_counts": maps.neighborhood_category_counts,
    "neighborhood_arrest_shares": maps.neighborhood_arrest_shares,
    "approx_distinct_addresses": sketches.approx_distinct_addresses,
    "approx_heavy_addresses": sketches.approx_heavy_addresses,
}

# Incident columns the report's analyses read; the long narrative text is left out.
REPORT_COLUMNS = ("pd_id", "incident_num", "category", "day_of_week", "date_text", "time_text",
                  "district", "resolution", "address", "x", "y", "reported_at")


@job
def insight_report(t: Tables, path: str | None = None, parallel: int = 4, persist: bool = False) -> DataFrame:
    """Write every report table under `path` and return (table_name, rows, path) per table.

    Everything counted by a calendar part comes from one table made in a single scan, and
    incidents are matched with neighborhoods once for all analyses that need them. By
    default every other analysis scans the parquet source itself: each reads only its own
    two to four columns with its filters pushed into the scan, which a cached copy
    would block. `persist=True` keeps the report's columns in executor memory and disk
    instead, which pays off when the source is slow to read (CSV, remote object store)
    and the cluster has room for it; it is released at the end. A few writes run
    concurrently so small tables do not leave the cluster idle.
    CSV files carry no filing time; without it, only the count of late reports is left out.
    """
    spark = t.spark
    path = path or run_folder(spark, "insight_report")
    narrow = t.incidents.select(*[c for c in REPORT_COLUMNS if c in t.incidents.columns])
    names = [n for n in REPORT_TABLES if n != "late_report_counts" or "reported_at" in narrow.columns]
    if persist:
        narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    counts, matched = run_folder(spark, "calendar_counts"), run_folder(spark, "placed_incidents")

    def write(name: str, tables: Tables) -> tuple[str, int, str]:
        out = f"{path}/{name}"
        REPORT_TABLES[name](tables).write.mode("errorifexists").parquet(out)
        return name, spark.read.parquet(out).count(), out

    try:
        tables = t.replace(incidents=narrow, boundaries=t.boundaries)
        calendar.calendar_counts(tables).write.parquet(counts)
        maps.placed(tables, "pd_id", "category", "resolution", "x", "y").write.parquet(matched)
        tables = tables.replace(calendar_counts=spark.read.parquet(counts), placed_incidents=spark.read.parquet(matched))
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            written = list(pool.map(lambda name: write(name, tables), names))
    finally:
        if persist:
            narrow.unpersist()
    summary = spark.createDataFrame(written, "table_name string, rows bigint, path string")
    return summary.orderBy(F.col("table_name"))


@job
def extract_insight_report(t: Tables, path: str | None = None) -> DataFrame:
    """(analysis, value, category, n): the report's counts straight from raw extract lines.

    Lines that cannot be read go to `<path>/quarantine` with their file, number and reason.
    Weekdays (Monday first), months, days and hours come in calendar order, all other
    values by frequency.
    """
    parsed, quarantine = parse_extract_lines(t.report_lines)
    quarantine.write.mode("errorifexists").parquet(f"{path or run_folder(t.spark, 'extract_report')}/quarantine")
    day = F.col("day")
    counted = counts_by_value(
        parsed.withColumn("day", parse_date("date_text")),
        alone={"category": F.col("category"), "resolution": F.col("resolution")},
        by_category={"district": F.col("district"), "weekday": F.col("day_of_week"), "arrest": arrest_status("resolution"),
                     "month": F.month(day), "day": F.dayofmonth(day), "season": season(day), "hour": hour_of("time_text")})
    place = (F.when(F.col("analysis") == "weekday", weekday_number("value"))
             .when(F.col("analysis").isin("month", "day", "hour"), F.col("value").try_cast("int")))
    return counted.orderBy("analysis", F.asc_nulls_last(place), F.desc("n"), "value", "category")


# _FIELDS splits a line at the commas outside quotes; _FIELD is the text under a header's name, null if empty.
_FIELDS = """regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1)"""
_FIELD = """nullif(CASE WHEN f[list_position(h, '{0}')] LIKE '"%' THEN replace(f[list_position(h, '{0}')][2:-2], '""', '"')
            ELSE f[list_position(h, '{0}')] END, '')"""
EXTRACT_INSIGHT_REPORT_SQL = f"""
WITH s AS (SELECT file_name, line_no, line, {_FIELDS} AS f FROM report_lines),
h AS (SELECT file_name, f AS h FROM s WHERE line_no = 1),
r AS (SELECT {", ".join(f"{_FIELD.format(src)} AS {name}" for src, name in (
    ("IncidntNum", "incident_num"), ("PdId", "pd_id"), ("X", "x"), ("Y", "y"), ("Category", "category"), ("Resolution", "resolution"),
    ("PdDistrict", "district"), ("DayOfWeek", "day_of_week"), ("Date", "date_text"), ("Time", "time_text")))}
      FROM s JOIN h USING (file_name) WHERE line_no > 1 AND len(f) = len(h) AND array_to_string(f, ',') = line),
v AS (SELECT *, {q.INCIDENT_DATE} AS day, {q.HOUR} AS hour FROM r
      WHERE regexp_full_match(incident_num, '[+-]?[0-9]+') AND regexp_full_match(pd_id, '[+-]?[0-9]+')
        AND (x IS NULL OR regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'))
        AND (y IS NULL OR regexp_full_match(y, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'))),
a AS (SELECT 'category' AS analysis, category AS value, NULL AS category FROM v
      UNION ALL SELECT 'resolution', resolution, NULL FROM v
      UNION ALL SELECT 'district', district, category FROM v
      UNION ALL SELECT 'weekday', day_of_week, category FROM v
      UNION ALL SELECT 'arrest', {q.ARREST_STATUS}, category FROM v
      UNION ALL SELECT 'month', CAST(month(day) AS VARCHAR), category FROM v
      UNION ALL SELECT 'day', CAST(day(day) AS VARCHAR), category FROM v
      UNION ALL SELECT 'season', {q.SEASON_OF.format(d="day")}, category FROM v
      UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), category FROM v)
SELECT analysis, value, category, count(value) AS n FROM a GROUP BY ALL
"""
