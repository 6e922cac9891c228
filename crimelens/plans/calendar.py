"""How incidents vary by season, month, day, weekday and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import (
    calendar_columns,
    dates_parse,
    hour_of,
    parse_date,
    weekday_number,
)
from crimelens.operators.counts import counts_by_value, frequency
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job


def _with_calendar(df: DataFrame, date) -> DataFrame:
    cols = [c if c != "date_text" else date.alias("incident_date") for c in df.columns]
    return df.select(*cols).withColumns(calendar_columns())


@job
def calendar_features(t: Tables) -> DataFrame:
    """Every incident with date_text replaced by incident_date and its calendar parts appended."""
    return _with_calendar(t.incidents, parse_date("date_text"))


@job
def strict_calendar_features(t: Tables) -> DataFrame:
    """As `calendar_features`, but any non-null date text that does not parse fails the query."""
    return _with_calendar(t.incidents.where(dates_parse("date_text")), parse_date("date_text"))


def _parts() -> dict[str, Column]:
    """Calendar part -> its value, in rows with their incident_date."""
    made = calendar_columns()
    return {part: made[part] for part in ("season", "month", "day_of_month", "hour")} | {"day_of_week": F.col("day_of_week")}


@job
def calendar_counts(t: Tables) -> DataFrame:
    """(analysis, value, category, n): counts by every calendar part and category, from one scan."""
    return counts_by_value(t.incidents.withColumn("incident_date", parse_date("date_text")), {}, _parts())


def _profile(t: Tables, part: str, *sets: str) -> DataFrame:
    """Counts by calendar part and category: seasons and weekdays by frequency, numbers in calendar order."""
    by_count = part in ("season", "day_of_week")
    if t.calendar_counts is not None:
        value = F.col("value") if by_count else F.col("value").cast("int")
        made = t.calendar_counts.where(F.col("analysis") == part)
        counted = t.within(made, *sets).select(value.alias(part), "category", "n")
    else:
        rows = t.within(t.incidents, *sets).withColumn("incident_date", parse_date("date_text"))
        counted = frequency(rows.select(_parts()[part].alias(part), "category"), [part, "category"])
    return counted.orderBy(*([F.desc("n"), part] if by_count else [part, F.desc("n")]), "category")


@job
def season_all(t: Tables) -> DataFrame:
    return _profile(t, "season")


@job
def season_top(t: Tables) -> DataFrame:
    return _profile(t, "season", "TIER_1")


@job
def season_rare(t: Tables) -> DataFrame:
    return _profile(t, "season", "TIER_4")


@job
def season_vice_alcohol(t: Tables) -> DataFrame:
    return _profile(t, "season", "VICE", "ALCOHOL")


@job
def hour_all(t: Tables) -> DataFrame:
    return _profile(t, "hour")


@job
def hour_top(t: Tables) -> DataFrame:
    return _profile(t, "hour", "TIER_1")


@job
def month_top(t: Tables) -> DataFrame:
    return _profile(t, "month", "TIER_1")


@job
def day_of_month_top(t: Tables) -> DataFrame:
    return _profile(t, "day_of_month", "TIER_1")


@job
def weekday_top(t: Tables) -> DataFrame:
    """(day_of_week, category, n) by stored weekday name for the TIER_1 categories."""
    return _profile(t, "day_of_week", "TIER_1")


def _numbered_weekdays(t: Tables, *sets: str) -> DataFrame:
    counted = _profile(t, "day_of_week", *sets)
    return counted.select("day_of_week", "category", weekday_number("day_of_week").alias("weekday_num"),
                          "n").orderBy("weekday_num", F.desc("n"), "category")


@job
def weekday_alcohol(t: Tables) -> DataFrame:
    """(day_of_week, category, weekday_num, n) for the ALCOHOL set; weekday_num orders Monday first."""
    return _numbered_weekdays(t, "ALCOHOL")


@job
def weekday_vice(t: Tables) -> DataFrame:
    return _numbered_weekdays(t, "VICE")


@job
def weekday_hour_counts(t: Tables) -> DataFrame:
    """(weekday_num, hour, n): heat map of incidents by stored weekday and hour of day.

    weekday_num numbers the stored weekday name Monday first (anything else is 7); a
    time text that is not H:mm or H:mm:ss gives a null hour, kept as its own cell.
    """
    inc = t.incidents.select(weekday_number("day_of_week").alias("weekday_num"),
                             hour_of("time_text").alias("hour"))
    return frequency(inc, ["weekday_num", "hour"], counted="*")


@job
def monthly_trend(t: Tables) -> DataFrame:
    """(year, month, category, n): a monthly volume series per category; undated rows excluded."""
    d = parse_date("date_text")
    inc = (t.incidents.select(F.year(d).alias("year"), F.month(d).alias("month"), "category")
           .where(F.col("year").isNotNull()))
    return inc.groupBy("year", "month", "category").agg(F.count(F.lit(1)).alias("n"))


@job
def late_report_counts(t: Tables, days: int = 30) -> DataFrame:
    """(year, rows, late, share): records per incident year filed more than `days` after the date."""
    d = parse_date("date_text")
    inc = (t.incidents.select(F.year(d).alias("year"),
                              F.date_diff(F.to_date("reported_at"), d).alias("delay_days"))
           .where(F.col("year").isNotNull()))
    return (inc.groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay_days") > days).alias("late"))
            .withColumn("share", F.col("late").cast("double") / F.col("rows")))


CALENDAR_FEATURES_SQL = f"""
SELECT pd_id, incident_num, category, descript, day_of_week, {q.INCIDENT_DATE} AS incident_date,
       time_text, district, resolution, address, x, y, reported_at,
       CAST(year({q.INCIDENT_DATE}) AS INTEGER) AS year, CAST(month({q.INCIDENT_DATE}) AS INTEGER) AS month,
       CAST(day({q.INCIDENT_DATE}) AS INTEGER) AS day_of_month,
       CAST(dayofyear({q.INCIDENT_DATE}) AS INTEGER) AS day_of_year, {q.HOUR} AS hour, {q.SEASON} AS season
FROM incidents
"""


def _profile_sql(part: str, sets: tuple[str, ...] | None = None) -> str:
    where = f"WHERE {q.in_set(*sets)}" if sets else ""
    return f"SELECT {part} AS p, category, count({part}) AS n FROM incidents {where} GROUP BY ALL"


def _named(sql: str, name: str) -> str:
    return f"SELECT p AS {name}, category, n FROM ({sql})"


SEASON_ALL_SQL = _named(_profile_sql(q.SEASON), "season")
SEASON_TOP_SQL = _named(_profile_sql(q.SEASON, ("TIER_1",)), "season")
SEASON_RARE_SQL = _named(_profile_sql(q.SEASON, ("TIER_4",)), "season")
SEASON_VICE_ALCOHOL_SQL = _named(_profile_sql(q.SEASON, ("VICE", "ALCOHOL")), "season")
HOUR_ALL_SQL = _named(_profile_sql(q.HOUR), "hour")
HOUR_TOP_SQL = _named(_profile_sql(q.HOUR, ("TIER_1",)), "hour")
MONTH_TOP_SQL = _named(_profile_sql(f"CAST(month({q.INCIDENT_DATE}) AS INTEGER)", ("TIER_1",)), "month")
DAY_OF_MONTH_TOP_SQL = _named(_profile_sql(f"CAST(day({q.INCIDENT_DATE}) AS INTEGER)", ("TIER_1",)), "day_of_month")
WEEKDAY_TOP_SQL = _named(_profile_sql("day_of_week", ("TIER_1",)), "day_of_week")

_WEEKDAY_NUM = (
    "CAST(CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 "
    "WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 ELSE 7 END AS INTEGER)"
)


def _weekday_sql(*sets: str) -> str:
    return (f"SELECT day_of_week, category, {_WEEKDAY_NUM} AS weekday_num, count(day_of_week) AS n "
            f"FROM incidents WHERE {q.in_set(*sets)} GROUP BY ALL")


WEEKDAY_ALCOHOL_SQL = _weekday_sql("ALCOHOL")
WEEKDAY_VICE_SQL = _weekday_sql("VICE")

WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT {_WEEKDAY_NUM} AS weekday_num, {q.HOUR} AS hour, count(*) AS n
FROM incidents GROUP BY ALL
"""

MONTHLY_TREND_SQL = f"""
SELECT CAST(year({q.INCIDENT_DATE}) AS INTEGER) AS year, CAST(month({q.INCIDENT_DATE}) AS INTEGER) AS month,
       category, count(*) AS n
FROM incidents WHERE {q.INCIDENT_DATE} IS NOT NULL GROUP BY ALL
"""

LATE_REPORT_COUNTS_SQL = f"""
SELECT CAST(year({q.INCIDENT_DATE}) AS INTEGER) AS year, count(*) AS rows,
       CAST(count_if(date_diff('day', {q.INCIDENT_DATE}, CAST(reported_at AS DATE)) > 30) AS BIGINT) AS late,
       count_if(date_diff('day', {q.INCIDENT_DATE}, CAST(reported_at AS DATE)) > 30) / count(*) AS share
FROM incidents WHERE {q.INCIDENT_DATE} IS NOT NULL GROUP BY ALL
"""
