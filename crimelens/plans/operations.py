"""Tables for running a department.

Filing delays, staffing hours and forecasts, period comparisons, near-repeat burglaries and
the published incident table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import hour_of, parse_date, seconds_of_day, weekday_name
from crimelens.functions.geometry import in_viewport
from crimelens.functions.outcomes import is_arrested
from crimelens.operators.forecasts import expected_daily
from crimelens.operators import rollups
from crimelens.operators.near_repeats import near_repeats
from crimelens.operators.versions import current_versions, write_keyed_table
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job
from crimelens.workspace import run_folder


@job
def district_hour_arrest_shares(t: Tables) -> DataFrame:
    """(district, hour, rows, arrested, share): where and when incidents end in an arrest."""
    counted = t.incidents.groupBy("district", hour_of("time_text").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_arrested("resolution")).alias("arrested"))
    return counted.withColumn("share", F.col("arrested").cast("double") / F.col("rows"))


@job
def report_lag_by_category(t: Tables) -> DataFrame:
    """(category, median_days, p90_days) between incident date and filing; both are delays that occur.

    Delays are counted before they are ranked, so a group costs a row for each distinct
    delay, however many incidents it has.
    """
    lag = F.date_diff(F.to_date("reported_at"), parse_date("date_text")).alias("lag")
    lags = t.incidents.where(F.col("category").isNotNull()).select("category", lag).where("lag is not null")
    rank = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lag)").cast("int")
    return lags.groupBy("category").agg(rank(0.5).alias("median_days"), rank(0.9).alias("p90_days"))


@job
def period_comparison(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """(period, district, category, current, previous, change): recent periods against the year before.

    Periods are the 28 days up to `as_of` (default: the latest incident date) and the year
    to date, compared with those that end on the same day a year earlier.
    """
    current = current_versions(t.incidents.select("pd_id", "reported_at", "date_text", "district", "category"))
    path = run_folder(t.spark, "incidents_per_day")
    (current.groupBy(parse_date("date_text").alias("day"), "district", "category").agg(F.count(F.lit(1)).alias("n"))
     .where("day is not null").write.parquet(path))
    daily = t.spark.read.parquet(path)
    last = as_of or daily.agg(F.max("day")).first()[0]
    now = F.lit(last).cast("date")
    before = F.add_months(now, -12)
    kinds = {"last_28_days": lambda end: F.date_sub(end, 27), "year_to_date": lambda end: F.trunc(end, "year")}
    inside = lambda start, end: F.col("day").between(start(end), end)
    marks = F.array(*[F.struct(F.lit(name).alias("period"), inside(start, now).alias("new"), inside(start, before).alias("old"))
                      for name, start in kinds.items()])
    number = lambda mark: F.sum(F.when(F.col(mark), F.col("n")).otherwise(0))
    counted = (daily.select("district", "category", "n", F.explode(marks).alias("m")).where("m.new or m.old")
               .groupBy("m.period", "district", "category").agg(number("m.new").alias("current"), number("m.old").alias("previous")))
    change = (F.col("current") - F.col("previous")).cast("double") / F.col("previous")
    return counted.withColumn("change", F.when(F.col("previous") > 0, change))


@job
def clean_incidents(t: Tables, path: str | None = None) -> DataFrame:
    """One current row per offense with repaired labels, parsed date and time, and only usable coordinates.

    Written to `path` (default: a fresh shared folder), partitioned and sorted by pd_id.
    """
    label = lambda c: F.nullif(F.upper(F.trim(c)), F.lit("")).alias(c)
    day = F.col("incident_date")
    at = day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds_of_day("time_text"))
    rows = current_versions(t.incidents).withColumn("incident_date", parse_date("date_text")).select(
        "pd_id", "incident_num", label("category"), "descript", label("district"), label("resolution"), "address",
        "incident_date", at.alias("incident_at"), weekday_name(day).alias("weekday"),
        F.when(in_viewport(), F.col("x")).alias("x"), F.when(in_viewport(), F.col("y")).alias("y"), "reported_at")
    path = path or run_folder(t.spark, "clean_incidents")
    write_keyed_table(rows, path)
    return t.spark.read.parquet(path)


@job
def near_repeat_burglaries(t: Tables, label: str = "BURGLARY") -> DataFrame:
    """(max_metres, max_days, pairs, expected, ratio): do burglaries draw others nearby within weeks?

    Counts current records with a date and a place on the map. An incident counts once,
    where and when its first such offense was.
    """
    current = current_versions(t.incidents.select("pd_id", "reported_at", "incident_num", "category", "date_text", "x", "y"))
    kept = current.where((F.col("category") == label) & in_viewport()).withColumn("day", parse_date("date_text")).where("day is not null")
    first = kept.groupBy("incident_num").agg(F.min(F.struct("pd_id", "x", "y", "day")).alias("e"))
    path = run_folder(t.spark, "near_repeats")
    first.select("e.x", "e.y", "e.day").write.parquet(path)
    return near_repeats(t.spark.read.parquet(path)).orderBy("max_metres", "max_days")


@job
def daily_incident_forecast(t: Tables, days: int = 28) -> DataFrame:
    """(district, day, actual, expected): the last `days` days forecast from what was filed before them.

    A district without earlier records has no forecast.
    """
    rows = t.incidents.select("district", parse_date("date_text").alias("day"), "reported_at").where(
        "day is not null and district is not null")
    last = rows.agg(F.max("day")).first()[0]
    start = F.date_sub(F.lit(last).cast("date"), days - 1)
    known = (F.col("day") < start) & (F.col("reported_at") < start)
    counted = rows.groupBy("district", "day").agg(F.count(F.lit(1)).alias("actual"), F.count_if(known).alias("known"))
    past = counted.where("known > 0").select("district", "day", F.col("known").alias("n"))
    expected = expected_daily(past, start, days)
    return (expected.join(counted.where(F.col("day") >= start), ["district", "day"], "left")
            .select("district", "day", F.coalesce("actual", F.lit(0)).alias("actual"), "expected"))


LEVELS = ["year", "district", "category"]


def add_to_rollup(incidents: DataFrame, path: str, load: str) -> None:
    """Add newly filed incident rows to the dashboard totals stored in `path`; older rows are not read."""
    rows = incidents.select(F.year(parse_date("date_text")).alias("year"), "district", "category",
                            F.col("incident_num").alias("incidents"), F.col("address").alias("addresses"))
    rollups.add_rows(rows, path, load, LEVELS, ["incidents", "addresses"])


@job
def incident_rollup(t: Tables, path: str | None = None, load: str = "first") -> DataFrame:
    """(by_year, by_district, by_category, year, district, category, n, incidents, addresses): dashboard totals at every level.

    `n` counts rows; incidents and addresses are estimates of the distinct ones. With the `path`
    of an earlier run and a new `load` name, the tables' rows are added to its totals.
    """
    path = path or run_folder(t.spark, "incident_rollup")
    add_to_rollup(t.incidents, path, load)
    return rollups.rollup(t.spark, path, LEVELS, ["incidents", "addresses"])


INCIDENT_ROLLUP_SQL = f"""
SELECT grouping(year) = 0 AS by_year, grouping(district) = 0 AS by_district, grouping(category) = 0 AS by_category,
       year, district, category, count(*) AS n, count(DISTINCT incident_num)::DOUBLE AS incidents, count(DISTINCT address)::DOUBLE AS addresses
FROM (SELECT CAST(year({q.INCIDENT_DATE}) AS INTEGER) AS year, * FROM incidents) GROUP BY CUBE (year, district, category)
"""
DISTRICT_HOUR_ARREST_SHARES_SQL = f"""
SELECT district, {q.HOUR} AS hour, count(*) AS rows,
       CAST(count_if(resolution IS NULL OR resolution NOT IN ('NONE', 'NOT PROSECUTED')) AS BIGINT) AS arrested,
       count_if(resolution IS NULL OR resolution NOT IN ('NONE', 'NOT PROSECUTED')) / count(*) AS share
FROM incidents GROUP BY 1, 2
"""
REPORT_LAG_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT category, date_diff('day', {q.INCIDENT_DATE}, CAST(reported_at AS DATE)) AS lag FROM incidents)
SELECT category, CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_days, CAST(quantile_disc(lag, 0.9) AS INTEGER) AS p90_days
FROM l WHERE category IS NOT NULL AND lag IS NOT NULL GROUP BY category
"""
_CURRENT = "SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY reported_at DESC) = 1"
PERIOD_COMPARISON_SQL = f"""
WITH c AS ({_CURRENT}),
d AS (SELECT district, category, {q.INCIDENT_DATE} AS day FROM c),
a AS (SELECT max(day) AS now, CAST(max(day) - INTERVAL 1 YEAR AS DATE) AS old FROM d),
p AS (SELECT 'last_28_days' AS period, now - 27 AS n0, now AS n1, old - 27 AS o0, old AS o1 FROM a
      UNION ALL SELECT 'year_to_date', date_trunc('year', now), now, date_trunc('year', old), old FROM a),
n AS (SELECT period, district, category, count_if(day BETWEEN n0 AND n1) AS current, count_if(day BETWEEN o0 AND o1) AS previous
      FROM d, p WHERE day BETWEEN n0 AND n1 OR day BETWEEN o0 AND o1 GROUP BY ALL)
SELECT period, district, category, CAST(current AS BIGINT) AS current, CAST(previous AS BIGINT) AS previous,
       CASE WHEN previous > 0 THEN (current - previous) / previous END AS change FROM n
"""
CLEAN_INCIDENTS_SQL = f"""
WITH c AS ({_CURRENT})
SELECT pd_id, incident_num, nullif(upper(trim(category, ' ')), '') AS category, descript, nullif(upper(trim(district, ' ')), '') AS district,
       nullif(upper(trim(resolution, ' ')), '') AS resolution, address, {q.INCIDENT_DATE} AS incident_date,
       CASE WHEN {q.HOUR} IS NOT NULL THEN CAST({q.INCIDENT_DATE} AS TIMESTAMP) + to_hours(CAST({q.HOUR} AS INTEGER))
            + to_minutes(CAST(split_part(time_text, ':', 2) AS INTEGER))
            + to_seconds(CAST(coalesce(nullif(split_part(time_text, ':', 3), ''), '0') AS INTEGER)) END AS incident_at,
       strftime({q.INCIDENT_DATE}, '%A') AS weekday,
       CASE WHEN {q.IN_VIEWPORT} THEN x END AS x, CASE WHEN {q.IN_VIEWPORT} THEN y END AS y, reported_at FROM c
"""
NEAR_REPEAT_BURGLARIES_SQL = f"""
WITH c AS ({_CURRENT}),
k AS (SELECT *, {q.INCIDENT_DATE} AS day FROM c WHERE category = 'BURGLARY' AND {q.IN_VIEWPORT} AND {q.INCIDENT_DATE} IS NOT NULL),
e AS (SELECT incident_num, x, y, day FROM k QUALIFY row_number() OVER (PARTITION BY incident_num ORDER BY pd_id) = 1),
p AS (SELECT sqrt((88000 * (a.x - b.x)) * (88000 * (a.x - b.x)) + (111000 * (a.y - b.y)) * (111000 * (a.y - b.y))) AS metres,
             abs(a.day - b.day) AS days FROM e a JOIN e b ON a.incident_num < b.incident_num),
m AS (SELECT CAST(unnest([100, 200, 300, 400]) AS INTEGER) AS max_metres), d AS (SELECT CAST(unnest([7, 14, 21, 28]) AS INTEGER) AS max_days),
g AS (SELECT max_metres, max_days,
             count_if(metres <= max_metres AND (metres > max_metres - 100 OR max_metres = 100)) AS near,
             count_if(days <= max_days AND (days > max_days - 7 OR max_days = 7)) AS soon,
             count_if(metres <= max_metres AND (metres > max_metres - 100 OR max_metres = 100)
                      AND days <= max_days AND (days > max_days - 7 OR max_days = 7)) AS pairs,
             count(metres) AS total FROM m CROSS JOIN d LEFT JOIN p ON true GROUP BY ALL),
x AS (SELECT *, CASE WHEN total > 0 THEN CAST(near AS DOUBLE) * soon / total ELSE 0 END AS expected FROM g)
SELECT max_metres, max_days, CAST(pairs AS BIGINT) AS pairs, expected, CASE WHEN expected > 0 THEN pairs / expected END AS ratio FROM x
"""
