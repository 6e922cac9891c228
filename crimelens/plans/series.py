"""How incidents follow one another: possible series of crimes, and lasting changes in their number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimelens.functions.calendar import parse_date
from crimelens.functions.geometry import in_viewport
from crimelens.operators.forecasts import day_kind
from crimelens.operators.nearest import nearest_earlier
from crimelens.operators.shifts import levels
from crimelens.operators.versions import current_versions
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job
from crimelens.workspace import run_folder


@job
def nearest_earlier_incidents(t: Tables, k: int = 3, days: int = 28) -> DataFrame:
    """(category, incident_num, rank, earlier_incident, metres, days): what a new incident may be a sequel to.

    For each incident and category, the `k` nearest incidents of that category in the `days` days
    before; of those equally near the latest, then the smallest number. Counts current records
    with a date and a place on the map, an incident by its first such offense of the category.
    """
    day = parse_date("date_text").alias("day")
    current = current_versions(t.incidents.select("pd_id", "reported_at", "incident_num", "category", day, "x", "y"))
    kept = current.where(in_viewport() & F.expr("day is not null and category is not null"))
    first = kept.groupBy(F.col("category").alias("kind"), F.col("incident_num").alias("id")).agg(
        F.min(F.struct("pd_id", "x", "y", "day")).alias("e"))
    found = nearest_earlier(first.select("kind", "id", "e.x", "e.y", "e.day"), run_folder(t.spark, "nearest_earlier"), k, days)
    return found.select(F.col("kind").alias("category"), F.col("id").alias("incident_num"), "rank",
                        F.col("earlier_id").alias("earlier_incident"), "metres", "days")


@job
def volume_change_points(t: Tables, settled: int = 30) -> DataFrame:
    """(district, first_day, last_day, daily, change): when a district had lastingly more or fewer incidents a day.

    A district without lasting changes has one row. Only incidents filed within `settled` days
    count, and days on which such filings may be outstanding are left out: late filings would
    make the latest weeks look quiet. Weekdays and firsts of a month, which stand for unknown
    days, are held against the usual number of their kind.
    """
    rows = t.incidents.select("incident_num", "district", "reported_at", parse_date("date_text").alias("day")).where(
        "day is not null and district is not null")
    last = rows.agg(F.least(F.max("day"), F.date_sub(F.max(F.to_date("reported_at")), settled))).first()[0]
    last = F.lit(last).cast("date")
    soon = F.date_diff(F.to_date("reported_at"), F.col("day")) <= settled
    counted = rows.where(soon & (F.col("day") <= last)).groupBy("district", "day").agg(F.count_distinct("incident_num").alias("n"))
    path = run_folder(t.spark, "daily_incidents")
    counted.write.parquet(path)
    counted = t.spark.read.parquet(path)

    spans = counted.groupBy("district").agg(F.min("day").alias("start"))
    daily = (spans.select("district", F.explode(F.sequence("start", last)).alias("day"))
             .join(counted, ["district", "day"], "left").fillna(0, ["n"]).withColumn("kind", day_kind()))
    kinds = daily.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"))
    of_all = lambda c: F.col(c) / F.sum(c).over(Window.partitionBy())
    weights = kinds.select("kind", F.greatest(of_all("n") / of_all("days"), F.lit(0.01)).alias("weight"))
    return levels(daily.join(weights, "kind"), "district")


NEAREST_EARLIER_INCIDENTS_SQL = f"""
WITH c AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY reported_at DESC) = 1),
k AS (SELECT *, {q.INCIDENT_DATE} AS day FROM c WHERE category IS NOT NULL AND {q.IN_VIEWPORT} AND {q.INCIDENT_DATE} IS NOT NULL),
e AS (SELECT category, incident_num, x, y, day FROM k QUALIFY row_number() OVER (PARTITION BY category, incident_num ORDER BY pd_id) = 1),
p AS (SELECT a.category, a.incident_num, b.incident_num AS earlier_incident, CAST(a.day - b.day AS INTEGER) AS days,
             sqrt((88000 * (a.x - b.x)) * (88000 * (a.x - b.x)) + (111000 * (a.y - b.y)) * (111000 * (a.y - b.y))) AS metres
      FROM e a JOIN e b ON a.category = b.category AND b.day BETWEEN a.day - 28 AND a.day - 1)
SELECT category, incident_num, CAST(row_number() OVER w AS INTEGER) AS rank, earlier_incident, metres, days FROM p
WINDOW w AS (PARTITION BY category, incident_num ORDER BY metres, days, earlier_incident) QUALIFY rank <= 3
"""
