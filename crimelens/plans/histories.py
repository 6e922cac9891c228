"""How records change over time: waiting times until an arrest, and the state at past month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimelens.functions.outcomes import is_arrested
from crimelens.operators.survival import event_shares
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job


@job
def resolution_time_by_category(t: Tables) -> DataFrame:
    """(category, days, waiting, arrests, arrested_share): the estimated share arrested within so many days of filing.

    Offenses without an arrest are observed up to the table's last filing and count until then.
    """
    rows = t.incidents.select("pd_id", "category", "reported_at", is_arrested("resolution").alias("arrest"))
    last = F.lit(rows.agg(F.max(F.to_date("reported_at"))).first()[0]).cast("date")
    offenses = rows.groupBy("pd_id").agg(
        F.min("reported_at").alias("filed"), F.min(F.when(F.col("arrest"), F.col("reported_at"))).alias("arrested"),
        F.max_by("category", "reported_at").alias("category"))
    days = F.date_diff(F.coalesce(F.to_date("arrested"), last), F.to_date("filed"))
    observed = offenses.select("category", days.alias("days"), F.col("arrested").isNotNull().alias("event"))
    return event_shares(observed, "category", "days", "event").toDF("category", "days", "waiting", "arrests", "arrested_share")


@job
def month_end_arrest_status(t: Tables) -> DataFrame:
    """(month, district, offenses, without_arrest): the offenses known at each month's end, as their records read then.

    An offense enters a district with the last version of a month and leaves it with the next
    month's. Those moves are summed per month and district, and running totals of them give
    every state, so no month is worked out from the records anew.
    """
    month = F.trunc("reported_at", "month").alias("month")
    rows = t.incidents.select("pd_id", "reported_at", month, "district", (~is_arrested("resolution")).cast("long").alias("open"))
    states = (rows.repartition("pd_id").groupBy("pd_id", "month")
              .agg(F.max_by(F.struct("district", "open"), "reported_at").alias("new")))
    before = F.lag("new").over(Window.partitionBy("pd_id").orderBy("month"))
    moves = states.withColumn("old", before).select("month", F.explode(F.array(
        F.struct(F.col("new").alias("state"), F.lit(1).alias("n")),
        F.struct(F.col("old").alias("state"), F.lit(-1).alias("n")))).alias("m")).where("m.state is not null")
    changes = moves.groupBy("month", F.col("m.state.district").alias("district")).agg(
        F.sum("m.n").alias("n"), F.sum(F.col("m.n") * F.col("m.state.open")).alias("open"))
    last = F.lit(t.incidents.agg(F.max("reported_at")).first()[0]).cast("date")
    by_district = Window.partitionBy("district").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_district), -1), F.trunc(last, "month"))
    totals = changes.select("month", until.alias("until"), "district", F.sum("n").over(by_district).alias("offenses"),
                            F.sum("open").over(by_district).alias("without_arrest")).where("offenses > 0")
    return totals.select(F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "district", "offenses", "without_arrest")


RESOLUTION_TIME_BY_CATEGORY_SQL = f"""
WITH o AS (SELECT min(reported_at) AS filed, min(reported_at) FILTER (WHERE {q.IS_ARRESTED}) AS arrested,
                  arg_max_null(category, reported_at) AS category FROM incidents GROUP BY pd_id),
d AS (SELECT category, arrested IS NOT NULL AS event, date_diff('day', CAST(filed AS DATE),
             CAST(coalesce(arrested, (SELECT max(reported_at) FROM incidents)) AS DATE)) AS days FROM o),
c AS (SELECT category, days, count(*) AS n, count_if(event) AS arrests FROM d GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY category ORDER BY days DESC) AS waiting FROM c)
SELECT category, CAST(days AS INTEGER) AS days, CAST(waiting AS BIGINT) AS waiting, CAST(arrests AS BIGINT) AS arrests,
       1 - product(1 - arrests / waiting) OVER (PARTITION BY category ORDER BY days) AS arrested_share
FROM w WHERE arrests > 0
"""
MONTH_END_ARREST_STATUS_SQL = f"""
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(reported_at)), date_trunc('month', max(reported_at)), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM incidents),
v AS (SELECT month, pd_id, arg_max_null(district, reported_at) AS district, arg_max_null(resolution, reported_at) AS resolution
      FROM m JOIN incidents ON reported_at < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month, district, count(*) AS offenses, CAST(count_if(NOT {q.IS_ARRESTED}) AS BIGINT) AS without_arrest FROM v GROUP BY ALL
"""
