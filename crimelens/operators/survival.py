"""Shares of cases in which an event has happened by a given time, cases still open included (Kaplan-Meier)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_shares(cases: DataFrame, group: str, time: str, event: str) -> DataFrame:
    """(group, time, waiting, events, share) for each time at which an event happens.

    `cases` holds one row a case: how long it was observed, and whether that ended with the
    event. `waiting` counts the cases observed for at least that time. Cases are counted by
    group and time first, so what is ordered is as short as the list of distinct times.
    """
    counted = cases.groupBy(group, time).agg(F.count(F.lit(1)).alias("n"), F.count_if(event).alias("events"))
    before = lambda order: Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = F.sum("n").over(before(F.desc(time)))
    missed = 1 - F.col("events") / F.col("waiting")
    return (counted.withColumn("waiting", waiting)
            .withColumn("share", 1 - F.product(missed).over(before(F.asc(time))))
            .where("events > 0").select(group, time, "waiting", "events", "share"))
