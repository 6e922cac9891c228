"""Places where many events fall within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(events: DataFrame, place: str, at: str, least: int = 3, hours: int = 24) -> DataFrame:
    """(place, alert_at, incidents): times at which a place gets busy, having at least `least` events in the last `hours`.

    A place that is busy already raises no further alert until an event finds it quiet again.
    Events without a place or a time are left out. Times are cut into spans no shorter than the
    window, so that a place with very many events is spread over tasks: each span also gets the
    events of the one before. Of each span, only its last event and those that may raise an alert
    go on to learn whether the place was busy at the end of an earlier span.
    """
    days = -(-hours // 24)
    own = F.floor(F.date_diff(F.to_date("at"), F.lit("1970-01-01").cast("date")) / days)
    placed = events.select(F.col(place).alias("place"), F.col(at).alias("at")).where("place is not null and at is not null")
    spread = placed.withColumn("span", F.explode(F.array(own, own + 1)))
    # The window leaves out an event exactly `hours` ago.
    recent = f"RANGE BETWEEN INTERVAL '{(hours - 1) // 24} {(hours - 1) % 24}:59:59.999999' DAY TO SECOND PRECEDING AND CURRENT ROW"
    summed = spread.withColumn("incidents", F.expr(f"count(*) OVER (PARTITION BY place, span ORDER BY at {recent})"))
    # An event of the span before may have more events ahead of it than are seen here, so it is never known to be quiet.
    busy = summed.withColumn("own", F.col("span") == own).withColumn("busy", F.when(F.col("incidents") >= least, True).when(F.col("own"), False))
    in_span = Window.partitionBy("place", "span").orderBy("at")
    seen = busy.withColumns({"before": F.lag("busy").over(in_span), "after": F.lead("busy").over(in_span)}).where("own")
    edges = seen.where(F.col("after").isNull() | (F.col("busy") & ~F.coalesce("before", F.lit(False)))).select("place", "at", "incidents", "busy", "before")
    # Of events at the same time, one without `before` is the first of its span and comes first here, too.
    carried = F.lag("busy").over(Window.partitionBy("place").orderBy("at", "before"))
    started = edges.withColumn("carried", carried).where(F.col("busy") & ~F.coalesce("before", "carried", F.lit(False)))
    return started.select(F.col("place").alias(place), F.col("at").alias("alert_at"), "incidents")
