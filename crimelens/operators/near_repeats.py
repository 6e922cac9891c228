"""Pairs of events close in space and time, counted against what chance would give.

If events drew no others after them, place and time would be independent: the share of all
pairs within a distance and a number of days would be the product of both shares. Events at
one place are merged before places are compared, and a place meets only those in its own
and adjoining cells, so a busy address costs one row and far pairs are never formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metres a degree of longitude and of latitude spans in the city.
METRES_PER_DEGREE = (88_000, 111_000)
DISTANCES = (100, 200, 300, 400)
SPANS = (7, 14, 21, 28)


def band(value: Column, limits: Sequence[int]) -> Column:
    """The least of the ascending `limits` that `value` doesn't exceed; null beyond the last."""
    return F.coalesce(*[F.when(value <= limit, F.lit(limit)) for limit in limits])


def neighbours(points: DataFrame, cell: Sequence[Column]) -> DataFrame:
    """(a, b, pairs): every two rows of `points` in the same or adjoining cells, once, and each row with itself.

    `points` has distinct rows that stand for `n` events each; `pairs` is the number of
    pairs of events that a and b hold between them.
    """
    own = (0,) * len(cell)
    ahead = [step for step in product((-1, 0, 1), repeat=len(cell)) if step >= own]
    key = lambda step: F.struct(*[(c + s).alias(f"c{i}") for i, (c, s) in enumerate(zip(cell, step))])
    left = points.select(F.struct("*").alias("a"), F.explode(F.array(*[
        F.struct(key(step).alias("cell"), F.lit(step == own).alias("own")) for step in ahead])).alias("to"))
    right = points.select(F.struct("*").alias("b"), key(own).alias("cell"))
    # Files of points are far smaller than the rows they hold, so no side may be broadcast by its estimated size.
    met = left.hint("merge").join(right, F.col("to.cell") == F.col("cell")).where(~F.col("to.own") | (F.col("a") <= F.col("b")))
    n, m = F.col("a.n"), F.col("b.n")
    return met.select("a", "b", F.when(F.col("a") == F.col("b"), F.expr("a.n * (a.n - 1) div 2")).otherwise(n * m).alias("pairs"))


def near_repeats(events: DataFrame, distances: Sequence[int] = DISTANCES, spans: Sequence[int] = SPANS) -> DataFrame:
    """(max_metres, max_days, pairs, expected, ratio) from events (x, y, day), one row per combination of bands.

    `events` is read several times: give a written table. `expected` is the number of pairs
    if place and time were independent, 0 without pairs; `ratio` is null where it is 0.
    """
    across, up = METRES_PER_DEGREE
    side = distances[-1] * 1.001  # a little more, so that rounding moves no pair two cells apart
    cell = [F.floor(F.col("x") * across / side), F.floor(F.col("y") * up / side)]
    dx, dy = across * (F.col("a.x") - F.col("b.x")), up * (F.col("a.y") - F.col("b.y"))
    metres = band(F.sqrt(dx * dx + dy * dy), distances).alias("max_metres")
    number = F.count(F.lit(1)).alias("n")

    places = neighbours(events.groupBy("x", "y").agg(number), cell)
    near = places.groupBy(metres).agg(F.sum("pairs").alias("near"))

    moments = events.withColumn("day", F.unix_date("day")).groupBy("x", "y", "day").agg(number)
    span = band(F.abs(F.col("a.day") - F.col("b.day")), spans).alias("max_days")
    both = neighbours(moments, [*cell, F.floor(F.col("day") / (spans[-1] + 1))])
    both = both.groupBy(metres, span).agg(F.sum("pairs").alias("both"))

    days = neighbours(moments.groupBy("day").agg(F.sum("n").alias("n")), [F.floor(F.col("day") / (spans[-1] + 1))])
    soon = days.groupBy(span).agg(F.sum("pairs").alias("soon"))

    total = events.count()
    bands = (events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, distances))).alias("max_metres"))
             .select("max_metres", F.explode(F.array(*map(F.lit, spans))).alias("max_days")))
    found = (bands.join(both, ["max_metres", "max_days"], "left").join(near, "max_metres", "left")
             .join(soon, "max_days", "left").fillna(0, ["both", "near", "soon"]))
    expected = F.col("near").cast("double") * F.col("soon") / F.lit(float(max(1, total * (total - 1) // 2)))
    return (found.select("max_metres", "max_days", F.col("both").alias("pairs"), expected.alias("expected"))
            .withColumn("ratio", F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected"))))
