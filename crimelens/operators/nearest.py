"""For each event, the nearest earlier ones of its kind.

Events of one kind, place and day have the same answer, so it is sought once for all of them, and
none of them but the first few can be part of another's answer: a busy address costs a few rows a
day, however much happens there. Events of a kind meet by stretch of time, each sent to the one or
two stretches that may ask for it; within a stretch a place looks around itself in growing squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimelens.operators.near_repeats import METRES_PER_DEGREE

PLACE = ["kind", "x", "y", "day"]
# A stretch of time is this many times as long as an event is looked back for.
STRETCH = 3
# Pairs of events compared at once, to bound a task's memory.
PAIRS = 1 << 20


def _pairs(codes: np.ndarray, cell: np.ndarray, width: int, day: np.ndarray, span: int, days: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (asking, found) of events up to `days` earlier in the nine squares around each asking one.

    `codes` is the sorted `square * span + day` of all events; `cell` and `day` are those of the asking ones.
    """
    around = np.add.outer((-width, 0, width), (-1, 0, 1)).ravel()
    for start in range(0, len(cell), PAIRS // 16):
        some = slice(start, start + PAIRS // 16)
        squares = (cell[some, None] + around) * span
        low = np.searchsorted(codes, squares + np.maximum(day[some, None] - days, 0))
        size = np.searchsorted(codes, squares + day[some, None]) - low
        ends = np.cumsum(size.sum(axis=1))
        cuts = np.unique(np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS)))
        for part in np.split(np.arange(len(ends)), cuts):
            n = size[part].ravel()
            shift = np.repeat(low[part].ravel() - np.cumsum(n) + n, n)
            yield start + np.repeat(part, size[part].sum(axis=1)), shift + np.arange(len(shift))


def _search(events: pa.Table, k: int, days: int) -> pa.Table:
    """(kind, x, y, day, near) for the asking ones among `events` of one kind; day is a number.

    The first squares hold about `k` events each. A place is settled once it has `k` events nearer
    than a square's side, which no event beyond the squares around it can be; others look farther.
    """
    ids, x, y, day, asks = (events[c].to_numpy() for c in ("id", "x", "y", "day", "asks"))
    across, up = METRES_PER_DEGREE
    east, north, day = across * (x - x.min()), up * (y - y.min()), day.astype(np.int64) - day.min()
    extent, span = max(east.max(), north.max()), int(day.max()) + 1
    usual = max(np.ptp(np.percentile(v, (5, 95))) for v in (east, north))  # a few far places don't widen the squares
    side = max(usual * (k * span / days / len(ids)) ** 0.5, extent / (1 << 20), 0.001)
    left, found = np.flatnonzero(asks), []
    while len(left):
        last = side > extent
        width = int(north.max() // side) + 3
        cell = (east // side + 1).astype(np.int64) * width + (north // side + 1).astype(np.int64)
        codes = cell * span + day
        order = np.argsort(codes)
        settled = np.zeros(len(left), bool)
        for a, b in _pairs(codes[order], cell[left], width, day[left], span, days):
            b = order[b]
            dx, dy = across * (x[left[a]] - x[b]), up * (y[left[a]] - y[b])
            metres = np.sqrt(dx * dx + dy * dy)
            if not last:
                near = metres < 0.999 * side  # a little less, so that rounding hides no event
                near &= np.searchsorted(a[near], a, "right") - np.searchsorted(a[near], a) >= k
                a, b, metres = a[near], b[near], metres[near]
            back = day[left[a]] - day[b]
            by = np.lexsort((ids[b], back, metres, a))
            first = by[np.arange(len(by)) - np.searchsorted(a[by], a[by]) < k]
            settled[a] = True
            found.append((left[a[first]], b[first], metres[first], back[first]))
        left, side = left[~settled & (not last)], side * 2

    a, b, metres, back = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    by = np.argsort(a, kind="stable")
    asking, starts = np.unique(a[by], return_index=True)
    near = pa.StructArray.from_arrays(
        [pa.array(ids[b[by]]), pa.array(metres[by], pa.float64()), pa.array(back[by], pa.int32())], ["earlier_id", "metres", "days"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(by)), pa.int32()), near)
    return events.select(PLACE).take(pa.array(asking)).append_column("near", lists)


def nearest_earlier(events: DataFrame, path: str, k: int = 3, days: int = 28) -> DataFrame:
    """(kind, id, rank, earlier_id, metres, days): the `k` nearest events of the `days` days before each event.

    `events` (kind, id, x, y, day) has no nulls, whole numbers as ids and each id once a kind. Of
    events equally near, the latest comes first, then the smallest id. Events with fewer than `k`
    such predecessors have fewer rows. The events are written to `path`, a new folder.
    """
    events.select("kind", "id", "x", "y", "day").write.parquet(path)
    events = events.sparkSession.read.parquet(path)
    # No answer holds more than k events of one place and day.
    first = F.row_number().over(Window.partitionBy(*PLACE).orderBy("id"))
    candidates = events.withColumn("first", first).where(F.col("first") <= k).withColumn("day", F.unix_date("day"))
    stretch = lambda day: F.floor(day / (STRETCH * days))
    own = stretch(F.col("day"))
    dealt = candidates.select("kind", "id", "x", "y", "day", "first", own.alias("own"),
                              F.explode(F.sequence(own, stretch(F.col("day") + days))).alias("stretch"))
    dealt = dealt.select("kind", "id", "x", "y", "day", "stretch", ((F.col("first") == 1) & (F.col("own") == F.col("stretch"))).alias("asks"))
    answers = dealt.groupBy("kind", "stretch").applyInArrow(
        lambda some: _search(some, k, days),
        "kind string, x double, y double, day int, near array<struct<earlier_id: bigint, metres: double, days: int>>")
    answers = answers.withColumn("day", F.date_from_unix_date("day"))
    # Size estimates don't see how many answers a small file has, so neither side may be broadcast by them.
    found = events.hint("merge").join(answers, PLACE).select("kind", "id", F.posexplode("near").alias("rank", "e"))
    return found.select("kind", "id", (F.col("rank") + 1).alias("rank"), "e.earlier_id", "e.metres", "e.days")
