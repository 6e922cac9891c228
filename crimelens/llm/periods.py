"""Periodic runs: stretches of a text that repeat themselves word for word, at least twice.

A run has a smallest period q: words q apart are equal all along it, and no neighbouring
word can join. Generators that got stuck and pages that repeat a block leave such runs.

Short periods are found by comparing the text with itself at every lag. Longer ones are found
scale by scale, periods doubling from one to the next: the least hash of each window of short
word sequences is marked, and because windows a period apart are equal inside a run, so are
their marks. Pairs of equal marks seed candidates, which are extended both ways by comparing
hashes of ever longer stretches, and then checked word by word.

A sequence that repeats itself closely marks a chain of evenly spaced places. Two chains can
only be a period apart in as many ways as they have places together, so each place meets
the ends of neighbouring chains, not all of their places.

Null, empty and short texts have no runs. Rows are judged one by one, so ids may repeat or be
null. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.llm import words as w
from crimelens.llm.tables import by_batch

SHORTEST = 12  # words in a run
LAGS = 32  # periods up to this are found by comparing at every lag
CHAINS = 8  # a scale's marks of one sequence, when not chained, are so far apart that no more lie within its periods


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest stretch of at least `least` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def at_lag(values: np.ndarray, lag: int, shortest: int) -> np.ndarray:
    """Runs (start, end, period) whose words `lag` apart are equal."""
    if len(values) <= lag:
        return np.zeros((0, 3), np.int64)
    starts, ends = _stretches(values[:-lag] == values[lag:], max(lag, shortest - lag))
    return np.column_stack((starts, ends + lag, np.full(len(starts), lag)))


def marks(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the least of every `size` neighbouring sequences of `size` words, the first of equal ones."""
    runs = w.windows(values, size, int(w.BASE))
    low = np.uint64((1 << 31) - 1)
    least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width < size and len(least):
        step = min(width, size - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = np.unique((least & low).astype(np.int64))
    return runs[place], place


def seeds(values: np.ndarray, size: int) -> np.ndarray:
    """Pairs (place, period) of equal marks that lie between 2 * size and 4 * size words apart."""
    hashes, place = marks(values, size)
    order = np.lexsort((place, hashes))
    hashes, place = hashes[order], place[order]
    if len(place) < 2:
        return np.zeros((0, 2), np.int64)
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (np.diff(place) > size // 2))
    chain, heads = np.cumsum(new) - 1, np.flatnonzero(new)
    tails = np.append(heads[1:], len(place)) - 1
    found = []
    for step in (*range(-CHAINS, 0), *range(1, CHAINS + 1)):
        other = chain + step
        at = np.flatnonzero((other >= 0) & (other < len(heads)))
        at = at[hashes[at] == hashes[heads[other[at]]]]
        for ends in (heads, tails):
            end = place[ends[other[at]]]
            apart = np.abs(place[at] - end)
            near = (apart > 2 * size) & (apart <= 4 * size)
            found.append(np.column_stack((np.minimum(place[at], end)[near], apart[near])))
    return np.unique(np.concatenate(found), axis=0)


def extended(values: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """(start, end, period) of the longest stretch around each place whose words a period apart are equal."""
    place, lag = pairs.T
    n = len(values)
    factors = w.powers(int(w.BASE), n + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * factors[:n])))
    equal = lambda a, b: (sums[b] - sums[a]) * factors[lag] == sums[b + lag] - sums[a + lag]

    def reach(most, alike):
        """The most words that are alike; equal stretches have equal hashes, so it is never too few."""
        low, high = np.zeros(len(place), np.int64), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = alike(middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low

    ahead = reach(n - lag - place, lambda k: equal(place, place + k))
    behind = reach(place, lambda k: equal(place - k, place))
    return np.unique(np.column_stack((place - behind, place + ahead + lag, lag)), axis=0)


def runs(values: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """All runs (start, end, period) of a sequence of word hashes, none of them over `longest` words, by start and period."""
    found = [at_lag(values, lag, shortest) for lag in range(1, min(LAGS, longest // 2) + 1)]
    size = LAGS // 2
    while longest > 4 * size:
        some = extended(values, seeds(values, size))
        for start, end, lag in some[some[:, 1] - some[:, 0] >= np.maximum(shortest, 2 * some[:, 2])].tolist():
            right = np.array_equal(values[start:end - lag], values[start + lag:end])
            found.append(np.array([[start, end, lag]]) if right else at_lag(values, lag, shortest))
        size *= 2
    out = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    out = out[np.lexsort((out[:, 2], out[:, 1], out[:, 0]))]
    # A multiple of a run's period gives the same stretch; its smallest period comes first.
    out = out[np.append(True, (np.diff(out[:, :2], axis=0) != 0).any(axis=1))] if len(out) else out
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _separated(part: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some texts with a value of its own between every two, and each text's first place."""
    values, n = w.hashes(part), len(part.counts)
    first = part.bounds[:-1] + np.arange(n)
    out = w.mix(np.arange(len(values) + n, dtype=np.uint64) + w.BASE)
    inner = np.ones(len(out), bool)
    inner[first + part.counts] = False
    out[inner] = values
    return out, first


def _collapsed(batch: pa.RecordBatch, shortest: int) -> dict:
    counts, found, kept = [], [], []
    for part in w.split(batch.column(1)):
        values, first = _separated(part)
        some = runs(values, int(part.counts.max(initial=0)), shortest)
        text = np.searchsorted(first, some[:, 0], "right") - 1
        change = np.bincount(some[:, 0] + some[:, 2], minlength=len(values) + 1) - np.bincount(some[:, 1], minlength=len(values) + 1)
        gone = np.cumsum(change) > 0
        counts.append(np.bincount(text, minlength=len(first)))
        found.append(np.column_stack((some[:, 0] - first[text], some[:, 1] - some[:, 0], some[:, 2])))
        data, bounds = part.data.tobytes(), part.bounds.tolist()
        for k, at in enumerate(first.tolist()):
            rest = np.flatnonzero(~gone[at:at + part.counts[k]]) + bounds[k]
            kept.append(b" ".join([data[i:j] for i, j in zip(part.starts[rest].tolist(), part.ends[rest].tolist())]).decode())
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x), pa.int64()) for x in rows.T], ["start", "length", "period"])
    return {"k": batch.column(0), "text": pa.array(kept, pa.string()), "runs": pa.ListArray.from_arrays(pa.array(ends), structs)}


def without_runs(docs: DataFrame, shortest: int = SHORTEST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, runs): each text with every run cut down to its first period, and the runs that it had.

    The words kept are joined by single spaces. Runs are (start, length, period) in words, by start and period.
    """
    kind = docs.schema[key].dataType.simpleString()
    return by_batch(docs, [F.col(key).alias("k"), F.col(text).alias("t")], lambda b: _collapsed(b, shortest),
                    f"k {kind}, text string, runs array<struct<start:bigint,length:bigint,period:bigint>>").withColumnRenamed("k", key)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the text without them."""
    long = F.col("longest.length")
    order = lambda r: F.struct((-r["length"]).alias("a"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = without_runs(docs).withColumn("longest", F.array_min(F.transform("runs", order)))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                        F.floor(1000 * long / F.col("longest.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
                        F.sha2("text", 256).alias("collapsed_sha256"))
