"""Removal of passages that occur more than once in a corpus.

A passage is a window of neighbouring words. Every task counts its windows in a count-min
sketch; the merged sketch never counts a window too low, so only windows that it holds
for repeated are grouped exactly. Most of those are repeated, and one that occurs often is
summed within each task, so what comes back to the texts is the short list of windows
that turned out to stand alone.

A window enters the sketch through its anchor, the least of the hashes of the shorter
runs of words in it. Equal windows have equal anchors at equal places, so an anchor
occurs at least as often as its window, while neighbouring windows mostly share one:
the sketch holds an eighth of the entries that windows themselves would take.

The sketch has one size for all inputs and suits about a billion words. Beyond that more and
more windows that stand alone look repeated and are grouped, too: results stay exact, while
the prefilter saves less.

A null, empty or short text has no window and keeps all of its words. A repeated row
repeats all windows of its text. Rows may share an id, or have none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm import words as w
from crimelens.llm.tables import by_batch, load, written

WINDOW = 35
ROWS = 2  # counters that each anchor has in the sketch
CELL_BITS = 27  # counters in a row; the merged sketch takes ROWS * 2**CELL_BITS bits whatever the input
BLOCK_BITS = 20
FLUSH = 1 << 21

_SECOND = 0xD6E8FEB86659FD93


def anchors(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of each window of `size` word hashes."""
    short = max(1, size * 4 // 7)
    runs = w.windows(values, short, int(w.BASE))
    low = np.uint64((1 << 31) - 1)
    least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width < size - short + 1:
        step = min(width, size - short + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & low).astype(np.int64)
    return runs[place], place


def cells(hashes: np.ndarray, row: int) -> np.ndarray:
    """The counter of each hash in a row of the sketch."""
    return w.mix(hashes + np.uint64(row + 1)) >> np.uint64(64 - CELL_BITS)


def _counted(batches, size: int):
    """Counters that a task's anchors raise to one and to more, by block of the sketch."""
    def flush(found):
        out = {"block": [], "once": [], "more": []}
        found = np.concatenate(found)
        for row in range(ROWS):
            cell, count = np.unique(cells(found, row), return_counts=True)
            block = (cell >> np.uint64(BLOCK_BITS)).astype(np.int64)
            inner = (cell & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
            edges = np.searchsorted(block, np.arange((1 << CELL_BITS - BLOCK_BITS) + 1))
            for k in np.unique(block):
                some = slice(edges[k], edges[k + 1])
                out["block"].append((row << CELL_BITS - BLOCK_BITS) + int(k))
                out["once"].append(inner[some][count[some] == 1].tobytes())
                out["more"].append(inner[some][count[some] > 1].tobytes())
        return pa.RecordBatch.from_pydict(out, schema=pa.schema([("block", pa.int32()), ("once", pa.binary()), ("more", pa.binary())]))

    found, n = [], 0
    for batch in batches:
        for part in w.split(batch.column(0)):
            values = w.hashes(part)
            starts = w.whole(part, values, size)
            if len(starts):
                hashes, place = anchors(values, size)
                new = np.append(True, np.diff(place[starts]) > 0)
                found.append(hashes[starts][new])
                n += int(new.sum())
            if n >= FLUSH:
                yield flush(found)
                found, n = [], 0
    if n:
        yield flush(found)


def _merged(batches):
    """Add up the tasks' counters, which come sorted by block; keep one bit: more than once."""
    block, sums = None, None
    out = lambda: pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(sums > 1).tobytes()]},
                                             schema=pa.schema([("block", pa.int32()), ("bits", pa.binary())]))
    for batch in batches:
        for k, once, more in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if k != block:
                if block is not None:
                    yield out()
                block, sums = k, np.zeros(1 << BLOCK_BITS, np.uint8)
            at = np.frombuffer(once, np.uint32)
            sums[at] = np.minimum(sums[at] + 1, 2)
            sums[np.frombuffer(more, np.uint32)] = 2
    if block is not None:
        yield out()


def sketch(docs: DataFrame, size: int = WINDOW, text: str = "text") -> np.ndarray:
    """For each row of the sketch, a bit string of the counters above one (32 MB in all)."""
    counted = docs.select(F.col(text).alias("t")).mapInArrow(lambda b: _counted(b, size), "block int, once binary, more binary")
    merged = counted.repartition("block").sortWithinPartitions("block").mapInArrow(_merged, "block int, bits binary")
    bits = np.zeros((ROWS, 1 << CELL_BITS - 3), np.uint8)
    span = 1 << BLOCK_BITS - 3
    for block, part in merged.collect():
        row, k = divmod(block, 1 << CELL_BITS - BLOCK_BITS)
        bits[row, k * span:(k + 1) * span] = np.frombuffer(part, np.uint8)
    return bits


def suspects(part: w.Words, values: np.ndarray, bits: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows that the sketch holds for repeated."""
    starts = w.whole(part, values, size)
    if not len(starts):
        return starts
    hashes, place = anchors(values, size)
    place = place[starts]
    new = np.append(True, np.diff(place) > 0)
    found = hashes[starts][new]
    often = np.ones(len(found), bool)
    for row in range(ROWS):
        cell = cells(found, row)
        often &= (bits[row, (cell >> np.uint64(3)).astype(np.int64)] >> (7 - (cell & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return starts[often[np.cumsum(new) - 1]]


def _windows(batch: pa.RecordBatch, bits: np.ndarray, size: int) -> dict:
    first, second, row, place = [], [], [], []
    for part in w.split(batch.column(1)):
        values = w.hashes(part)
        at = suspects(part, values, bits, size)
        if len(at):
            text = np.repeat(np.arange(len(part.counts)), part.counts)[at]
            first.append(w.windows(values, size, int(w.BASE))[at].view(np.int64))
            second.append((w.windows(values, size, _SECOND)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            row.append(text + part.first)
            place.append((at - part.bounds[text]).astype(np.int32))
    join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
    return {"a": join(first, np.int64), "b": join(second, np.int32), "k": batch.column(0).take(pa.array(join(row, np.int64))),
            "h": batch.column(2).take(pa.array(join(row, np.int64))), "at": join(place, np.int32)}


def _kept(batch: pa.RecordBatch, bits: np.ndarray, size: int) -> dict:
    texts, alone = batch.column(1), batch.column(2)
    counts, removed, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), []
    for part in w.split(texts):
        at = suspects(part, w.hashes(part), bits, size)
        bounds = part.bounds
        covered = np.zeros(len(part.starts) + 1, np.int32)
        np.add.at(covered, at, 1)
        for k in range(len(part.counts)):
            single = alone[part.first + k]
            if single.is_valid:
                covered[bounds[k] + single.values.to_numpy()] -= 1
        heads = covered.cumsum()
        inside = heads[:-1].copy()
        inside[size:] -= heads[:-1][:-size] if len(inside) > size else 0
        gone = inside > 0
        counts[part.first:part.first + len(part.counts)] = part.counts
        sums = np.concatenate(([0], np.cumsum(gone)))
        removed[part.first:part.first + len(part.counts)] = sums[bounds[1:]] - sums[bounds[:-1]]
        data = part.data.tobytes()
        starts, ends = part.starts.tolist(), part.ends.tolist()
        for k in range(len(part.counts)):
            rest = np.flatnonzero(~gone[bounds[k]:bounds[k + 1]]) + bounds[k]
            kept.append(b" ".join([data[starts[i]:ends[i]] for i in rest.tolist()]).decode())
    return {"k": batch.column(0), "text": pa.array(kept, pa.string()), "n_words": counts, "n_removed": removed}


def without_repeats(docs: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, n_words, n_removed): each text without the words that any repeated window covers.

    Windows are judged on the input, the row itself included. The words kept are joined
    by single spaces.
    """
    kind = docs.schema[key].dataType.simpleString()
    bits = docs.sparkSession.sparkContext.broadcast(sketch(docs, size, text))
    rows = [F.col(key).alias("k"), F.col(text).alias("t"), F.xxhash64(text).alias("h")]
    alone = (by_batch(docs, rows, lambda b: _windows(b, bits.value, size), f"a bigint, b int, k {kind}, h bigint, at int")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), *(F.min(c).alias(c) for c in ("k", "h", "at")))
             .where("n = 1").groupBy("k", "h").agg(F.collect_list("at").alias("alone")))
    alone = written(alone, "lone_windows")
    texts = docs.select(*rows)
    joined = texts.join(alone, texts["k"].eqNullSafe(alone["k"]) & (texts["h"] == alone["h"]), "left").select(texts["k"], "t", "alone")
    return (by_batch(joined, [F.col("k"), F.col("t"), F.col("alone")], lambda b: _kept(b, bits.value, size),
                     f"k {kind}, text string, n_words bigint, n_removed bigint")
            .withColumnRenamed("k", key))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed with repeated passages, and a digest of the text kept."""
    cleaned = without_repeats(load(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
