"""Exact search for the vectors with the largest inner products.

Components are quantised to integers, and each one is a term: a block of candidates is
turned into postings, the rows with a weight for each term. Term after term, every posting
adds its weighted row of query weights to a dense array of scores. The best of each block
are selected without sorting it and merged with the best so far, so a task ends with
one short list a query, and Spark merges the lists.

Queries are dealt to blocks and candidates to parts, both of bounded size, and every block meets
every part in a task of its own. No vector passes through the driver, and the plan is the same
for any number of queries.

Vectors that are null, or hold a null or non-finite component, take no part. A component
that a shorter vector lacks counts as 0. Rows that share an id are candidates of their
own, but one query: the least of their vectors; none of them is compared with it. Rows with a null id
are neither queries nor candidates. With fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.tables import load

BEST = 5
SCALE = 256
QUERY_BLOCK = 1 << 14  # queries that a task holds with their scores, about
PART = 1 << 14  # candidates that they meet there, about
STEP = 1 << 24  # scores in memory at once
NONE = np.iinfo(np.int64).min


def usable(vector: str) -> Column:
    """Whether a vector holds finite numbers only."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, odd)


def quantised(vectors: pa.Array, scale: int) -> np.ndarray:
    """Rows of floor(scale * x), the missing ends of shorter vectors being 0."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(scale * out), -2.0**62, 2.0**62).astype(np.int64)


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of every row with every query, accumulated a term at a time."""
    terms = min(queries.shape[1], rows.shape[1])
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(terms, 1)
    kind = np.int32 if most < 2**31 else np.int64
    out = np.zeros((len(rows), len(queries)), kind)
    weights, postings = np.ascontiguousarray(queries.T.astype(kind)), rows.T.astype(kind)
    for term in range(terms):
        at = np.flatnonzero(postings[term])
        if len(at) == len(rows):
            out += postings[term][:, None] * weights[term]
        elif len(at):
            out[at] += postings[term][at, None] * weights[term]
    return out


def _search(batches, ids: np.ndarray, queries: np.ndarray, best: int, scale: int):
    top = np.full((len(ids), best), NONE)
    owner = np.zeros((len(ids), best), np.int64)
    step = max(64, STEP // len(ids) // 8)
    for batch in batches:
        for first in range(0, len(batch), step):
            part = batch.slice(first, step)
            names = part.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(names, kind="stable")  # of equal scores, the smaller id comes first
            names = names[order]
            found = scores(queries, quantised(part.column(1), scale)[order]).T.astype(np.int64)
            own_from, own_to = np.searchsorted(names, ids, "left"), np.searchsorted(names, ids, "right")
            for q in np.flatnonzero(own_to > own_from):
                found[q, own_from[q]:own_to[q]] = NONE
            keep = min(best, len(names))
            if keep < len(names):
                least = np.partition(found, -keep, axis=1)[:, -keep]
                above = found > least[:, None]
                ties = found == least[:, None]
                taken = above | ties & (np.cumsum(ties, axis=1) <= (keep - above.sum(axis=1))[:, None])
                place = np.nonzero(taken)[1].reshape(len(ids), keep)
            else:
                place = np.broadcast_to(np.arange(keep), (len(ids), keep))
            both = np.hstack((top, np.take_along_axis(found, place, 1)))
            owners = np.hstack((owner, names[place]))
            order = np.lexsort((owners, -np.maximum(both, NONE + 1)), axis=1)[:, :best]
            top, owner = np.take_along_axis(both, order, 1), np.take_along_axis(owners, order, 1)
    q, rank = np.nonzero(top > NONE)
    yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(owner[q, rank]), pa.array(top[q, rank])], names=["query_id", "vec_id", "score"])


def _meet(batches, best: int, scale: int):
    """The best candidates of each meeting of a block and a part; rows come sorted by meeting, its queries first."""
    def pieces():
        for batch in batches:
            names = np.stack([batch.column(i).to_numpy() for i in range(3)])
            edges = [0, *np.flatnonzero((np.diff(names) != 0).any(axis=0)) + 1, len(batch)]
            for first, last in zip(edges, edges[1:]):
                if first < last:
                    yield names[:, first].tolist(), batch.slice(first, last - first).select([3, 4])

    for _, some in groupby(pieces(), key=lambda x: x[0][:2]):
        kinds = groupby(some, key=lambda x: x[0][2])
        asked = [part for _, part in next(kinds)[1]]
        candidates = next(kinds, None)
        if candidates:
            asked = pa.Table.from_batches(asked).combine_chunks()
            queries = quantised(asked["v"].combine_chunks(), scale)
            yield from _search((part for _, part in candidates[1]), asked["k"].to_numpy(), queries, best, scale)


def nearest(vectors: DataFrame, queries: DataFrame, best: int = BEST, scale: int = SCALE, key: str = "vec_id",
            vector: str = "embedding", block: int = QUERY_BLOCK, part: int = PART) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `queries`, its best candidates in `vectors`; ids are integers."""
    pick = lambda df: df.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("k"), F.col(vector).alias("v"))
    candidates, asked = pick(vectors), pick(queries).groupBy("k").agg(F.min("v").alias("v"))
    blocks, parts = (max(1, -(-df.count() // size)) for df, size in ((pick(queries), block), (candidates, part)))
    own = lambda count: F.pmod(F.xxhash64("k"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    met = (asked.select(own(blocks).alias("i"), every(parts).alias("j"), F.lit(0).alias("kind"), "k", "v")
           .unionAll(candidates.select(every(blocks).alias("i"), own(parts).alias("j"), F.lit(1).alias("kind"), "k", "v"))
           .repartition("i", "j").sortWithinPartitions("i", "j", "kind"))
    found = met.mapInArrow(lambda b: _meet(b, best, scale), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = load(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
