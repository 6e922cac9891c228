"""Document fingerprints: one-permutation MinHash with a few bits for each bin.

A text's word shingles are hashed once. The leading bits of a hash name its bin, each bin
keeps its least hash, and of that only the low-order bits. An empty bin takes the value of
the first filled one in an order of its own, the same for all texts (optimal densification),
so two sets' bins agree as often as the sets overlap. Few bits also agree by chance,
which the likeness corrects for.

A text with fewer words than a shingle is one shingle; null, empty and blank texts have an
empty fingerprint, which is like itself (1) and unlike all others (0). Ids may repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.near_duplicates import SHINGLE, shingle_sets
from crimelens.llm.tables import by_batch, load

BINS_LOG2 = 9
BITS = 4
BINS = 1 << BINS_LOG2

_ORDER = np.random.Generator(np.random.PCG64(8)).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


def bins(shingles: np.ndarray) -> np.ndarray:
    """The low-order bits that each bin keeps of a sorted, not empty set of 64-bit hashes."""
    place = (shingles >> np.uint64(64 - BINS_LOG2)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    filled = np.zeros(BINS, bool)
    filled[place[first]] = True
    out = np.zeros(BINS, np.uint8)
    out[place[first]] = shingles[first].astype(np.uint8) & np.uint8((1 << BITS) - 1)
    empty = np.flatnonzero(~filled)
    for width in (8, BINS):  # most find a filled bin soon
        tried = _ORDER[empty, :width]
        found = filled[tried]
        some = found.any(axis=1)
        out[empty[some]] = out[tried[some, found[some].argmax(axis=1)]]
        empty = empty[~some]
        if not len(empty):
            break
    return out


def pack(values: np.ndarray) -> str:
    return (values[0::2] << BITS | values[1::2]).tobytes().hex()


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """Estimated Jaccard similarity of two texts from their bins, None being the empty set's."""
    if a is None or b is None:
        return float(a is None and b is None)
    chance = 0.5**BITS
    return max(0.0, (float((a == b).mean()) - chance) / (1 - chance))


def _of(texts: list[str]) -> list[np.ndarray | None]:
    return [bins(x) if len(x) else None for x in shingle_sets(pa.array(texts, pa.large_string()), SHINGLE)]


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every row; the fingerprint is a hexadecimal string."""
    run = lambda b: {key: b.column(0), "fingerprint": ["" if x is None else pack(x) for x in _of(b.column(1).to_pylist())]}
    return by_batch(docs, [F.col(key), F.col(text)], run, f"{key} {docs.schema[key].dataType.simpleString()}, fingerprint string")


def _edits(batches):
    """Compares each text with the next one and with a mixture of both; rows come sorted by slice."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    hexed = lambda x: "" if x is None else pack(x)
    last, closed = None, None
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            slices, guests, keys, texts = (part.column(i).to_pylist() for i in range(4))
            texts = [t or "" for t in texts]
            pairs = []
            for row in zip(slices, guests, keys, texts, _of(texts)):
                if row[0] == closed:  # a guest's place in the order is in another slice
                    continue
                if last is not None:
                    pairs.append((last, row))
                last, closed = (None, row[0]) if row[1] else (row, None)
            edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for (*_, t, _), (*_, after, _) in pairs]
            rows = [(a[2], len(a[3]), hashlib.sha256(text.encode()).hexdigest(), hexed(a[4]), hexed(mix), likeness(a[4], mix), likeness(a[4], b[4]))
                    for (a, b), text, mix in zip(pairs, edited, _of(edited))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from a different one, for every row with an id.

    The second half of each text is replaced by the beginning of the text next in the order of
    ids; after the last comes the first. The rows are cut into slices by id, and each
    slice is also sent the row that follows it, so texts are shuffled once.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    n = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = rows.select("k").orderBy(F.xxhash64("k")).limit(4 * n).toArrow()["k"].to_numpy()
    least = rows.agg(F.min("k")).first()[0]
    starts = np.unique(np.append(np.sort(drawn)[::4], least if least is not None else 0).astype(np.int64))

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        ids = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(starts, ids, "right") - 1
        return pa.array([[2 * k, 2 * ((k - 1) % len(starts)) + 1] if first else [2 * k]
                         for k, first in zip(own.tolist(), (starts[own] == ids).tolist())], pa.list_(pa.int32()))

    dealt = (rows.withColumn("place", F.explode(places("k")))
             .select(F.expr("place div 2").cast("int").alias("slice"), (F.col("place") % 2 == 1).alias("guest"), "k", "t")
             .repartition("slice").sortWithinPartitions("slice", "guest", "k", "t"))
    return dealt.mapInArrow(_edits, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                    "near_edited double, near_next double").withColumnRenamed("doc_id", key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return edited_likeness(load(spark, folder, "documents"))
