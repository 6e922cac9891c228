"""Toxicity: a string-kernel support vector machine, fitted on labelled texts, scores every text.

A null or empty text scores like a harmless one; ids may repeat or be null, since each
row is scored by itself. Label rows with a null label teach nothing, and with one class
only, every text scores that class's share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm import string_kernel
from crimelens.llm.tables import by_batch, is_held_out, load, small_batches

THRESHOLD = 0.3
TOXIC_TEXTS = 1000  # most texts of either label that a model is fitted on
CLEAN_TEXTS = 2000


def fit(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS, clean_texts: int = CLEAN_TEXTS,
        label: str = "toxic", key: str = "doc_id", text: str = "text") -> string_kernel.Model:
    """Fit on a hash sample of the labelled texts, at most so many of either label.

    Only the sample, of stated size, comes to the driver; rows that `is_held_out` marks
    are never used.
    """
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y"))
    known = known.where(F.col("k").isNotNull() & F.col("y").isin(0, 1) & ~is_held_out("k"))
    totals = dict(known.groupBy("y").count().collect())
    order = [F.xxhash64("k"), F.col("k")]
    sample = (known.where("y = 1").orderBy(*order).limit(toxic_texts)
              .unionByName(known.where("y = 0").orderBy(*order).limit(clean_texts)))
    rows = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(sample), "k")
            .groupBy("k", "y").agg(F.min("t").alias("t")).collect())  # an id that repeats counts once
    rows.sort(key=lambda r: (r["k"], r["t"] or ""))
    share = min(1.0, clean_texts / max(1, totals.get(0, 0))) / min(1.0, toxic_texts / max(1, totals.get(1, 0)))
    return string_kernel.train([r["t"] for r in rows], np.array([r["y"] for r in rows], int), 1 / share)


def score(docs: DataFrame, model: string_kernel.Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): the probability that the row's text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return by_batch(docs, [F.col(key).alias("k"), F.col(text).alias("t")],
                    lambda b: {key: b.column(0), "score": string_kernel.scores(b.column(1), shared.value)},
                    f"{key} {docs.schema[key].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: string_kernel.Model, threshold: float = THRESHOLD,
                  text: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(string_kernel.scores(batch.column(place), shared.value) < threshold))

    small_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, whether it was held out of training, and the prediction."""
    docs = load(spark, folder, "documents")
    scored = score(docs, fit(docs, load(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
