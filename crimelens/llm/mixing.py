"""Mixing of sources: a corpus in which every source holds its share of the words.

Sources share a budget of words by weight. No source may repeat more than `MOST` times; what
one cannot take goes to the others by weight. A document is then emitted floor(rate)
times, and once more with probability equal to the rest of the rate, decided by a hash of
its id: reruns agree, and no document needs to know of another.

A null text holds no words. Null is a source of its own, after all others. Repeated rows
are documents of their own that share one decision, as are rows with a null id. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.tables import load, written

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5  # words of the mix for each word of the input
MOST = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST) -> DataFrame:
    """(source, source_size, target) from rows of (source, size); `weights` repeat over the sources by name.

    A source is full at `most` times its size. Ordered by how soon they fill up, a source
    is full if the words left after all before it would, by weight, give it more than that.
    The first that isn't sets the level for the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    full = F.col("source_size") * most
    by_fill = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) * F.lit(min(budget, most))
    level = (words - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
              .withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < full)
              .withColumn("turn", F.row_number().over(by_fill)))
    shared = F.min_by("level", F.when(F.col("open"), F.col("turn"))).over(everything)
    final = F.when(F.col("open"), F.coalesce(shared, F.lit(0.0)) * F.col("weight")).otherwise(full)
    return filled.select("source", "source_size", F.least(final, full).alias("target"))


def copies(key: str, rate: Column, seed: int = 0) -> Column:
    """How often a document with this id is emitted at this rate."""
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")


def plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST, seed: int = 0,
         key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, size, source_size, target, copies) for each document."""
    sizes = written(docs.select(F.col(key).alias("k"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, budget, most), "targets").withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("k").alias(key), "size", "source_size", "target", copies("k", rate, seed).alias("copies")))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST, seed: int = 0,
          key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: rows of `docs`, each as often as its source's rate asks for."""
    sizes = docs.select(F.col(source).alias("source"), word_count(text).alias("size"))
    targets = written(source_targets(sizes, weights, budget, most), "targets").toDF("source", "source_size", "target")
    rate = F.when(targets["source_size"] > 0, F.least(targets["target"] / targets["source_size"], F.lit(most))).otherwise(0.0)
    rates = targets.select(targets["source"].alias("_mix_source"), rate.alias("_mix_rate"))
    joined = docs.join(rates, docs[source].eqNullSafe(rates["_mix_source"]))
    often = joined.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), copies(key, F.col("_mix_rate"), seed))))
    return often.select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    return (plan(load(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
