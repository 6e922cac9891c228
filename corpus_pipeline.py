"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, personal data is
replaced by the name of its kind, sources are mixed to their target weights, and the
result is tokenized and packed. Every stage is written before the next one reads it, so a
lost executor never sends the work back beyond the stage at hand.

Documents without text or without id pass every filter; a text that is null or empty ends up as
its end token alone. Of repeated rows one stays. Further columns are kept until the last stage,
whatever their names. Without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm import mixing, near_duplicates, packing, personal_data, toxicity
from crimelens.llm.tables import load, written


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, toxicity.fit(docs, load(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    hidden = personal_data.without_personal_data(docs, personal_data.fit(docs))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
