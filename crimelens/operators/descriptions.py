"""Labels for written descriptions, learned from labelled ones.

A description seen before gets its most frequent label. Any other is judged by its words, by
a naive Bayes model over the most frequent ones. Descriptions that differ only in case or in
white space are the same, and are judged once however many rows hold them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimelens.workspace import run_folder

SMOOTHING = 0.1
VOCABULARY = 1 << 16  # words that the model knows


def filed_by(rows: DataFrame, at: str, share: float) -> datetime | None:
    """The least time by which at least `share` of all rows were filed; None without rows.

    Days are counted first, so that only the rows of one day are put in order.
    """
    def reached(counts: DataFrame, by: str, least: float):
        so_far = F.sum("n").over(Window.orderBy(by))
        return counts.withColumn("so_far", so_far).where(F.col("so_far") >= least).orderBy(by).first()

    counted = lambda df, by: df.groupBy(by.alias("t")).agg(F.count(F.lit(1)).alias("n"))
    days = counted(rows, F.to_date(at))
    total = days.agg(F.sum("n")).first()[0]
    if not total:
        return None
    need = share * total - 1e-6
    day = reached(days, "t", need)
    return reached(counted(rows.where(F.to_date(at) == F.lit(day["t"])), F.col(at)), "t", need - (day["so_far"] - day["n"]))["t"]


def plain(text: str) -> Column:
    """A description without regard to case and amount of white space; null reads as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\s]+", " "))


def predicted_labels(known: DataFrame, new: DataFrame, text: str, label: str, vocabulary: int = VOCABULARY) -> DataFrame:
    """The rows of `new` with the column `predicted`, learned from `known` alone; null if no row there has a label."""
    spark = new.sparkSession
    most = lambda n: F.min_by("label", F.struct(-F.col(n), "label")).alias("predicted")  # of equals, the first by name
    counts = known.where(F.col(label).isNotNull()).groupBy(plain(text).alias("key"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    path = run_folder(spark, "descriptions")  # read several times below
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    seen = counts.groupBy("key").agg(most("n"))
    asked = new.select(plain(text).alias("key")).distinct()

    labels = counts.groupBy("label").agg(F.sum("n").alias("rows"))
    words = F.array_remove(F.array_distinct(F.split("key", r"[^\p{L}\p{N}]+")), "").alias("words")
    texts, unseen = counts.select("label", "n", words).where(F.size("words") > 0), asked.join(seen, "key", "left_anti").select("key", words)
    if texts.isEmpty():
        judged = seen.limit(0)
    else:
        stages = [StringIndexer(inputCol="label", outputCol="index"), CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, binary=True),
                  NaiveBayes(labelCol="index", weightCol="n", smoothing=SMOOTHING)]
        model = Pipeline(stages=stages).fit(texts)
        names = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
        judged = names.transform(PipelineModel(model.stages[1:]).transform(unseen)).select("key", "predicted")

    usual = labels.agg(most("rows")).first()[0]
    named = new.withColumn("_key", plain(text)).join(seen.unionByName(judged).withColumnRenamed("key", "_key"), "_key", "left").drop("_key")
    return named.withColumn("predicted", F.coalesce("predicted", F.lit(usual).cast("string")))
