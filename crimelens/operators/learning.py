"""Model features and pipelines built with Spark ML (distributed training, no local models)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import hour_of, parse_date
from crimelens.functions.geometry import grid_cell, in_viewport


def incident_features(df: DataFrame) -> DataFrame:
    """Adds hour, weekday, month and viewport cell (-1 outside) as model inputs."""
    d = parse_date("date_text")
    cx, cy = grid_cell()
    inside = in_viewport()
    return df.withColumns({
        "f_hour": F.coalesce(hour_of("time_text"), F.lit(-1)).cast("string"),
        "f_weekday": F.coalesce(F.dayofweek(d), F.lit(0)).cast("string"),
        "f_month": F.coalesce(F.month(d), F.lit(0)).cast("string"),
        "f_cell": F.when(inside, F.concat_ws(":", cx, cy)).otherwise(F.lit("outside")),
        "f_category": F.coalesce(F.col("category"), F.lit("(none)")),
        "f_district": F.coalesce(F.col("district"), F.lit("(none)")),
        "f_day_of_week": F.coalesce(F.col("day_of_week"), F.lit("(none)")),
    })


def one_hot_stages(columns: list[str]) -> tuple[list, str]:
    """Index and one-hot encode string columns, unseen values to a spare slot; returns stages and output."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in columns]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in columns], outputCols=[f"{c}_v" for c in columns],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in columns], outputCol="features")
    return [*idx, enc, asm], "features"


def combinations(rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(columns..., label, n): the distinct combinations of features and label, with their number of rows."""
    return rows.groupBy(*columns, label).agg(F.count(F.lit(1)).cast("double").alias("n"))


def fit_logistic(counted: DataFrame, columns: list[str], label: str, max_iter: int = 50, reg: float = 0.01,
                 family: str = "auto") -> PipelineModel:
    """The model that `combinations` stand for: the same as if it were fitted on their single rows.

    `counted` is read several times: give a written table. Its variances are divided by less than the
    number of rows less one, by the same factor for every feature, so the penalty on them is scaled back.
    """
    total, squares = counted.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    if total and total > 1:
        reg *= (total - squares / total) / (total - 1)
    return logistic_pipeline(columns, label, max_iter, reg, family, weight="n").fit(counted)


def logistic_pipeline(columns: list[str], label: str, max_iter: int = 50, reg: float = 0.01,
                      family: str = "auto", weight: str | None = None) -> Pipeline:
    stages, feats = one_hot_stages(columns)
    lr = LogisticRegression(featuresCol=feats, labelCol=label, maxIter=max_iter, regParam=reg,
                            family=family, probabilityCol="probability", predictionCol="prediction")
    if weight:
        lr.setWeightCol(weight)
    return Pipeline(stages=[*stages, lr])


def time_split(df: DataFrame, column: str = "reported_at", train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows filed before the day on which `train_share` of all rows is reached, and the rest.

    Counts by day decide, so the cut is the same however the rows are partitioned, and
    only a row for each day comes to the driver.
    """
    day = F.to_date(column)
    days = df.groupBy(day.alias("day")).count().where("day is not null").orderBy("day").collect()
    left = train_share * sum(r["count"] for r in days)
    cut = None
    for r in days:
        cut, left = r["day"], left - r["count"]
        if left <= 0:
            break
    before = day < F.lit(cut).cast("date")
    return df.where(before), df.where(~before)


def kmeans_centres(points: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 40) -> DataFrame:
    """(cluster, centre_x, centre_y, n) from distributed k-means over (x, y)."""
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points.select("x", "y"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    sizes = model.transform(feats).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    centres = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_x double, centre_y double")
    return centres.join(sizes, "cluster", "left").select(
        "cluster", "centre_x", "centre_y", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
