"""Predictive models: arrest outcome, offense category and patrol hot-spot centres."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.geometry import in_viewport
from crimelens.functions.outcomes import is_arrested
from crimelens.operators import learning
from crimelens.operators.counts import only
from crimelens.operators.descriptions import filed_by, predicted_labels
from crimelens.operators.versions import current_versions
from crimelens.plans.tables import Tables, job
from crimelens.workspace import run_folder

ARREST_FEATURES = ["f_category", "f_district", "f_day_of_week", "f_hour", "f_cell"]
CATEGORY_FEATURES = ["f_hour", "f_weekday", "f_district"]


def _current(t: Tables) -> DataFrame:
    """Current record versions: later resolutions replace earlier ones and repeats count once.

    Training reads them many times, so they are reduced once and written without the long texts.
    """
    path = run_folder(t.spark, "model_input")
    current_versions(t.incidents.drop("descript", "address", "incident_num")).write.parquet(path)
    return t.spark.read.parquet(path)


def _fit(train: DataFrame, columns: list[str], label: str, **options) -> PipelineModel:
    """Each pass of the training reads the distinct combinations of features only, however many rows share them."""
    path = run_folder(train.sparkSession, "model_combinations")
    learning.combinations(train, columns, label).write.parquet(path)
    return learning.fit_logistic(train.sparkSession.read.parquet(path), columns, label, **options)


@job
def arrest_classifier(t: Tables, train_share: float = 0.8) -> DataFrame:
    """Held-out predictions of arrest from category, district, weekday, hour and map cell.

    Trains a logistic regression on the records filed before the `train_share` quantile
    of filing time and scores the later ones: (pd_id, reported_at, arrested, p_arrest,
    predicted), arrested and predicted being 0/1.
    """
    rows = learning.incident_features(_current(t)).withColumn(
        "arrested", is_arrested("resolution").cast("double"))
    train, test = learning.time_split(rows, train_share=train_share)
    model = _fit(train, ARREST_FEATURES, "arrested", family="binomial")
    scored = model.transform(test)
    return scored.select(
        "pd_id", "reported_at", F.col("arrested").cast("int").alias("arrested"),
        vector_to_array("probability")[1].alias("p_arrest"),
        F.col("prediction").cast("int").alias("predicted"))


@job
def category_classifier(t: Tables, train_share: float = 0.8) -> DataFrame:
    """Held-out category probabilities from time and place.

    Multinomial logistic regression on hour, weekday and district (finer place and
    month features overfit without improving held-out log loss), trained on earlier filings: (pd_id, category, predicted_category, p_predicted,
    p_actual), the last being the probability given to the true category.
    """
    from pyspark.ml.feature import IndexToString, StringIndexer

    rows = learning.incident_features(_current(t).where(F.col("category").isNotNull()))
    labeler = StringIndexer(inputCol="category", outputCol="label").fit(rows)
    rows = labeler.transform(rows)
    train, test = learning.time_split(rows, train_share=train_share)
    model = _fit(train, CATEGORY_FEATURES, "label", family="multinomial", max_iter=40, reg=0.1)
    scored = model.transform(test)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labeler.labels)
    probs = vector_to_array("probability")
    return to_label.transform(scored).select(
        "pd_id", "category", "predicted_category",
        F.array_max(probs).alias("p_predicted"),
        F.try_element_at(probs, (F.col("label") + 1).cast("int")).alias("p_actual"))


@job
def category_from_description(t: Tables, past_share: float = 0.9) -> DataFrame:
    """(pd_id, reported_at, category, predicted): the category that each newly filed description points to.

    Learns from the rows up to the filing time by which `past_share` of all rows were filed, and judges the
    later ones: missing categories can be filled, and those that differ from the prediction be reviewed.
    """
    rows = t.incidents.select("pd_id", "reported_at", "category", "descript")
    until = F.lit(filed_by(rows, "reported_at", past_share)).cast("timestamp_ntz")
    new = rows.where(F.col("reported_at") > until).dropDuplicates(["pd_id", "reported_at"])
    labelled = predicted_labels(rows.where(F.col("reported_at") <= until), new, "descript", "category")
    return labelled.select("pd_id", "reported_at", "category", "predicted")


@job
def kmeans_drug_hotspots(t: Tables, k: int = 8, label: str = "DRUG/NARCOTIC") -> DataFrame:
    """(cluster, centre_x, centre_y, n): k patrol centres for drug offenses inside the viewport."""
    pts = only(t.incidents.select("category", "x", "y"), "category", [label]).where(in_viewport())
    return learning.kmeans_centres(pts, k=k)
