"""Estimates within their stated error, and models that beat their trivial baselines on held-out rows."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crimelens.operators import learning
from crimelens.plans import models, sketches


def test_distinct_addresses_within_five_percent(spark, mid_dir):
    inc = spark.read.parquet(os.path.join(mid_dir, "incidents.parquet"))
    exact = {r["district"]: r["e"] for r in inc.groupBy("district").agg(F.count_distinct("address").alias("e")).collect()}
    got = {r["district"]: r["addresses"] for r in sketches.approx_distinct_addresses(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= 0.05 * e


def test_heavy_addresses_bounds(spark, mid_dir):
    inc = spark.read.parquet(os.path.join(mid_dir, "incidents.parquet"))
    n = inc.count()
    exact = {r["address"]: r["c"] for r in inc.where("address IS NOT NULL").groupBy("address")
             .agg(F.count("*").alias("c")).collect()}
    got = {r["address"]: r["n"] for r in sketches.approx_heavy_addresses(spark, mid_dir).collect()}
    for a, c in exact.items():
        if c >= 0.011 * n:
            assert a in got
        if c < 0.009 * n:
            assert a not in got
    for a, v in got.items():
        assert abs(v - exact[a]) <= 0.001 * n


def _exact_quantile(values, q):
    s = sorted(values)
    k = max(1, math.ceil(q * len(s)))
    return s[k - 1]


def test_report_lag_quantiles_within_five_percent(spark, mid_dir):
    inc = spark.read.parquet(os.path.join(mid_dir, "incidents.parquet")).toPandas()
    d = pd.to_datetime(inc["date_text"].where(inc["date_text"].str.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
                                                                             na=False)),
                       format="%m/%d/%Y", errors="coerce")
    tm = inc["time_text"].str.extract(r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?$")
    secs = tm[0].astype(float) * 3600 + tm[1].astype(float) * 60 + tm[2].fillna(0).astype(float)
    start = d + pd.to_timedelta(secs, unit="s")
    lag = (inc["reported_at"] - start).dt.total_seconds() / 3600
    frame = pd.DataFrame({"category": inc["category"], "lag": lag}).dropna()
    got = {r["category"]: (r["p50"], r["p90"]) for r in sketches.approx_report_lag_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(frame["category"])
    for cat, grp in frame.groupby("category"):
        for i, q in enumerate((0.5, 0.9)):
            e = _exact_quantile(grp["lag"].tolist(), q)
            assert abs(got[cat][i] - e) <= 0.05 * abs(e) + 1e-9, (cat, q, got[cat][i], e)


def test_arrest_classifier_beats_majority_class(spark, mid_dir):
    r = models.arrest_classifier(spark, mid_dir).agg(
        F.avg((F.col("arrested") == F.col("predicted")).cast("double")).alias("acc"),
        F.avg("arrested").alias("rate"), F.count("*").alias("n")).first()
    assert r["n"] > 0
    assert r["acc"] > max(r["rate"], 1 - r["rate"]) + 0.02


def test_category_classifier_beats_training_prior(spark, mid_dir):
    from crimelens.operators import learning
    from crimelens.operators.versions import current_versions

    scored = models.category_classifier(spark, mid_dir)
    logloss = scored.agg(F.avg(-F.log(F.greatest("p_actual", F.lit(1e-12))))).first()[0]
    inc = current_versions(spark.read.parquet(os.path.join(mid_dir, "incidents.parquet"))).where(
        "category IS NOT NULL")
    train, test = learning.time_split(inc)
    prior = {r["category"]: r["count"] for r in train.groupBy("category").count().collect()}
    total = sum(prior.values())
    held = [r["category"] for r in test.select("category").collect()]
    prior_loss = -sum(math.log(prior.get(c, 1e-12) / total) for c in held) / len(held)
    assert scored.count() == len(held)
    assert logloss < prior_loss


def test_kmeans_centres_are_means_of_their_points(spark, mid_dir):
    centres = models.kmeans_drug_hotspots(spark, mid_dir, k=5).collect()
    pts = (spark.read.parquet(os.path.join(mid_dir, "incidents.parquet"))
           .where("category = 'DRUG/NARCOTIC' AND x BETWEEN -122.52 AND -122.36 AND y BETWEEN 37.70 AND 37.83")
           .select("x", "y").toPandas())
    assert sum(c["n"] for c in centres) == len(pts)
    cx = [(c["centre_x"], c["centre_y"]) for c in centres]
    nearest = pts.apply(lambda r: min(range(len(cx)), key=lambda i: (r.x - cx[i][0]) ** 2 + (r.y - cx[i][1]) ** 2),
                        axis=1)
    for i, (x, y) in enumerate(cx):
        mine = pts[nearest == i]
        if len(mine):
            assert abs(mine.x.mean() - x) < 1e-3 and abs(mine.y.mean() - y) < 1e-3


def test_counted_combinations_give_the_same_model(spark, scratch):
    rows = [(h, d, float((3 * h + 5 * len(d) + i) % 7 > 3)) for i in range(40) for h in "0123" for d in ("A", "BB") for h in [int(h)]]
    rows = spark.createDataFrame(rows, "hour int, district string, label double").selectExpr("string(hour) AS hour", "district", "label")
    learning.combinations(rows, ["hour", "district"], "label").write.parquet(f"{scratch}/counted")
    counted = spark.read.parquet(f"{scratch}/counted")
    assert counted.count() == 16 and counted.agg({"n": "sum"}).first()[0] == 320
    places = rows.select("hour", "district").distinct()
    scores = lambda model: {r[:2]: r["probability"][1] for r in model.transform(places).select("hour", "district", "probability").collect()}
    want = scores(learning.logistic_pipeline(["hour", "district"], "label").fit(rows))
    found = scores(learning.fit_logistic(counted, ["hour", "district"], "label"))
    assert found == pytest.approx(want, abs=1e-6)
