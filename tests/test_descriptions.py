"""Categories learned from descriptions, against a plain lookup and hand-made rows. All descriptions are made up for the test."""

import collections
import math
import os

import pytest

from crimelens.operators.descriptions import filed_by, predicted_labels
from crimelens.plans import models
from tests.helpers import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predictions_hold_up_against_a_lookup(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = duck(folder).sql("SELECT pd_id, reported_at, category, descript FROM incidents ORDER BY reported_at").fetchall()
    until = rows[math.ceil(0.9 * len(rows)) - 1][1]
    assert filed_by(spark.read.parquet(f"{folder}/incidents.parquet"), "reported_at", 0.9) == until
    seen, every = collections.defaultdict(collections.Counter), collections.Counter()
    for _, at, category, text in rows:
        if at <= until and category is not None:
            seen[text][category] += 1
            every[category] += 1
    top = lambda c: min(c, key=lambda k: (-c[k], k))
    new = {(i, at): (category, text) for i, at, category, text in rows if at > until}
    found = {(r["pd_id"], r["reported_at"]): r for r in models.category_from_description(spark, folder).collect()}
    assert found.keys() == new.keys() and {r["predicted"] for r in found.values()} <= every.keys()
    right = sum(found[k]["predicted"] == category for k, (category, _) in new.items() if category is not None)
    lookup = sum(top(seen[text] or every) == category for category, text in new.values() if category is not None)
    print(right, lookup, len(new))
    assert right >= 0.98 * lookup


def test_unseen_descriptions_are_judged_by_their_words(spark):
    known = [("Stolen bicycle", "THEFT")] * 3 + [("stolen  BICYCLE", "FRAUD"), ("stolen car", "THEFT"), ("forged cheque", "FRAUD"),
                                                 ("forged card, stolen", "FRAUD"), (None, "OTHER"), ("no label", None)]
    new = [("STOLEN bicycle ",), ("a forged passport",), ("stolen boat",), (None,), ("xyz",), ("",)]
    df = lambda rows, columns: spark.createDataFrame(rows, columns)
    found = predicted_labels(df(known, "text string, label string"), df(new, "text string"), "text", "label").collect()
    assert {r["text"]: r["predicted"] for r in found} == {"STOLEN bicycle ": "THEFT", "a forged passport": "FRAUD", "stolen boat": "THEFT",
                                                          None: "OTHER", "": "OTHER", "xyz": "THEFT"}
    nothing = predicted_labels(df([], "text string, label string"), df(new, "text string"), "text", "label")
    assert {r["predicted"] for r in nothing.collect()} == {None}
    assert filed_by(df([], "at timestamp_ntz"), "at", 0.9) is None
