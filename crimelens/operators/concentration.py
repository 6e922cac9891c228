"""Cells where a kind of event concentrates more than chance explains."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tail(count: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Probability that a Poisson variable reaches `count`; 1 where the count is not above its mean.

    The terms from `count` on are summed, which keeps very small probabilities exact.
    """
    count, mean = np.asarray(count, float), np.asarray(mean, float)
    above = count > mean
    first = np.exp(count * np.log(np.where(above, mean, 1)) - mean - np.array([math.lgamma(k + 1) for k in count]))
    total, term, k = np.ones(len(count)), above.astype(float), count.copy()
    while (term > 1e-17 * total).any():
        k += 1
        term = term * mean / k
        total += term
    return np.where(above, np.minimum(first * total, 1.0), 1.0)


def concentrated(counts: DataFrame, kind: str, place: list[str], n: str = "n", false_share: float = 0.05) -> DataFrame:
    """(kind, place..., n, expected): the rows of `counts` that are higher than chance explains.

    A place is expected to hold each kind in proportion to all that happens there. Of the rows
    returned, about `false_share` are due to chance (Benjamini and Hochberg's procedure over every
    pair of an occurring kind and an occurring place). `counts` has one row a pair.
    """
    @F.pandas_udf("double")
    def chance(count: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series(tail(count.to_numpy(), mean.to_numpy()))

    whole = counts.agg(F.sum(n), F.count_distinct(F.struct(kind)), F.count_distinct(F.struct(*place))).first()
    everything, tests = whole[0] or 0, whole[1] * whole[2]
    share = lambda *by: F.sum(n).over(Window.partitionBy(*by))
    expected = counts.withColumn("expected", share(kind).cast("double") * share(*place) / everything)
    # A row above the limit has no place among the first ones, so the ranks of the others are known without it.
    some = expected.withColumn("p", chance(F.col(n), F.col("expected"))).where(F.col("p") <= false_share)
    ranked = some.withColumn("rank", F.row_number().over(Window.orderBy("p")))
    last = F.max(F.when(F.col("p") <= false_share * F.col("rank") / max(tests, 1), F.col("rank"))).over(Window.partitionBy())
    return ranked.withColumn("last", last).where("rank <= last").select(kind, *place, n, "expected")
