"""Days on which the level of a daily count shifted for good.

A series is cut into stretches of constant level so that the likelihood of its counts, less a
price for every cut, is greatest. Dynamic programming finds the best of all possible cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest stretch, in days: four whole weeks.
LEAST_DAYS = 28
# Price of a cut, in multiples of the logarithm of the series' length.
PRICE = 3.0


def best_cuts(counts: np.ndarray, weights: np.ndarray, least: int = LEAST_DAYS, price: float = PRICE) -> list[int]:
    """Positions at which new levels begin; none if the series is best described by a single level.

    `weights` says how much of an ordinary day's count each day is expected to hold. The
    counts may scatter more than chance alone would have them; cuts cost that much more.
    """
    size = len(counts)
    total, weight = np.concatenate([[0.0], np.cumsum(counts)]), np.concatenate([[0.0], np.cumsum(weights)])
    weeks = np.arange(0, size - least + 1, least)
    usual = np.repeat((total[weeks + least] - total[weeks]) / (weight[weeks + least] - weight[weeks]), least) * weights[:len(weeks) * least]
    lively = usual > 0
    scatter = ((counts[:len(usual)] - usual)[lively] ** 2 / usual[lively]).sum() / max(1, lively.sum() * (least - 1) / least)
    cost = price * np.log(max(size, 2)) * max(1.0, scatter)

    best, start = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
    best[0] = 0.0
    for end in range(least, size + 1):
        starts = np.arange(0, end - least + 1)
        n, w = total[end] - total[starts], weight[end] - weight[starts]
        fit = best[starts] - n * np.log(np.where(n > 0, n, 1) / w) + cost
        start[end] = fit.argmin()
        best[end] = fit[start[end]]
    cuts, end = [], size
    while end >= least and start[end] > 0:
        end = start[end]
        cuts.append(int(end))
    return cuts[::-1]


def levels(daily: DataFrame, group: str, least: int = LEAST_DAYS, price: float = PRICE) -> DataFrame:
    """(group, first_day, last_day, daily, change): each group's stretches of constant level.

    `daily` (group, day, n, weight) has a row for each day of a group's series, so a group's
    size is its number of days. A level is the count on a day of weight 1; `change` is the
    difference from the level before, null for the first.
    """
    kind = daily.schema[group].dataType.simpleString()

    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        n, w, day = series["n"].to_numpy(float), series["weight"].to_numpy(float), series["day"].to_numpy()
        starts = np.array([0, *best_cuts(n, w, least, price)])
        level = np.add.reduceat(n, starts) / np.add.reduceat(w, starts)
        return pd.DataFrame({group: series[group].iloc[0], "first_day": day[starts], "last_day": day[np.append(starts[1:], len(n)) - 1],
                             "daily": level, "change": pd.Series(level).diff()})

    return daily.select(group, "day", "n", "weight").groupBy(group).applyInPandas(
        stretches, f"{group} {kind}, first_day date, last_day date, daily double, change double")
