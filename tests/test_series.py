"""Nearest earlier incidents and lasting changes of volume, against exhaustive search."""

import datetime as dt
import itertools
import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from crimelens.operators import nearest
from crimelens.operators.nearest import nearest_earlier
from crimelens.operators.shifts import best_cuts
from crimelens.plans import series
from crimelens.plans.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_nearest_earlier_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incidents AS SELECT * FROM '{folder}/incidents.parquet'")
    got, want = series.nearest_earlier_incidents(spark, folder), con.sql(series.NEAREST_EARLIER_INCIDENTS_SQL)
    assert got.columns == want.columns
    tidy = lambda rows: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
    found = tidy(map(tuple, got.collect()))
    assert found and found == tidy(want.fetchall())


def test_nearest_earlier_at_one_busy_place(spark, scratch):
    """Many events at one place each day: the latest day comes first, then the smallest ids."""
    start = dt.date(2015, 3, 1)
    rows = [("A", day * 100 + i, -122.4, 37.75, start + dt.timedelta(day)) for day in range(4) for i in range(50)]
    events = spark.createDataFrame(rows + [("B", 7, -122.5, 37.71, start)], "kind string, id long, x double, y double, day date")
    found = nearest_earlier(events, f"{scratch}/busy", k=3, days=2).collect()
    assert {r["id"] for r in found} == {r[1] for r in rows if r[1] >= 100}
    assert all(r["earlier_id"] == (r["id"] // 100 - 1) * 100 + r["rank"] - 1 and r["days"] == 1 for r in found)


def test_nearest_earlier_writes_each_event_once(spark, scratch):
    """Places that find too few events nearby are not written and sent again for each wider search."""
    start = dt.date(2015, 3, 1)
    rows = [("A", i, -122.5 + 0.0007 * (i * 37 % 200), 37.71 + 0.0005 * (i * 91 % 200), start + dt.timedelta(i % 50)) for i in range(400)]
    events = spark.createDataFrame(rows, "kind string, id long, x double, y double, day date")
    assert nearest_earlier(events, f"{scratch}/sparse").count() > 1000
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/sparse")
    assert written.count() == len(rows)


@pytest.mark.parametrize("spread", [0.0, 1e-4, 0.05])
def test_nearest_earlier_equals_exhaustive_search(monkeypatch, spread):
    """Crowded and lonely places, one far away, equal distances, and more pairs than are compared at once."""
    monkeypatch.setattr(nearest, "PAIRS", 64)
    rng, n, k, days = np.random.default_rng(3), 300, 3, 10
    x, y = -122.4 + spread * rng.integers(-4, 5, n) ** 3 / 64, 37.7 + spread * rng.integers(-4, 5, n) / 4
    x[7], day, ids = -121.0, rng.integers(16000, 16040, n).astype(np.int32), rng.permutation(n)
    events = pa.table({"kind": ["A"] * n, "id": ids, "x": x, "y": y, "day": day, "asks": np.arange(n) % 2 == 0})
    found = {(r["x"], r["y"], r["day"]): [tuple(e.values()) for e in r["near"]] for r in nearest._search(events, k, days).to_pylist()}
    for i in range(0, n, 2):
        metres = np.sqrt((88_000 * (x[i] - x)) ** 2 + (111_000 * (y[i] - y)) ** 2)
        earlier = np.flatnonzero((day < day[i]) & (day >= day[i] - days))
        want = sorted((metres[j], day[i] - day[j], ids[j]) for j in earlier)[:k]
        assert found.get((x[i], y[i], day[i]), []) == [(e, m, d) for m, d, e in want]


def test_no_incidents(spark, small_dir):
    tables = Tables(spark, small_dir)
    none = tables.replace(incidents=tables.incidents.where("false"))
    assert series.nearest_earlier_incidents(none).collect() == []
    assert series.volume_change_points(none).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_best_cuts_equal_exhaustive_search(seed):
    """With even weights and calm counts, a cut costs the price times the logarithm of the length."""
    rng = np.random.default_rng(seed)
    counts = np.repeat(rng.integers(0, 40, 4), 4).astype(float)
    weights = np.ones(16)

    def loss(cuts):
        edges = [0, *cuts, 16]
        parts = [counts[a:b].sum() for a, b in zip(edges, edges[1:])]
        return sum(-n * np.log(n / (b - a)) for n, a, b in zip(parts, edges, edges[1:]) if n) + len(parts) * np.log(16)

    every = [c for k in range(5) for c in itertools.combinations(range(1, 16), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 16)))]
    assert loss(best_cuts(counts, weights, least=3, price=1.0 / scatter(counts, 3))) == pytest.approx(min(map(loss, every)))


def scatter(counts, least):
    """How much more the counts scatter within short stretches than chance would have them, at least 1."""
    parts = counts[:len(counts) // least * least].reshape(-1, least)
    usual = np.repeat(parts.mean(axis=1), least)
    kept = usual > 0
    return max(1.0, ((parts.ravel() - usual)[kept] ** 2 / usual[kept]).sum() / max(1, kept.sum() * (least - 1) / least))


def test_volume_change_is_found(spark):
    """One district doubles its incidents in 2015, the other stays as it was."""
    rng = np.random.default_rng(5)
    start, turn = dt.date(2014, 1, 1), dt.date(2015, 2, 10)
    rows, number = [], 0
    for i in range(800):
        day = start + dt.timedelta(i)
        for district, usual in (("NORTH", 10 if day < turn else 20), ("SOUTH", 10)):
            for _ in range(rng.poisson(usual)):
                number += 1
                rows.append((number, district, f"{day.month}/{day.day}/{day.year}", dt.datetime.combine(day, dt.time(12))))
    incidents = spark.createDataFrame(rows, "incident_num long, district string, date_text string, reported_at timestamp_ntz")
    found = series.volume_change_points(Tables(spark, incidents=incidents)).collect()
    found = {d: sorted((r for r in found if r["district"] == d), key=lambda r: r["first_day"]) for d in ("NORTH", "SOUTH")}
    (before, after), (calm,) = found["NORTH"], found["SOUTH"]
    assert abs((after["first_day"] - turn).days) <= 3 and before["last_day"] == after["first_day"] - dt.timedelta(1)
    assert before["daily"] == pytest.approx(10, rel=0.1) and after["daily"] == pytest.approx(20, rel=0.1)
    assert after["change"] == pytest.approx(after["daily"] - before["daily"])
    assert before["change"] is None and calm["change"] is None and calm["first_day"] == start
