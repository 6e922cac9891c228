"""Point-in-polygon overlays and hot-spot clusters against plain-Python brute force."""

import json
import os
import random

import pytest

from pyspark.sql import functions as F

from crimelens.operators import spatial
from crimelens.plans import Tables, maps
from crimelens.sources.geojson import boundaries_from_features


def _inside_ring(x, y, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def brute_force_owners(features, x, y):
    owners = []
    for nid, feat in features:
        geom = json.loads(feat)["geometry"]
        if geom is None:
            continue
        polys = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        for rings in polys:
            if _inside_ring(x, y, rings[0]) and not any(_inside_ring(x, y, h) for h in rings[1:]):
                owners.append(nid)
                break
    return sorted(owners)


def test_overlay_matches_brute_force_on_random_points(spark, small_dir):
    feats = [(r["nhood_id"], r["feature"]) for r in
             spark.read.parquet(os.path.join(small_dir, "neighborhoods.parquet")).collect()]
    rng = random.Random(7)
    pts = [(i, rng.uniform(-122.53, -122.35), rng.uniform(37.69, 37.84)) for i in range(3000)]
    got = {}
    bounds = boundaries_from_features(spark.createDataFrame(feats, "nhood_id bigint, feature string"))
    for r in spatial.overlay(spark.createDataFrame(pts, "pid int, x double, y double"), bounds).collect():
        got.setdefault(r["pid"], []).append(r["nhood_id"])
    for pid, x, y in pts:
        want = brute_force_owners(feats, x, y)
        have = sorted(n for n in got[pid] if n is not None)
        assert have == want, (pid, x, y)
        if not want:
            assert got[pid] == [None]


def test_hole_island_and_null_geometry(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]
    island = [[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 11.0], [10.0, 10.0]]
    feats = [
        (1, json.dumps({"type": "Feature", "properties": {"nhood": "Ring "},
                        "geometry": {"type": "Polygon", "coordinates": [square, hole]}})),
        (2, json.dumps({"type": "Feature", "properties": {"nhood": "Isles"},
                        "geometry": {"type": "MultiPolygon", "coordinates": [[hole], [island]]}})),
        (3, json.dumps({"type": "Feature", "properties": {"nhood": "Nowhere"}, "geometry": None})),
    ]
    bounds = boundaries_from_features(spark.createDataFrame(feats, "nhood_id bigint, feature string"))
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 2.0, 2.0), (3, 10.5, 10.5), (4, 20.0, 20.0)],
                                "pid int, x double, y double")
    got = sorted((r["pid"], r["nhood_id"], r["neighborhood_name"]) for r in spatial.overlay(pts, bounds).collect())
    assert got == [(1, 1, "Ring "), (2, 2, "Isles"), (3, 2, "Isles"), (4, None, None)]
    verts = spatial.outline_vertices(bounds)
    assert verts.where("nhood_id = 3").count() == 0
    assert verts.where("nhood_id = 2").agg(F.max("part")).first()[0] == 1


def test_overlay_plan_is_an_equi_join_not_a_nested_loop(spark, small_dir):
    plan = maps.neighborhood_overlay(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan


def test_overlay_keeps_every_located_row(spark, small_dir):
    inc = spark.read.parquet(os.path.join(small_dir, "incidents.parquet"))
    located = inc.where("x IS NOT NULL AND y IS NOT NULL").count()
    rows = maps.neighborhood_overlay(spark, small_dir)
    assert rows.select("pd_id", "x", "y").distinct().count() <= located
    assert rows.where("nhood_id IS NULL").count() + rows.where("nhood_id IS NOT NULL").count() >= located


def _bfs_clusters(cells):
    seen, out = set(), {}
    for c in sorted(cells):
        if c in seen:
            continue
        stack, comp = [c], []
        seen.add(c)
        while stack:
            cx, cy = stack.pop()
            comp.append((cx, cy))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cx + dx, cy + dy)
                    if nb in cells and nb not in seen:
                        seen.add(nb)
                        stack.append(nb)
        cid = min(x * 100 + y for x, y in comp)
        for k in comp:
            out[k] = (cid, len(comp), sum(cells[m] for m in comp))
    return out


def test_hotspot_clusters_match_breadth_first_search(spark, mid_dir):
    grid = {(r["cell_x"], r["cell_y"]): r["n"] for r in maps.drug_density(spark, mid_dir).collect()}
    for min_count in (5, 20):
        hot = {k: v for k, v in grid.items() if v >= min_count}
        want = _bfs_clusters(hot)
        got = {(r["cell_x"], r["cell_y"]): (r["cluster_id"], r["cluster_cells"], r["cluster_n"])
               for r in maps.hotspot_clusters(Tables(spark, mid_dir), min_count=min_count).collect()}
        assert got == want


def _spiral(size):
    """Cells of a square spiral walked inward from (0, 0), so the least id sits at the outer end."""
    cells, x, y, dx, dy = [], 0, 0, 1, 0
    seen = set()
    for _ in range(size * size):
        cells.append((x, y))
        seen.add((x, y))
        nx, ny = x + dx, y + dy
        if not (0 <= nx < size and 0 <= ny < size) or (nx, ny) in seen:
            dx, dy = -dy, dx
            nx, ny = x + dx, y + dy
        x, y = nx, ny
    return cells


@pytest.mark.parametrize("broadcast", [True, False])
def test_connected_cells_long_paths_and_isolated_cells(spark, monkeypatch, broadcast):
    from crimelens.operators import clusters
    from crimelens.operators.clusters import connected_cells

    if not broadcast:
        monkeypatch.setattr(clusters, "MAX_BROADCAST_CELLS", 0)

    # An open spiral (every other ring removed keeps one long path), a snake that winds
    # up and down so ids do not fall along it, diagonal-only links and single cells.
    spiral = [c for c in _spiral(9) if max(abs(c[0] - 4), abs(c[1] - 4)) % 2 == 0 or c[0] == 0]
    snake = [(20 + i // 6, (i % 6) if (i // 6) % 2 == 0 else 5 - (i % 6)) for i in range(30)]
    diagonal = [(12 + i, 12 + i) for i in range(6)]
    singles = [(30, 20), (30, 25), (0, 25)]
    rng = random.Random(7)
    cells = {c: rng.randint(1, 9) for c in spiral + snake + diagonal + singles}
    df = spark.createDataFrame([(x, y, n) for (x, y), n in cells.items()], "cell_x int, cell_y int, n bigint")
    got = {(r["cell_x"], r["cell_y"]): (r["cluster_id"], r["cluster_cells"], r["cluster_n"])
           for r in connected_cells(df).collect()}
    assert got == _bfs_clusters(cells)


def test_overlay_on_cell_lines_and_vertex_heights(spark, small_dir):
    """Points on index-cell lines and level with polygon vertices, where edge clipping bites."""
    feats = [(r["nhood_id"], r["feature"]) for r in
             spark.read.parquet(os.path.join(small_dir, "neighborhoods.parquet")).collect()]
    heights = sorted({v[1] for _, f in feats if json.loads(f)["geometry"]
                      for ring in _rings(json.loads(f)["geometry"]) for v in ring})
    rng = random.Random(11)
    cell = spatial.INDEX_CELL
    pts = []
    for i, y in enumerate(rng.sample(heights, min(400, len(heights)))):
        pts.append((2 * i, rng.uniform(-122.52, -122.36), y))
        pts.append((2 * i + 1, round(rng.uniform(-122.52, -122.36) / cell) * cell, y))
    for j in range(400):
        pts.append((10_000 + j, round(rng.uniform(-122.52, -122.36) / cell) * cell,
                    round(rng.uniform(37.70, 37.83) / cell) * cell))
    bounds = boundaries_from_features(spark.createDataFrame(feats, "nhood_id bigint, feature string"))
    got = {}
    for r in spatial.overlay(spark.createDataFrame(pts, "pid int, x double, y double"), bounds).collect():
        got.setdefault(r["pid"], []).append(r["nhood_id"])
    for pid, x, y in pts:
        assert sorted(n for n in got[pid] if n is not None) == brute_force_owners(feats, x, y), (pid, x, y)


def _rings(geom):
    polys = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
    return [ring for rings in polys for ring in rings]
