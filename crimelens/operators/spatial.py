"""Map tables: density grids, neighborhood outlines and point-in-polygon overlays.

Geometry is planar longitude/latitude held in plain structs and arrays; containment
uses the even-odd rule written with Spark's higher-order functions, so nothing leaves
the JVM. The overlay never compares every point with every polygon: polygon bounding
boxes are cut into index cells, each point looks up its own cell with an equi-join,
and only the polygons registered for that cell get the exact test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.functions.geometry import grid_cell, in_viewport
from crimelens.presets import CELL_SIZE, VIEWPORT

# Index cell size in degrees (about 500 m). Every index row carries its polygon's edges,
# so the index is sized in edge copies (cells x edges): a layer above MAX_INDEX_EDGES is
# indexed with coarser cells, and an index up to BROADCAST_INDEX_EDGES is broadcast
# (about 40 bytes an edge); larger ones join by shuffle on the cell key.
INDEX_CELL = 0.005
MAX_INDEX_EDGES = 20_000_000
BROADCAST_INDEX_EDGES = 2_000_000


def density_grid(df: DataFrame, keys=(), bbox=VIEWPORT, cell: float = CELL_SIZE) -> DataFrame:
    """(keys..., cell_x, cell_y, n): rows per occupied cell of the viewport grid."""
    cx, cy = grid_cell("x", "y", bbox, cell)
    return (df.where(in_viewport("x", "y", bbox))
              .select(*keys, cx, cy)
              .groupBy(*keys, "cell_x", "cell_y")
              .agg(F.count(F.lit(1)).alias("n")))


def outline_vertices(boundaries: DataFrame) -> DataFrame:
    """(nhood_id, neighborhood_name, part, ring, vertex, x, y) for every stored vertex, closing one kept."""
    parts = boundaries.select("nhood_id", "neighborhood_name",
                              F.posexplode("polygons").alias("part", "rings"))
    rings = parts.select("nhood_id", "neighborhood_name", "part", F.posexplode("rings").alias("ring", "vertices"))
    verts = rings.select("nhood_id", "neighborhood_name", "part", "ring",
                         F.posexplode("vertices").alias("vertex", "xy"))
    return verts.select(
        "nhood_id", "neighborhood_name",
        F.col("part").cast("int"), F.col("ring").cast("int"), F.col("vertex").cast("int"),
        F.col("xy")[0].alias("x"), F.col("xy")[1].alias("y"),
    )


def _edges(ring: Column) -> Column:
    """Edges (ax, ay, bx, by) between consecutive vertices of a ring."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))
    return F.filter(
        F.transform(idx, lambda i: F.when(
            F.size(ring) > i,
            F.struct(ring[i - 1][0].alias("ax"), ring[i - 1][1].alias("ay"),
                     ring[i][0].alias("bx"), ring[i][1].alias("by")))),
        lambda e: e.isNotNull(),
    )


def polygon_edges(boundaries: DataFrame) -> DataFrame:
    """Per neighborhood: bounding box and, per part, the edges of all its rings (outer and holes)."""
    parts = F.transform("polygons", lambda rings: F.flatten(F.transform(rings, _edges)))
    xs = F.flatten(F.transform(F.flatten("polygons"), lambda ring: F.transform(ring, lambda v: v[0])))
    ys = F.flatten(F.transform(F.flatten("polygons"), lambda ring: F.transform(ring, lambda v: v[1])))
    return (boundaries.where(F.col("polygons").isNotNull())
            .select("nhood_id", "neighborhood_name", parts.alias("parts"),
                    F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                    F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y")))


def contains(parts: Column, x: Column, y: Column) -> Column:
    """Even-odd containment of (x, y) in any part; holes are rings of their part.

    Edge (a, b) is crossed by the ray to +x when a and b lie on opposite sides of y and
    the crossing lies strictly right of x; the test is written without division, so the
    comparison turns round for downward edges. A point on an edge's crossing is thus
    never counted as crossing it, whichever way the edge runs.
    """
    def crosses(e):
        straddles = (e["ay"] > y) != (e["by"] > y)
        lhs = (x - e["ax"]) * (e["by"] - e["ay"])
        rhs = (e["bx"] - e["ax"]) * (y - e["ay"])
        right = F.when(e["by"] > e["ay"], lhs < rhs).otherwise(lhs > rhs)
        return straddles & right

    return F.exists(parts, lambda edges: F.size(F.filter(edges, crosses)) % 2 == 1)


def polygon_index(boundaries: DataFrame, cell: float = INDEX_CELL) -> tuple[DataFrame, int, float]:
    """Index rows (ix, iy, nhood_id, neighborhood_name, parts, boundary): polygons per index cell.

    Every cell a polygon's bounding box touches is classified once. A cell that no edge
    of the polygon reaches lies wholly inside or wholly outside it, decided by its
    centre: inside cells are kept with boundary = false (their points match without a
    test) and outside cells are dropped. Only cells an edge passes through keep
    boundary = true and test each point, against only the edges a ray from the cell can
    cross. Returns the index, the number of edge copies it
    may hold before classification and the cell size used; that size is computed from
    the bounding boxes before anything is exploded, and a layer that would exceed
    MAX_INDEX_EDGES is indexed with coarser cells, as long as they lower it.
    """
    edges = polygon_edges(boundaries)

    def copies(size: float) -> int:
        span = (F.floor(F.col("max_x") / size) - F.floor(F.col("min_x") / size) + 1) * \
               (F.floor(F.col("max_y") / size) - F.floor(F.col("min_y") / size) + 1)
        return edges.select(F.sum(span * F.size(F.flatten("parts"))).alias("w")).first()["w"] or 0

    weight = copies(cell)
    while weight > MAX_INDEX_EDGES:
        coarser = copies(2 * cell)
        if coarser >= weight:  # the layer's own edges remain
            break
        cell, weight = 2 * cell, coarser
    cells = edges.select(
        F.explode(F.sequence(F.floor(F.col("min_x") / cell).cast("bigint"),
                             F.floor(F.col("max_x") / cell).cast("bigint"))).alias("ix"),
        F.floor(F.col("min_y") / cell).cast("bigint").alias("iy0"),
        F.floor(F.col("max_y") / cell).cast("bigint").alias("iy1"),
        "nhood_id", "neighborhood_name", "parts",
    ).select("ix", F.explode(F.sequence("iy0", "iy1")).alias("iy"), "nhood_id", "neighborhood_name", "parts")
    # Cell bounds widened by a hair so floating-point rounding of floor(x / cell) cannot
    # place a point just outside the box an edge was checked against.
    pad = cell * 1e-6
    x0, x1 = F.col("ix") * cell - pad, (F.col("ix") + 1) * cell + pad
    y0, y1 = F.col("iy") * cell - pad, (F.col("iy") + 1) * cell + pad
    touched = F.exists(F.flatten("parts"), lambda e: (
        (F.greatest(e["ax"], e["bx"]) >= x0) & (F.least(e["ax"], e["bx"]) <= x1)
        & (F.greatest(e["ay"], e["by"]) >= y0) & (F.least(e["ay"], e["by"]) <= y1)))
    centre = contains(F.col("parts"), (F.col("ix") + 0.5) * cell, (F.col("iy") + 0.5) * cell)
    # A ray to +x from a point of the cell can only cross edges that overlap the cell's
    # y band and reach right of its left side, so boundary cells keep just those edges
    # and inside cells keep none.
    def may_cross(e):
        return ((F.greatest(e["ay"], e["by"]) >= y0) & (F.least(e["ay"], e["by"]) <= y1)
                & (F.greatest(e["ax"], e["bx"]) >= x0))

    clipped = F.when(F.col("boundary"), F.transform("parts", lambda edges: F.filter(edges, may_cross)))
    index = (cells.withColumns({"boundary": touched, "centre_inside": centre})
             .where(F.col("boundary") | F.col("centre_inside"))
             .withColumn("parts", clipped)
             .drop("centre_inside"))
    return index, int(weight), cell


def overlay(points: DataFrame, boundaries: DataFrame, cell: float = INDEX_CELL) -> DataFrame:
    """Left point-in-polygon join: every point row once per neighborhood containing it,
    or once with null nhood_id and neighborhood_name when none does.

    `points` must have non-null x and y. The join is an equi-join on the index cell with
    the exact containment test as its residual condition, evaluated only in cells a
    polygon edge passes through.
    """
    index, weight, cell = polygon_index(boundaries, cell)
    if weight <= BROADCAST_INDEX_EDGES:
        index = F.broadcast(index)
    keyed = points.withColumns({
        "__ix": F.floor(F.col("x") / cell).cast("bigint"),
        "__iy": F.floor(F.col("y") / cell).cast("bigint"),
    })
    cond = (
        (keyed["__ix"] == index["ix"]) & (keyed["__iy"] == index["iy"])
        & (~index["boundary"] | contains(index["parts"], keyed["x"], keyed["y"]))
    )
    joined = keyed.join(index, cond, "left")
    return joined.drop("__ix", "__iy", "ix", "iy", "parts", "boundary")
