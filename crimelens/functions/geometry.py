"""Point geometry, viewport and density-grid cell expressions (planar lon/lat)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.presets import CELL_SIZE, CRS, VIEWPORT


def point(x: str = "x", y: str = "y", crs: str = CRS) -> Column:
    """struct(x, y), longitude first, labelled with its coordinate system; null if either is null or NaN."""
    cx, cy = F.col(x), F.col(y)
    ok = cx.isNotNull() & cy.isNotNull() & ~F.isnan(cx) & ~F.isnan(cy)
    geom = F.when(ok, F.struct(cx.alias("x"), cy.alias("y")))
    return geom.alias("point", metadata={"crs": crs, "geometry": "point", "axis_order": "lon,lat"})


def in_viewport(x: str = "x", y: str = "y", bbox: tuple[float, float, float, float] = VIEWPORT) -> Column:
    """Inclusive box test; false for null coordinates (never null, so it is safe in `where`)."""
    x0, x1, y0, y1 = bbox
    cx, cy = F.col(x), F.col(y)
    return F.coalesce(cx.between(F.lit(x0), F.lit(x1)) & cy.between(F.lit(y0), F.lit(y1)), F.lit(False))


def grid_size(bbox: tuple[float, float, float, float] = VIEWPORT, cell: float = CELL_SIZE) -> tuple[int, int]:
    """Number of cells across and up; the extent is rounded so floating noise adds no cell."""
    import math

    x0, x1, y0, y1 = bbox
    return (max(1, math.ceil(round((x1 - x0) / cell, 9))), max(1, math.ceil(round((y1 - y0) / cell, 9))))


def grid_cell(x: str = "x", y: str = "y", bbox: tuple[float, float, float, float] = VIEWPORT,
              cell: float = CELL_SIZE) -> tuple[Column, Column]:
    """(cell_x, cell_y) of a point already inside `bbox`; the top and right edges fall in the last cells.

    Apply `in_viewport` first: `least` skips nulls, so a missing coordinate must not get here.
    """
    x0, _, y0, _ = bbox
    nx, ny = grid_size(bbox, cell)
    cx = F.least(F.floor((F.col(x) - F.lit(x0)) / F.lit(cell)), F.lit(nx - 1)).cast("int")
    cy = F.least(F.floor((F.col(y) - F.lit(y0)) / F.lit(cell)), F.lit(ny - 1)).cast("int")
    return cx.alias("cell_x"), cy.alias("cell_y")
