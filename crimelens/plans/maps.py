"""Where incidents concentrate: points, viewport, density grids, outlines and overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.geometry import in_viewport, point
from crimelens.functions.outcomes import is_arrested
from crimelens.operators import spatial
from crimelens.operators.clusters import connected_cells
from crimelens.operators.concentration import concentrated
from crimelens.operators.counts import only, ranked_within
from crimelens.operators.versions import current_versions
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job
from crimelens.workspace import run_folder


@job
def incident_points(t: Tables) -> DataFrame:
    """(pd_id, reported_at, point): a lon/lat point per row, labelled EPSG:4326 in the column metadata."""
    return t.incidents.select("pd_id", "reported_at", point("x", "y"))


@job
def viewport_incidents(t: Tables) -> DataFrame:
    """Rows whose coordinates fall inside the city map viewport, bounds included."""
    return t.incidents.where(in_viewport())


def _category_grid(t: Tables, label: str) -> DataFrame:
    pts = only(t.incidents.select("category", "x", "y"), "category", [label])
    return spatial.density_grid(pts).select("cell_x", "cell_y", "n")


@job
def drug_density(t: Tables) -> DataFrame:
    """(cell_x, cell_y, n): DRUG/NARCOTIC rows per 0.005-degree viewport cell."""
    return _category_grid(t, "DRUG/NARCOTIC")


@job
def suspicious_density(t: Tables) -> DataFrame:
    return _category_grid(t, "SUSPICIOUS OCC")


@job
def category_density(t: Tables) -> DataFrame:
    """(category, cell_x, cell_y, n) for every category at once, null category a value."""
    return spatial.density_grid(t.incidents.select("category", "x", "y"), keys=["category"])


@job
def significant_hot_spots(t: Tables) -> DataFrame:
    """(category, cell_x, cell_y, offenses, expected): cells with more offenses of a category than chance explains.

    Busy places have more of every kind, so a cell is compared with its share of all current offenses.
    The counts, at most a row for each category and cell, are written once and reused.
    """
    current = current_versions(t.incidents.select("pd_id", "reported_at", "category", "x", "y"))
    path = run_folder(t.spark, "hot_spots")
    spatial.density_grid(current.where("category is not null"), keys=["category"]).write.parquet(path)
    return concentrated(t.spark.read.parquet(path), "category", ["cell_x", "cell_y"]).withColumnRenamed("n", "offenses")


@job
def hot_cells(t: Tables, k: int = 10) -> DataFrame:
    """(category, rank, cell_x, cell_y, n): the k densest viewport cells of each category."""
    grid = spatial.density_grid(t.incidents.where(F.col("category").isNotNull())
                                .select("category", "x", "y"), keys=["category"])
    ranked = ranked_within(grid, ["category"], [F.desc("n"), F.asc("cell_x"), F.asc("cell_y")], k)
    return ranked.select("category", F.col("rank").cast("int"), "cell_x", "cell_y", "n")


@job
def hotspot_clusters(t: Tables, min_count: int = 20, label: str = "DRUG/NARCOTIC") -> DataFrame:
    """Hot drug cells (n >= min_count) grouped into clusters of touching cells (8-neighbourhood)."""
    hot = _category_grid(t, label).where(F.col("n") >= min_count)
    return connected_cells(hot)


@job
def neighborhood_boundaries(t: Tables) -> DataFrame:
    """(nhood_id, neighborhood_name, polygons) with the geometry column labelled EPSG:4326."""
    return t.boundaries


@job
def neighborhood_outlines(t: Tables) -> DataFrame:
    """The base map as ordered vertices: part, ring and vertex indexes from 0, closing vertex kept."""
    return spatial.outline_vertices(t.boundaries)


def placed(t: Tables, *cols: str) -> DataFrame:
    """`cols` of every located row with each neighborhood containing it; rows in none keep null names.

    A filter on `cols` reaches the scan: the rows are the kept side of an outer join.
    """
    out = [*cols, "nhood_id", "neighborhood_name"]
    if t.placed_incidents is not None:
        return t.placed_incidents.select(*out)
    located = t.incidents.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return spatial.overlay(located.select(*dict.fromkeys([*cols, "x", "y"])), t.boundaries).select(*out)


def _viewport_overlay(t: Tables, label: str) -> DataFrame:
    rows = only(placed(t, "pd_id", "category", "x", "y"), "category", [label]).where(in_viewport())
    return rows.select("pd_id", "x", "y", "nhood_id", "neighborhood_name")


@job
def drug_overlay(t: Tables) -> DataFrame:
    """Each DRUG/NARCOTIC row in the viewport with each neighborhood containing it (or nulls)."""
    return _viewport_overlay(t, "DRUG/NARCOTIC")


@job
def suspicious_overlay(t: Tables) -> DataFrame:
    return _viewport_overlay(t, "SUSPICIOUS OCC")


@job
def neighborhood_overlay(t: Tables) -> DataFrame:
    """Every located row with each neighborhood containing it; rows in none keep null names."""
    return placed(t, "pd_id", "category", "x", "y")


@job
def neighborhood_category_counts(t: Tables) -> DataFrame:
    """(nhood_id, neighborhood_name, category, n) over the point-in-polygon matches."""
    return placed(t, "category").groupBy("nhood_id", "neighborhood_name", "category").agg(F.count(F.lit(1)).alias("n"))


@job
def neighborhood_arrest_shares(t: Tables) -> DataFrame:
    """(nhood_id, neighborhood_name, rows, arrested, share) per neighborhood, unmatched rows as null."""
    return (placed(t, "resolution").groupBy("nhood_id", "neighborhood_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(is_arrested("resolution")).alias("arrested"))
            .withColumn("share", F.col("arrested").cast("double") / F.col("rows")))


VIEWPORT_INCIDENTS_SQL = f"SELECT * FROM incidents WHERE {q.IN_VIEWPORT}"
INCIDENT_POINTS_SQL = (
    "SELECT pd_id, reported_at, CASE WHEN x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) "
    "THEN {'x': x, 'y': y} END AS point FROM incidents"
)


def _grid_sql(label: str) -> str:
    return (f"SELECT {q.CELL_X} AS cell_x, {q.CELL_Y} AS cell_y, count(*) AS n FROM incidents "
            f"WHERE category = '{label}' AND {q.IN_VIEWPORT} GROUP BY ALL")


DRUG_DENSITY_SQL = _grid_sql("DRUG/NARCOTIC")
SUSPICIOUS_DENSITY_SQL = _grid_sql("SUSPICIOUS OCC")
CATEGORY_DENSITY_SQL = (
    f"SELECT category, {q.CELL_X} AS cell_x, {q.CELL_Y} AS cell_y, count(*) AS n FROM incidents "
    f"WHERE {q.IN_VIEWPORT} GROUP BY ALL"
)
HOT_CELLS_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, cell_x, cell_y, n FROM (
  SELECT category, cell_x, cell_y, n,
         row_number() OVER (PARTITION BY category ORDER BY n DESC, cell_x, cell_y) AS rank
  FROM (SELECT category, {q.CELL_X} AS cell_x, {q.CELL_Y} AS cell_y, count(*) AS n FROM incidents
        WHERE {q.IN_VIEWPORT} AND category IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""
SIGNIFICANT_HOT_SPOTS_SQL = f"""
WITH v AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY reported_at DESC) = 1),
c AS (SELECT category, {q.CELL_X} AS cell_x, {q.CELL_Y} AS cell_y, count(*) AS offenses FROM v
      WHERE {q.IN_VIEWPORT} AND category IS NOT NULL GROUP BY ALL),
e AS (SELECT *, sum(offenses) OVER (PARTITION BY category)::DOUBLE * sum(offenses) OVER (PARTITION BY cell_x, cell_y) / sum(offenses) OVER () AS expected FROM c),
p AS (SELECT *, CASE WHEN offenses <= expected THEN 1 ELSE
        list_sum(list_transform(range(0, 300), lambda i: exp((offenses + i) * ln(expected) - expected - lgamma(offenses + i + 1)))) END AS p FROM e),
r AS (SELECT *, row_number() OVER (ORDER BY p) AS k,
             (SELECT count(DISTINCT category) * count(DISTINCT (cell_x, cell_y)) FROM c) AS m FROM p)
SELECT category, cell_x, cell_y, offenses, expected FROM r WHERE k <= (SELECT max(k) FROM r WHERE p <= 0.05 * k / m)
"""
NEIGHBORHOOD_BOUNDARIES_SQL = """
SELECT nhood_id, json_extract_string(feature, '$.properties.nhood') AS neighborhood_name,
       CASE json_extract_string(feature, '$.geometry.type')
         WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
         WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
       END AS polygons
FROM neighborhoods
"""
NEIGHBORHOOD_OUTLINES_SQL = f"""
WITH b AS ({NEIGHBORHOOD_BOUNDARIES_SQL}),
p AS (SELECT nhood_id, neighborhood_name, generate_subscripts(polygons, 1) - 1 AS part, polygons FROM b),
r AS (SELECT nhood_id, neighborhood_name, part, polygons[part + 1] AS rings,
             generate_subscripts(polygons[part + 1], 1) - 1 AS ring FROM p),
v AS (SELECT nhood_id, neighborhood_name, part, ring, rings[ring + 1] AS verts,
             generate_subscripts(rings[ring + 1], 1) - 1 AS vertex FROM r)
SELECT nhood_id, neighborhood_name, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       CAST(vertex AS INTEGER) AS vertex, verts[vertex + 1][1] AS x, verts[vertex + 1][2] AS y FROM v
"""
