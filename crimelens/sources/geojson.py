"""GeoJSON neighborhood boundaries as nested coordinate arrays.

Polygon and MultiPolygon nest coordinates to different depths, so the geometry's
coordinates are first kept as raw JSON text and then parsed by type; a Polygon
becomes a one-part MultiPolygon. The result is one row per feature:
`polygons` is array(part) of array(ring) of array(vertex) of [x, y].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.presets import CRS

FEATURE_SCHEMA = (
    "struct<type:string,properties:map<string,string>,"
    "geometry:struct<type:string,coordinates:string>>"
)
POLYGON = "array<array<array<double>>>"
MULTI_POLYGON = "array<array<array<array<double>>>>"


def _polygons(geometry_type, coordinates):
    return (
        F.when(geometry_type == "Polygon", F.array(F.from_json(coordinates, POLYGON)))
        .when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTI_POLYGON))
    )


def boundaries_from_features(features: DataFrame, id_col: str = "nhood_id", feature_col: str = "feature",
                             name_property: str = "nhood", crs: str = CRS) -> DataFrame:
    """(nhood_id, neighborhood_name, polygons) from a table of GeoJSON Feature texts.

    Other geometry kinds and a null geometry give null polygons; the name is the
    property value exactly as stored.
    """
    f = F.from_json(F.col(feature_col), FEATURE_SCHEMA)
    parsed = features.select(F.col(id_col).alias("nhood_id"), f.alias("f"))
    return parsed.select(
        "nhood_id",
        F.col("f.properties").getItem(name_property).alias("neighborhood_name"),
        _polygons(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias(
            "polygons", metadata={"crs": crs, "geometry": "multipolygon", "axis_order": "lon,lat"}
        ),
    )


def read_geojson_file(spark: SparkSession, path: str, name_property: str = "nhood", crs: str = CRS) -> DataFrame:
    """A GeoJSON FeatureCollection file, one row per feature, numbered from 1 in file order."""
    coll = spark.read.json(path, multiLine=True, schema=(
        "features array<struct<type:string,properties:map<string,string>,"
        "geometry:struct<type:string,coordinates:string>>>"
    ))
    feats = coll.select(F.posexplode("features").alias("pos", "f"))
    return feats.select(
        (F.col("pos") + 1).cast("bigint").alias("nhood_id"),
        F.col("f.properties").getItem(name_property).alias("neighborhood_name"),
        _polygons(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias(
            "polygons", metadata={"crs": crs, "geometry": "multipolygon", "axis_order": "lon,lat"}
        ),
    )
