"""Readers: the incident table, CSV extracts, GeoJSON boundaries and category sets."""

from crimelens.sources.tables import (
    read_table,
    read_incidents,
    in_category_sets,
    category_set,
)
from crimelens.sources.geojson import boundaries_from_features, read_geojson_file
from crimelens.sources.csv_files import read_incident_csv
from crimelens.sources.extracts import parse_extract_lines

__all__ = [
    "read_table",
    "read_incidents",
    "in_category_sets",
    "category_set",
    "boundaries_from_features",
    "read_geojson_file",
    "read_incident_csv",
    "parse_extract_lines",
]
