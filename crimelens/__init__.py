"""Incident analytics on Spark.

Composable DataFrame operators and ready-made jobs over police incident records:
category and outcome counts, calendar profiles, map-ready density grids, point in
polygon overlays, record-version handling, data-quality checks, sketches, models and
streaming jobs. Every job is expressed with Spark's own DataFrame operators so that
Catalyst can prune, push down and plan it for a cluster.
"""

__all__ = ["presets"]
