"""Ready-made incident analyses.

Every analysis is a function that takes either `(spark, folder)` — a folder holding
`incidents.parquet`, `category_sets.parquet`, `neighborhoods.parquet` and
`report_lines.parquet` — or a `Tables` bundle of DataFrames, and returns a lazy
DataFrame. Nothing is collected; the caller chooses `show`, `write` or a sink.
"""

from crimelens.plans.tables import Tables, job

__all__ = ["Tables", "job"]
