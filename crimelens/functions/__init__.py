"""Column expressions: calendar parsing, outcome labels and point geometry.

Everything here returns a `Column` built from Spark's built-in functions, so it stays
inside whole-stage code generation and composes with any DataFrame.
"""

from crimelens.functions.calendar import (
    parse_date,
    hour_of,
    season,
    weekday_number,
    dates_parse,
)
from crimelens.functions.outcomes import arrest_status, is_arrested
from crimelens.functions.geometry import point, in_viewport, grid_cell

__all__ = [
    "parse_date",
    "hour_of",
    "season",
    "weekday_number",
    "dates_parse",
    "arrest_status",
    "is_arrested",
    "point",
    "in_viewport",
    "grid_cell",
]
