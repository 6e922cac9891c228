"""DuckDB expressions shared by the reference SQL that tests compare the analyses with.

These restate the calendar, outcome and map rules in plain SQL over views named like
the tables (incidents, category_sets, neighborhoods, report_lines).
"""

# Date from month/day/four-digit-year text, else null.
INCIDENT_DATE = (
    "(CASE WHEN regexp_matches(date_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END)"
)
# Hour 0-23 of H:mm or H:mm:ss text, else null.
HOUR = (
    "(CASE WHEN regexp_matches(time_text, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') "
    "THEN CAST(split_part(time_text, ':', 1) AS INTEGER) END)"
)
# Season of a date by day of year; late December is fall.
SEASON_OF = (
    "(CASE WHEN dayofyear({d}) < 80 THEN 'winter' WHEN dayofyear({d}) < 172 THEN 'spring' "
    "WHEN dayofyear({d}) < 264 THEN 'summer' WHEN {d} IS NOT NULL THEN 'fall' END)"
)
SEASON = SEASON_OF.format(d=INCIDENT_DATE)
ARREST_STATUS = (
    "(CASE WHEN resolution IN ('NONE', 'NOT PROSECUTED') THEN 'NOT ARRESTED' ELSE 'ARRESTED' END)"
)
IS_ARRESTED = "(resolution IS NULL OR resolution NOT IN ('NONE', 'NOT PROSECUTED'))"
IN_VIEWPORT = "(x BETWEEN -122.52 AND -122.36 AND y BETWEEN 37.70 AND 37.83)"
CELL_X = "CAST(least(floor((x + 122.52) / 5e-3), 31) AS INTEGER)"
CELL_Y = "CAST(least(floor((y - 37.70) / 5e-3), 25) AS INTEGER)"


def in_set(*names: str) -> str:
    """Predicate: category is a member of the named sets of category_sets."""
    quoted = ", ".join(f"'{n}'" for n in names)
    return f"category IN (SELECT category FROM category_sets WHERE set_name IN ({quoted}))"
