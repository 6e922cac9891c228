"""Default names, labels and map settings shared by the jobs.

All of these are parameters of the operators; the values here are only defaults.
"""

from __future__ import annotations

# Canonical incident columns, in table order.
INCIDENT_COLUMNS = (
    "pd_id",
    "incident_num",
    "category",
    "descript",
    "day_of_week",
    "date_text",
    "time_text",
    "district",
    "resolution",
    "address",
    "x",
    "y",
    "reported_at",
)

# Resolutions that mean no arrest was made; every other value, null included, is an arrest.
NO_ARREST_RESOLUTIONS = ("NONE", "NOT PROSECUTED")
ARRESTED = "ARRESTED"
NOT_ARRESTED = "NOT ARRESTED"

# Stored English weekday names numbered Monday 1 to Saturday 6; anything else is 7.
WEEKDAY_NUMBERS = {
    "Monday": 1,
    "Tuesday": 2,
    "Wednesday": 3,
    "Thursday": 4,
    "Friday": 5,
    "Saturday": 6,
}
OTHER_WEEKDAY = 7

# First day of year of spring, summer and fall; winter is day 1 up to spring and does not wrap.
SEASON_STARTS = (80, 172, 264)
SEASON_LABELS = ("winter", "spring", "summer", "fall")

# City map viewport (longitude x, latitude y), bounds inclusive, and density cell size in degrees.
VIEWPORT = (-122.52, -122.36, 37.70, 37.83)
CELL_SIZE = 0.005

# Coordinate system label for longitude/latitude geometry columns.
CRS = "EPSG:4326"

# Category set names in the category_sets table.
TIERS = ("TIER_1", "TIER_2", "TIER_3", "TIER_4")
