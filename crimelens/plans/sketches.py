"""Estimates with bounded error and bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import parse_date, seconds_of_day
from crimelens.operators import sketches
from crimelens.plans.tables import Tables, job


@job
def approx_distinct_addresses(t: Tables, rsd: float = 0.01) -> DataFrame:
    """(district, addresses): estimated distinct addresses per district, null district a value."""
    return sketches.approx_distinct(t.incidents.select("district", "address"), "district", "address",
                                    "addresses", rsd)


@job
def approx_heavy_addresses(t: Tables, min_share: float = 0.01) -> DataFrame:
    """(address, n): addresses holding at least `min_share` of all rows."""
    return sketches.heavy_hitters(t.incidents.select("address"), "address", min_share)


@job
def approx_report_lag_quantiles(t: Tables, accuracy: int = 100_000) -> DataFrame:
    """(category, p50, p90): estimated median and 90th percentile of filing delay in hours."""
    d = parse_date("date_text")
    tod = seconds_of_day("time_text")
    midnight = d.cast("timestamp_ntz")
    inc = (t.incidents.where(F.col("category").isNotNull())
           .select("category", midnight.alias("start"), tod.alias("tod"), "reported_at")
           .where(F.col("start").isNotNull() & F.col("tod").isNotNull()))
    lag = (F.expr("timestampdiff(MICROSECOND, start, reported_at)") / 3.6e9) - F.col("tod") / 3600.0
    return sketches.approx_quantiles(inc, "category", lag, [0.5, 0.9], ["p50", "p90"], accuracy)


APPROX_DISTINCT_ADDRESSES_SQL = (
    "SELECT district, CAST(count(DISTINCT address) AS DOUBLE) AS addresses FROM incidents GROUP BY district"
)
APPROX_HEAVY_ADDRESSES_SQL = """
SELECT address, CAST(count(*) AS DOUBLE) AS n FROM incidents WHERE address IS NOT NULL GROUP BY address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM incidents)
"""
