"""Which categories lead to an arrest: labels, counts, shares and extremes.

An incident is ARRESTED unless its resolution is exactly NONE or NOT PROSECUTED; a
null or differently cased resolution counts as an arrest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import parse_date, season
from crimelens.functions.outcomes import arrest_status
from crimelens.operators import outcomes
from crimelens.operators.counts import frequency
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job


@job
def arrest_labels(t: Tables) -> DataFrame:
    """Every incident with its arrest status appended."""
    return t.incidents.withColumn("arrest_status", arrest_status("resolution"))


@job
def arrest_counts(t: Tables) -> DataFrame:
    """(arrest_status, category, n): rows per status and category, null category a value."""
    labelled = t.incidents.select(arrest_status("resolution").alias("arrest_status"), "category")
    return frequency(labelled, ["arrest_status", "category"])


@job
def arrest_shares(t: Tables, sets: tuple[str, ...] = ()) -> DataFrame:
    """(category, arrest_status, n, total, inverse_share, share), optionally for named sets only.

    The set filter is applied to the category, which is also the window key of the
    totals, so Catalyst pushes it into the scan and totals still cover whole categories.
    """
    return (outcomes.arrest_shares(t.within(t.incidents, *sets), "category")
            .select("category", "arrest_status", "n", "total", "inverse_share", "share")
            .orderBy(F.desc("arrest_status"), F.desc("inverse_share"), "category"))


@job
def arrest_shares_high(t: Tables) -> DataFrame:
    return arrest_shares(t, sets=("HIGH_ARREST",))


@job
def arrest_shares_low(t: Tables) -> DataFrame:
    return arrest_shares(t, sets=("LOW_ARREST",))


@job
def arrest_shares_sex_offenses(t: Tables) -> DataFrame:
    return arrest_shares(t, sets=("SEX_OFFENSES",))


@job
def outcome_extremes(t: Tables, k: int = 5) -> DataFrame:
    """The k categories most and least often ending in arrest, computed from the data."""
    return outcomes.outcome_extremes(t.incidents.select("category", "resolution"), "category", k)


@job
def district_arrest_shares(t: Tables) -> DataFrame:
    """(district, category, rows, arrested, share) for every pair, nulls kept."""
    return outcomes.arrest_rates(t.incidents.select("district", "category", "resolution"), ["district", "category"])


@job
def season_arrest_shares(t: Tables) -> DataFrame:
    """(season, rows, arrested, share) by the season of the incident date, null season a value."""
    inc = t.incidents.select(season(parse_date("date_text")).alias("season"), "resolution")
    return outcomes.arrest_rates(inc, ["season"])


@job
def yearly_arrest_rates(t: Tables) -> DataFrame:
    """(year, rows, arrested, share) per calendar year of the incident date; undated rows form the null year."""
    inc = t.incidents.select(F.year(parse_date("date_text")).alias("year"), "resolution")
    return outcomes.arrest_rates(inc, ["year"])


ARREST_LABELS_SQL = f"SELECT *, {q.ARREST_STATUS} AS arrest_status FROM incidents"

ARREST_COUNTS_SQL = f"""
SELECT {q.ARREST_STATUS} AS arrest_status, category, count(*) AS n
FROM incidents GROUP BY ALL
"""

ARREST_SHARES_SQL = f"""
WITH parts AS (
  SELECT category, {q.ARREST_STATUS} AS arrest_status, count(*) AS n
  FROM incidents WHERE category IS NOT NULL GROUP BY ALL),
totals AS (SELECT category, sum(n) AS total FROM parts GROUP BY category)
SELECT category, arrest_status, n, CAST(total AS BIGINT) AS total,
       total / n AS inverse_share, n / total AS share
FROM parts JOIN totals USING (category)
"""


def _shares_for(set_name: str) -> str:
    return f"SELECT * FROM ({ARREST_SHARES_SQL}) WHERE {q.in_set(set_name)}"


ARREST_SHARES_HIGH_SQL = _shares_for("HIGH_ARREST")
ARREST_SHARES_LOW_SQL = _shares_for("LOW_ARREST")
ARREST_SHARES_SEX_OFFENSES_SQL = _shares_for("SEX_OFFENSES")

OUTCOME_EXTREMES_SQL = f"""
WITH s AS (
  SELECT category, count_if({q.IS_ARRESTED}) / count(*) AS share
  FROM incidents WHERE category IS NOT NULL GROUP BY category)
SELECT side, category, share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT 'most' AS side, category, share, row_number() OVER (ORDER BY share DESC, category) AS rank FROM s
  UNION ALL
  SELECT 'least', category, share, row_number() OVER (ORDER BY share ASC, category) FROM s)
WHERE rank <= 5
"""

DISTRICT_ARREST_SHARES_SQL = f"""
SELECT district, category, count(*) AS rows, CAST(count_if({q.IS_ARRESTED}) AS BIGINT) AS arrested,
       count_if({q.IS_ARRESTED}) / count(*) AS share
FROM incidents GROUP BY ALL
"""

SEASON_ARREST_SHARES_SQL = f"""
SELECT {q.SEASON} AS season, count(*) AS rows, CAST(count_if({q.IS_ARRESTED}) AS BIGINT) AS arrested,
       count_if({q.IS_ARRESTED}) / count(*) AS share
FROM incidents GROUP BY ALL
"""

YEARLY_ARREST_RATES_SQL = f"""
SELECT CAST(year({q.INCIDENT_DATE}) AS INTEGER) AS year, count(*) AS rows,
       CAST(count_if({q.IS_ARRESTED}) AS BIGINT) AS arrested, count_if({q.IS_ARRESTED}) / count(*) AS share
FROM incidents GROUP BY ALL
"""
