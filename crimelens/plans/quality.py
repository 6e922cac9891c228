"""Data quality of the incident table: rule checks, column profiles and misspelt addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.calendar import parse_date
from crimelens.functions.geometry import in_viewport
from crimelens.operators import quality
from crimelens.operators.descriptions import plain
from crimelens.operators.spellings import usual_spellings
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job
from crimelens.presets import TIERS
from crimelens.workspace import run_folder


@job
def validate_incidents(t: Tables, path: str | None = None) -> DataFrame:
    """(pd_id, reported_at, rule): one row per incident row and field rule it fails.

    All rows are checked and written once, with the `rules` they fail: those that fail none
    to `path`/passed=true, the others to `path`/passed=false.
    """
    path = path or run_folder(t.spark, "validate_incidents")
    inc = t.incidents.withColumn("incident_date", parse_date("date_text"))
    rules = quality.incident_rules(t.labels(*TIERS), date=F.col("incident_date"))
    checked = inc.withColumn("rules", quality.failed_rules(inc, rules)).drop("incident_date")
    quality.write_unsorted(checked.withColumn("passed", F.size("rules") == 0), path, "passed", 2)
    return t.spark.read.schema(checked.schema.add("passed", "boolean")).parquet(path).where("not passed").select("pd_id", "reported_at", F.explode("rules").alias("rule"))


@job
def column_profile(t: Tables) -> DataFrame:
    return quality.column_profile(t.incidents)


@job
def address_linking(t: Tables, ratio: int = 4, metres: float = 250.0) -> DataFrame:
    """(address, rows, usual_address, usual_rows, edits, metres): misspelt addresses with the usual spelling.

    Counts by address miss the rows that misspell it; join this table to repair them. The usual
    spelling has the same numbers, one or two other letters at most, and at least `ratio` times
    the rows; it lies no farther than `metres` away unless either was never located. Case and
    white space don't count as letters. Addresses are located where most of their rows are.
    """
    at = F.when(in_viewport(), F.struct("x", "y")).alias("at")
    placed = t.incidents.where("address is not null").groupBy("address", at).agg(F.count(F.lit(1)).alias("n"))
    located = F.min(F.when(F.col("at").isNotNull(), F.struct(-F.col("n"), "at"))).alias("most")
    text = plain("address")
    names = placed.groupBy("address").agg(F.sum("n").alias("n"), located).select(
        F.col("address").alias("spelling"), "n", "most.at.x", "most.at.y",
        F.trim(F.regexp_replace(text, "[^0-9]+", " ")).alias("numbers"),
        F.regexp_replace(text, "^[0-9]+ block of ", "").alias("name"))
    found = usual_spellings(names, run_folder(t.spark, "address_linking"), ratio, metres)
    return found.toDF("address", "rows", "usual_address", "usual_rows", "edits", "metres")


VALIDATE_INCIDENTS_SQL = f"""
WITH r AS (
  SELECT pd_id, reported_at, [
    CASE WHEN category IS NULL THEN 'category_missing' END,
    CASE WHEN category IS NOT NULL AND NOT ({q.in_set('TIER_1', 'TIER_2', 'TIER_3', 'TIER_4')})
         THEN 'category_unknown' END,
    CASE WHEN district IS NULL THEN 'district_missing' END,
    CASE WHEN {q.INCIDENT_DATE} IS NULL THEN 'date_invalid' END,
    CASE WHEN {q.HOUR} IS NULL THEN 'time_invalid' END,
    CASE WHEN {q.INCIDENT_DATE} IS NOT NULL
          AND (day_of_week IS NULL OR day_of_week <> strftime({q.INCIDENT_DATE}, '%A'))
         THEN 'weekday_mismatch' END,
    CASE WHEN NOT coalesce({q.IN_VIEWPORT}, false) THEN 'outside_viewport' END] AS rules
  FROM incidents)
SELECT pd_id, reported_at, rule FROM (SELECT pd_id, reported_at, unnest(rules) AS rule FROM r)
WHERE rule IS NOT NULL
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM incidents"
    for c in ("pd_id", "incident_num", "category", "descript", "day_of_week", "date_text", "time_text",
              "district", "resolution", "address", "x", "y", "reported_at")
)

ADDRESS_LINKING_SQL = f"""
WITH p AS (SELECT address, CASE WHEN {q.IN_VIEWPORT} THEN x END AS x, CASE WHEN {q.IN_VIEWPORT} THEN y END AS y, count(*) AS n
           FROM incidents WHERE address IS NOT NULL GROUP BY ALL),
a AS (SELECT address, x, y, sum(n) OVER (PARTITION BY address) AS n, lower(trim(regexp_replace(address, '\\s+', ' ', 'g'))) AS text
      FROM p QUALIFY row_number() OVER (PARTITION BY address ORDER BY x IS NULL, p.n DESC, x, y) = 1),
s AS (SELECT *, trim(regexp_replace(text, '[^0-9]+', ' ', 'g')) AS numbers, regexp_replace(text, '^[0-9]+ block of ', '') AS name FROM a),
m AS (SELECT s.address, s.n AS rows, u.address AS usual_address, u.n AS usual_rows, levenshtein(s.name, u.name) AS edits,
             sqrt((88000 * (s.x - u.x)) * (88000 * (s.x - u.x)) + (111000 * (s.y - u.y)) * (111000 * (s.y - u.y))) AS metres,
             least(length(s.name), length(u.name)) AS letters
      FROM s JOIN s u ON s.numbers = u.numbers AND u.n >= 4 * s.n)
SELECT address, CAST(rows AS BIGINT) AS rows, usual_address, CAST(usual_rows AS BIGINT) AS usual_rows, CAST(edits AS INTEGER) AS edits, metres
FROM m WHERE letters > 0 AND edits <= CASE WHEN letters < 5 THEN 0 WHEN letters < 9 THEN 1 ELSE 2 END AND coalesce(metres <= 250, true)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY edits, usual_rows DESC, usual_address) = 1
"""
