"""Record versions and raw extracts: current rows, repeats, audits and CSV line ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.outcomes import is_arrested
from crimelens.operators import versions
from crimelens.plans.tables import Tables, job
from crimelens.presets import INCIDENT_COLUMNS
from crimelens.sources.extracts import parse_extract_lines
from crimelens.streaming import versioned
from crimelens.workspace import run_folder


@job
def current_incidents(t: Tables, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """The current version of each offense record, written as a pd_id-keyed table and read back.

    `path` defaults to a fresh folder under the session's checkpoint directory.
    """
    spark = t.spark
    path = path or run_folder(spark, "current_incidents")
    versions.write_keyed_table(versions.current_versions(t.incidents), path, "pd_id", buckets)
    return spark.read.parquet(path)


@job
def current_category_counts(t: Tables) -> DataFrame:
    """(category, offenses, incidents) over current versions only."""
    cur = versions.current_versions(t.incidents.select("pd_id", "reported_at", "category", "incident_num"))
    return cur.groupBy("category").agg(
        F.count(F.lit(1)).alias("offenses"), F.count_distinct("incident_num").alias("incidents"))


@job
def current_arrest_shares(t: Tables) -> DataFrame:
    """(category, rows, arrested, share) over current versions, non-null categories."""
    cur = versions.current_versions(t.incidents.select("pd_id", "reported_at", "category", "resolution"))
    return (cur.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_arrested("resolution")).alias("arrested"))
            .withColumn("share", F.col("arrested").cast("double") / F.col("rows")))


@job
def repeated_rows(t: Tables) -> DataFrame:
    return versions.repeated_rows(t.incidents)


@job
def resolution_changes(t: Tables) -> DataFrame:
    """Offense records whose category or resolution differs between first and latest version."""
    return versions.changed_records(t.incidents.select("pd_id", "reported_at", "category", "resolution"))


@job
def ingest_report_extracts(t: Tables, path: str | None = None) -> DataFrame:
    """Parse raw extract lines; write typed rows to `<path>/incidents` and bad lines to `<path>/quarantine`.

    Returns the written incident rows.
    """
    spark = t.spark
    path = path or run_folder(spark, "ingest_report_extracts")
    parsed, quarantine = parse_extract_lines(t.report_lines)
    parsed.write.mode("errorifexists").parquet(f"{path}/incidents")
    quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/incidents")


def add_extracts(lines: DataFrame, path: str) -> None:
    """Add the offenses of raw extract lines to the table stored in `path`.

    Offenses that `path`/incidents holds keep their rows there. Of the others, `path`/extracts keeps
    the latest line each, and `path`/quarantine the lines that can't be read. Both hold each line once,
    so loading files again changes nothing, and files may come in any order.
    """
    spark = lines.sparkSession
    parsed, bad = parse_extract_lines(lines)
    known = spark.read.parquet(f"{path}/incidents").select("pd_id")
    load = versioned.latest_before(spark, f"{path}/extracts")
    load = 0 if load is None else load + 1
    with_earlier = lambda df, name: df.unionByName(versioned.read_snapshot(spark, f"{path}/{name}", df.schema))
    new = with_earlier(parsed.join(known, "pd_id", "left_anti").withColumn("place", F.struct("file_name", "line_no")), "extracts")
    versioned.write_snapshot(with_earlier(bad, "quarantine").distinct(), f"{path}/quarantine", load)
    versioned.write_snapshot(versions.current_versions(new, version="place"), f"{path}/extracts", load)


@job
def load_new_extracts(t: Tables, path: str | None = None) -> DataFrame:
    """The daily load: current incidents, and the offenses that only the extract files hold, without a filing time.

    The stored table is made from the incidents when `path` holds none yet (default: a fresh shared folder).
    """
    spark = t.spark
    path = path or run_folder(spark, "load_new_extracts")
    if not versioned.is_folder(spark, f"{path}/incidents"):
        versions.write_keyed_table(versions.current_versions(t.incidents), f"{path}/incidents")
    add_extracts(t.report_lines, path)
    extracts = spark.read.parquet(versioned.version_path(f"{path}/extracts", versioned.latest_before(spark, f"{path}/extracts")))
    both = spark.read.parquet(f"{path}/incidents").unionByName(extracts.drop("file_name", "line_no", "place"), allowMissingColumns=True)
    return both.select(*INCIDENT_COLUMNS)


CURRENT_INCIDENTS_SQL = "SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY reported_at DESC) = 1"
CURRENT_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS offenses, count(DISTINCT incident_num) AS incidents
FROM ({CURRENT_INCIDENTS_SQL}) GROUP BY category
"""
CURRENT_ARREST_SHARES_SQL = f"""
SELECT category, count(*) AS rows,
       CAST(count_if(resolution IS NULL OR resolution NOT IN ('NONE', 'NOT PROSECUTED')) AS BIGINT) AS arrested,
       count_if(resolution IS NULL OR resolution NOT IN ('NONE', 'NOT PROSECUTED')) / count(*) AS share
FROM ({CURRENT_INCIDENTS_SQL}) WHERE category IS NOT NULL GROUP BY category
"""
REPEATED_ROWS_SQL = "SELECT *, count(*) AS copies FROM incidents GROUP BY ALL HAVING count(*) > 1"
RESOLUTION_CHANGES_SQL = """
SELECT pd_id, min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at,
       arg_min_null(category, reported_at) AS first_category, arg_max_null(category, reported_at) AS last_category,
       arg_min_null(resolution, reported_at) AS first_resolution, arg_max_null(resolution, reported_at) AS last_resolution
FROM incidents GROUP BY pd_id
HAVING min(reported_at) < max(reported_at)
   AND (arg_min_null(category, reported_at) IS DISTINCT FROM arg_max_null(category, reported_at)
        OR arg_min_null(resolution, reported_at) IS DISTINCT FROM arg_max_null(resolution, reported_at))
"""
