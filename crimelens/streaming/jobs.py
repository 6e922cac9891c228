"""Streaming incident jobs: running counts and shares, daily windows, upserts and ingestion.

All jobs take the folder of the input table, an `output` folder for result tables and
a `checkpoint` folder for the stream's offsets and state; both default to fresh folders
under the session's checkpoint directory. `trigger_once=True` processes what is there
and stops (the way the jobs are tested and scheduled); otherwise the stream keeps
running and the function returns the running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crimelens.functions.outcomes import is_arrested
from crimelens.operators.bursts import bursts
from crimelens.operators.versions import current_versions
from crimelens.sources.extracts import PARSED_COLUMNS, parse_extract_lines
from crimelens.streaming import versioned
from crimelens.workspace import run_folder


FILES_PER_BATCH = 100
ADDRESS_PARTS = 32  # into which the filings of each address are dealt
COMPACT_EVERY = 16  # batches, or blocks of them, whose changes the upsert job merges into one block


def file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A parquet file stream over the files of `folder` whose names match `pattern`."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _source(spark: SparkSession, folder: str, source: str | None, table: str, files_per_batch: int) -> DataFrame:
    """The table of that name in `folder`, be it a file or a folder of files, or every parquet file landing in `source`."""
    own = f"{folder}/{table}.parquet"
    if source or versioned.is_folder(spark, own):
        return file_stream(spark, source or own, "*.parquet", files_per_batch)
    return file_stream(spark, folder, f"{table}.parquet", files_per_batch)


def _folders(spark: SparkSession, job: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    if output is None or checkpoint is None:
        base = run_folder(spark, job)
        output = output or f"{base}/output"
        checkpoint = checkpoint or f"{base}/checkpoint"
    return output, checkpoint


def _run(stream: DataFrame, handler, checkpoint: str, mode: str, trigger_once: bool,
         name: str) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows of `current` and `updates` merged per key, the greatest `order` winning."""
    merged = current.unionByName(updates)
    others = [c for c in merged.columns if c not in keys]
    latest = F.max_by(F.struct(*others), F.col(order))
    return merged.groupBy(*keys).agg(latest.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])


def _keyed_state_sink(spark: SparkSession, output: str, keys: list[str]):
    """foreachBatch handler that upserts a stateful aggregate's updated rows into `output`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("__batch", F.lit(batch_id).cast("bigint"))
        current = versioned.read_snapshot(spark, output, updates.schema, batch_id)
        versioned.write_snapshot(upsert_by_key(current, updates, keys, "__batch"), output, batch_id)

    return handle


def _read_state(spark: SparkSession, output: str) -> DataFrame:
    v = versioned.latest_before(spark, output)
    if v is None:
        raise RuntimeError(f"stream wrote no result under {output}")
    return spark.read.parquet(versioned.version_path(output, v)).drop("__batch")


def stream_category_counts(spark: SparkSession, folder: str, output: str | None = None,
                           checkpoint: str | None = None, trigger_once: bool = True,
                           source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame | StreamingQuery:
    """Running (category, n) over every streamed row, null category a value."""
    output, checkpoint = _folders(spark, "stream_category_counts", output, checkpoint)
    rows = _source(spark, folder, source, "incidents", files_per_batch).select("category")
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    q = _run(counts, _keyed_state_sink(spark, output, ["category"]), checkpoint, "update", trigger_once,
             "stream_category_counts")
    return _read_state(spark, output) if trigger_once else q


def stream_arrest_shares(spark: SparkSession, folder: str, output: str | None = None,
                         checkpoint: str | None = None, trigger_once: bool = True,
                         source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame | StreamingQuery:
    """Running (category, rows, arrested, share) over non-null categories."""
    output, checkpoint = _folders(spark, "stream_arrest_shares", output, checkpoint)
    rows = _source(spark, folder, source, "incidents", files_per_batch).select("category", "resolution")
    agg = (rows.where(F.col("category").isNotNull()).groupBy("category")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_arrested("resolution")).alias("arrested")))
    q = _run(agg, _keyed_state_sink(spark, output, ["category"]), checkpoint, "update", trigger_once,
             "stream_arrest_shares")
    if not trigger_once:
        return q
    return _read_state(spark, output).withColumn("share", F.col("arrested").cast("double") / F.col("rows"))


def stream_daily_district_counts(spark: SparkSession, folder: str, output: str | None = None,
                                 checkpoint: str | None = None, trigger_once: bool = True,
                                 source: str | None = None, open_days: int = 1,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame | StreamingQuery:
    """(day, district, n): rows per calendar day of reported_at and district, in daily windows.

    A day closes once a row has come that is more than `open_days` later, or when a finite
    stream ends. `output`/closed then holds its counts, and rows that still arrive for it
    correct them: files may overlap in time, and no row is dropped as late. The counts of
    all days, a row for each day and district, are carried from batch to batch.
    """
    output, checkpoint = _folders(spark, "stream_daily_district_counts", output, checkpoint)
    rows = _source(spark, folder, source, "incidents", files_per_batch).select("reported_at", "district")
    schema = "day date, district string, n bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(F.to_date("reported_at").alias("day"), "district").agg(F.count(F.lit(1)).alias("n"))
        before = versioned.read_snapshot(spark, f"{output}/days", schema, batch_id)
        both = before.unionByName(new).groupBy("day", "district").agg(F.sum("n").alias("n"))
        versioned.write_snapshot(both, f"{output}/days", batch_id)
        days = spark.read.schema(schema).parquet(versioned.version_path(f"{output}/days", batch_id))
        last = days.agg(F.max("day")).first()[0]
        versioned.write_snapshot(days.where(F.col("day") < F.date_sub(F.lit(last), open_days)), f"{output}/closed", batch_id)

    q = _run(rows, handle, checkpoint, "append", trigger_once, "stream_daily_district_counts")
    if not trigger_once:
        return q
    last = versioned.latest_before(spark, f"{output}/days")
    if last is not None:
        versioned.write_snapshot(versioned.read_snapshot(spark, f"{output}/days", schema), f"{output}/closed", last)
    return versioned.read_snapshot(spark, f"{output}/closed", schema)


def _blocks(spark: SparkSession, output: str, start: int, end: int, below: int | None = None) -> list[str]:
    """The fewest folders that hold the changes of the batches from `start` up to `end`, none of `below` batches or more."""
    done, size = {}, 1
    while size <= end - start and (below is None or size < below):
        done[size] = set(versioned.committed_versions(spark, f"{output}/changes_{size}"))
        size *= COMPACT_EVERY
    found = []
    while end > start:
        size = max((s for s, ids in done.items() if end % s == 0 and end - s >= start and end - 1 in ids), default=0)
        if size:
            found.append(versioned.version_path(f"{output}/changes_{size}", end - 1))
        end -= size or 1
    return found


def merge_incident_updates(spark: SparkSession, folder: str, output: str | None = None,
                           checkpoint: str | None = None, trigger_once: bool = True,
                           source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame | StreamingQuery:
    """Upsert streamed record versions into a pd_id-keyed table; an older version never wins.

    Each micro-batch writes only its own latest versions. Every COMPACT_EVERY batches their changes
    are merged into one block, as many such blocks into a larger one, and so on, so that a row is
    written again only as often as the logarithm of the number of batches. Reading merges the
    few largest blocks. Replaying a batch or rerunning the same input yields the same table.
    """
    output, checkpoint = _folders(spark, "merge_incident_updates", output, checkpoint)
    rows = _source(spark, folder, source, "incidents", files_per_batch)
    latest = lambda paths: current_versions(spark.read.schema(rows.schema).parquet(*paths))

    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.write_snapshot(current_versions(batch).select(rows.columns), f"{output}/changes_1", batch_id)
        end, size = batch_id + 1, COMPACT_EVERY
        while end % size == 0:
            versioned.write_snapshot(latest(_blocks(spark, output, end - size, end, size)), f"{output}/changes_{size}", batch_id)
            size *= COMPACT_EVERY

    q = _run(rows, handle, checkpoint, "append", trigger_once, "merge_incident_updates")
    if not trigger_once:
        return q
    last = versioned.latest_before(spark, f"{output}/changes_1")
    return current_versions(spark.createDataFrame([], rows.schema)) if last is None else latest(_blocks(spark, output, 0, last + 1))


def stream_ingest_extracts(spark: SparkSession, folder: str, output: str | None = None,
                           checkpoint: str | None = None, trigger_once: bool = True,
                           source: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame | StreamingQuery:
    """Parse extract lines as they arrive; append typed rows and quarantine bad lines.

    Each batch appends the headers it brings. A data line whose file header has not arrived
    yet is appended to a pending table and parsed in the batch that brings the header.
    Outputs of batch N go to their own folders, so a replay rewrites rather than repeats.
    When a finite stream ends, lines still without a header are listed in `output`/headerless.
    """
    output, checkpoint = _folders(spark, "stream_ingest_extracts", output, checkpoint)
    lines = _source(spark, folder, source, "report_lines", files_per_batch)
    line_schema = "file_name string, line_no int, line string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "line_no", "line")
        known = versioned.read_all_batches(spark, f"{output}/headers", line_schema, before=batch_id)
        new = batch.where(F.col("line_no") == 1).dropDuplicates(["file_name"]).join(known, "file_name", "left_anti")
        versioned.write_snapshot(new, f"{output}/headers", batch_id)
        new = spark.read.schema(line_schema).parquet(versioned.version_path(f"{output}/headers", batch_id))
        pending = versioned.read_all_batches(spark, f"{output}/pending", line_schema, before=batch_id)
        data = batch.where(F.col("line_no") != 1).unionByName(pending.join(new, "file_name", "left_semi"))
        parsed, quarantine, waiting = parse_extract_lines(data, headers=known.unionByName(new), keep_headerless=True)
        versioned.write_snapshot(parsed, f"{output}/incidents", batch_id)
        versioned.write_snapshot(quarantine, f"{output}/quarantine", batch_id)
        versioned.write_snapshot(waiting, f"{output}/pending", batch_id)

    q = _run(lines, handle, checkpoint, "append", trigger_once, "stream_ingest_extracts")
    if not trigger_once:
        return q
    last = versioned.latest_before(spark, f"{output}/pending")
    if last is not None:
        pending, headers = (versioned.read_all_batches(spark, f"{output}/{name}", line_schema) for name in ("pending", "headers"))
        waiting = pending.join(headers, "file_name", "left_anti").withColumn("reason", F.lit("no header"))
        versioned.write_snapshot(waiting, f"{output}/headerless", last)
    schema = spark.createDataFrame([], _parsed_schema()).schema
    return versioned.read_all_batches(spark, f"{output}/incidents", schema)


def stream_address_bursts(spark: SparkSession, folder: str, output: str | None = None,
                          checkpoint: str | None = None, trigger_once: bool = True,
                          source: str | None = None, files_per_batch: int = FILES_PER_BATCH,
                          least: int = 3, hours: int = 24) -> DataFrame | StreamingQuery:
    """(address, alert_at, incidents): addresses that get busy, with `least` incidents filed there within `hours`.

    An incident counts once at an address, when it was first filed there. Each batch appends
    the filings it brings to `output`/filings and judges the addresses among them anew, late rows
    included; its alerts in `output`/alerts replace those of earlier batches for these addresses.
    """
    output, checkpoint = _folders(spark, "stream_address_bursts", output, checkpoint)
    rows = _source(spark, folder, source, "incidents", files_per_batch).select("address", "incident_num", "reported_at")
    filings = "address string, incident_num bigint, reported_at timestamp_ntz"
    first = lambda df, *keys: df.groupBy("address", *keys, "incident_num").agg(F.min("reported_at").alias("reported_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.write_snapshot(first(batch.where("address is not null")), f"{output}/filings", batch_id)
        known = spark.read.schema(filings).parquet(versioned.version_path(f"{output}/filings", batch_id))
        touched = known.select("address").distinct()
        if versioned.latest_before(spark, f"{output}/filings", batch_id) is not None:
            # Matched and reduced by part, so that the filings of a busy address don't meet in one task and are shuffled once.
            parts = touched.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_PARTS - 1))))
            filed = versioned.read_all_batches(spark, f"{output}/filings", filings).withColumn("part", F.pmod(F.hash("incident_num"), F.lit(ADDRESS_PARTS)))
            known = first(filed.join(parts, ["address", "part"], "left_semi"), "part")
        # An address without any alert left gets a row, too, which takes back earlier ones.
        alerts = touched.join(bursts(known, "address", "reported_at", least, hours), "address", "left")
        versioned.write_snapshot(alerts.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{output}/alerts", batch_id)

    q = _run(rows, handle, checkpoint, "append", trigger_once, "stream_address_bursts")
    return address_alerts(spark, output) if trigger_once else q


def address_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that stand after the batches written so far: those of the last batch that judged an address."""
    alerts = versioned.read_all_batches(spark, f"{output}/alerts", "address string, alert_at timestamp_ntz, incidents bigint, batch bigint")
    last = alerts.groupBy("address").agg(F.max("batch").alias("batch"))
    return alerts.join(last, ["address", "batch"], "left_semi").where("alert_at is not null").drop("batch")


def _parsed_schema() -> str:
    types = {"line_no": "int", "incident_num": "bigint", "pd_id": "bigint", "x": "double", "y": "double"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in PARSED_COLUMNS)


STREAM_CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS n FROM incidents GROUP BY category"
STREAM_ARREST_SHARES_SQL = """
SELECT category, count(*) AS rows,
       CAST(count_if(resolution IS NULL OR resolution NOT IN ('NONE', 'NOT PROSECUTED')) AS BIGINT) AS arrested,
       count_if(resolution IS NULL OR resolution NOT IN ('NONE', 'NOT PROSECUTED')) / count(*) AS share
FROM incidents WHERE category IS NOT NULL GROUP BY category
"""
STREAM_DAILY_DISTRICT_COUNTS_SQL = (
    "SELECT CAST(reported_at AS DATE) AS day, district, count(*) AS n FROM incidents GROUP BY ALL"
)
MERGE_INCIDENT_UPDATES_SQL = (
    "SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY reported_at DESC) = 1"
)
STREAM_ADDRESS_BURSTS_SQL = """
WITH f AS (SELECT address, incident_num, min(reported_at) AS filed FROM incidents WHERE address IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT address, filed, count(*) OVER (PARTITION BY address ORDER BY filed
             RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW) AS incidents FROM f),
b AS (SELECT *, lag(incidents, 1, 0) OVER (PARTITION BY address ORDER BY filed) AS earlier FROM c)
SELECT address, filed AS alert_at, incidents FROM b WHERE incidents >= 3 AND earlier < 3
"""
