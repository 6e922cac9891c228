"""CSV scan of incident files with header names bound to canonical columns and types."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Source header name -> canonical column name and type.
CSV_COLUMNS = {
    "IncidntNum": ("incident_num", "bigint"),
    "Category": ("category", "string"),
    "Descript": ("descript", "string"),
    "DayOfWeek": ("day_of_week", "string"),
    "Date": ("date_text", "string"),
    "Time": ("time_text", "string"),
    "PdDistrict": ("district", "string"),
    "Resolution": ("resolution", "string"),
    "Address": ("address", "string"),
    "X": ("x", "double"),
    "Y": ("y", "double"),
    "PdId": ("pd_id", "bigint"),
    "ReportedAt": ("reported_at", "timestamp_ntz"),
}


def records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the text of each record of CSV files with headers, in which quoted fields may span lines.

    Tasks read parts of files. An odd number of quotes before a part means that it begins within
    a quoted field, so quotes are counted first. Records that reach over parts are put together
    from their pieces. Lines end as the file's first one does, in LF or CR LF; CR LF
    becomes LF within fields too.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("start")
    # One row for each part of a file, so the table is small.
    parts = lines.groupBy("file", "start").agg((F.sum(quotes) % 2).alias("odd"), F.first(F.col("value").endswith("\r")).alias("cr"))
    parts = parts.select("file", "start", F.first("cr").over(earlier).alias("cr"), (F.sum("odd").over(earlier) % 2 == 1).alias("open_after"),
                         ((F.sum("odd").over(earlier) - F.col("odd")) % 2 == 1).alias("open_before"),
                         F.row_number().over(Window.orderBy("file", "start")).alias("part"))

    def read(parts: DataFrame, pieces: bool) -> DataFrame:
        columns = [F.col("value").cast("binary"), "part", "open_before", (F.col("start") == 0).alias("header"), "cr"]
        return lines.join(F.broadcast(parts), ["file", "start"]).select(*columns).mapInArrow(
            _record_reader(pieces), "record binary, part int, begins boolean, cr boolean")

    pieces = read(parts.where("open_before or open_after"), True)
    begun = F.max(F.when(F.col("begins"), F.col("part"))).over(Window.orderBy("part", "begins"))
    joined = pieces.withColumn("begun", begun).groupBy("begun").agg(
        F.array_sort(F.collect_list(F.struct("part", F.col("record").cast("string").alias("record")))).alias("p"), F.first("cr").alias("cr"))
    texts = read(parts, False).select(F.col("record").cast("string").alias("record"), "cr").unionByName(
        joined.select(F.array_join("p.record", "\n").alias("record"), "cr"))
    return texts.select(F.when(F.col("cr"), F.regexp_replace("record", r"\r(\n|\z)", "$1")).otherwise(F.col("record")).alias("record")).where("record <> ''")


def _record_reader(pieces: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns lines into the records that lie within one part, or into the `pieces` of those that don't."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, inside, header, headless, cr, kept = None, False, False, False, False, []

        def made(texts, begins=False) -> pa.RecordBatch:
            n = len(texts)
            record = pa.array(texts, pa.binary()) if isinstance(texts, list) else texts.cast(pa.binary())
            return pa.RecordBatch.from_arrays([record, pa.array([part] * n, pa.int32()), pa.array([begins] * n, pa.bool_()),
                                               pa.array([cr] * n, pa.bool_())], names=["record", "part", "begins", "cr"])

        for batch in batches:
            numbers = batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                if numbers[i] != part:
                    if kept and pieces:
                        yield made([b"\n".join(kept)], True)
                    part, kept = int(numbers[i]), []
                    inside, header, cr = (batch.column(c)[i].as_py() for c in (2, 3, 4))
                    headless = inside
                lines = batch.column(0).slice(i, j - i)
                after = (inside + np.cumsum(pc.count_substring(lines, b'"').to_numpy(zero_copy_only=False))) % 2 == 1
                before = np.concatenate([[inside], after[:-1]])
                inside, single, long = bool(after[-1]), ~before & ~after, []
                for k in np.flatnonzero(before | after):
                    kept.append(lines[int(k)].as_py())
                    if not after[k]:
                        text, kept = b"\n".join(kept), []
                        if not headless:
                            long.append(text)
                        elif pieces:
                            yield made([text])
                        headless = False
                if header and (~after).any():  # the file's first record
                    first = int(np.argmin(after))
                    if single[first]:
                        single[first] = False
                    else:
                        del long[0]
                    header = False
                if not pieces:
                    yield made(lines.filter(pa.array(single)))
                    yield made(long)
        if kept and pieces:
            yield made([b"\n".join(kept)], True)

    return run


def read_incident_csv(spark: SparkSession, path: str, infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Read incident CSV files by header name.

    Every field is read as text (so `18:30` stays text and `007` keeps its zeros) and then
    cast by name; quotes inside a quoted field are doubled, and spaces are kept. With
    `infer=True`, columns that are not incident fields keep Spark's inferred types;
    `multi_line=True` allows quoted fields that span lines; large files are still read by
    many tasks.
    """
    options = {"escape": '"', "multiLine": multi_line, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw = spark.read.csv(path, header=True, inferSchema=False, **options)
    if multi_line:
        fields = ", ".join(f"c{i} string" for i in range(len(raw.columns)))
        parsed = records(spark, path).select(F.from_csv("record", fields, {**options, "lineSep": "\n"}).alias("r"))
        raw = parsed.select("r.*").toDF(*raw.columns)
    cols = []
    for name in raw.columns:
        if name in CSV_COLUMNS:
            canon, typ = CSV_COLUMNS[name]
            cols.append(F.col(f"`{name}`").try_cast(typ).alias(canon) if typ != "string"
                        else F.col(f"`{name}`").alias(canon))
    out = raw.select(*cols)
    if infer:
        extra = [c for c in raw.columns if c not in CSV_COLUMNS]
        if extra:
            inferred = spark.read.csv(path, header=True, inferSchema=True, escape='"').select(*[f"`{c}`" for c in extra])
            out = raw.select(*cols, *[F.col(f"`{c}`").try_cast(inferred.schema[c].dataType) for c in extra])
    return out
