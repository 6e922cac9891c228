"""Parse raw lines of daily CSV extract files into typed incident rows.

Each file_name is one CSV file whose first line is its header; fields bind by the
header's names, so files with an extra Location column (or a different column order)
parse the same way. The work is a join of each data line to its file's header plus
native regular expressions: no per-row Python, and nothing collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma and the CSV field after it: double-quoted (quotes doubled inside), or bare text that doesn't begin with a quote.
FIELD_AFTER_COMMA = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

# Header name -> output column and type, in output order.
EXTRACT_FIELDS = (
    ("IncidntNum", "incident_num", "bigint"),
    ("PdId", "pd_id", "bigint"),
    ("Category", "category", "string"),
    ("Descript", "descript", "string"),
    ("DayOfWeek", "day_of_week", "string"),
    ("Date", "date_text", "string"),
    ("Time", "time_text", "string"),
    ("PdDistrict", "district", "string"),
    ("Resolution", "resolution", "string"),
    ("Address", "address", "string"),
    ("X", "x", "double"),
    ("Y", "y", "double"),
)

PARSED_COLUMNS = ("file_name", "line_no") + tuple(out for _, out, _ in EXTRACT_FIELDS)

# Header rows (one per file, about 100 bytes each) broadcast to the data lines up to this
# many files; beyond it the join shuffles on file_name and adaptive execution splits a
# file holding a large share of the lines across tasks.
MAX_BROADCAST_FILES = 100_000


def split_fields(line: Column) -> Column:
    """Array of the raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)


def is_well_formed(line: Column) -> Column:
    """Whether the fields found make up the whole line."""
    return F.array_join(split_fields(line), ",") == line


def clean_field(raw: Column) -> Column:
    """Unquote a raw field; empty text becomes null."""
    text = F.when(
        raw.startswith('"'),
        F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"'),
    ).otherwise(raw)
    return F.when(text != "", text)


def parse_extract_lines(lines: DataFrame, headers: DataFrame | None = None,
                        keep_headerless: bool = False):
    """(parsed, quarantine) from a table of (file_name, line_no, line).

    parsed: one row per valid data line, typed, with `PARSED_COLUMNS`.
    quarantine: file_name, line_no, line and a reason, one row per invalid non-empty data line.
    A data line is valid when it is well-formed CSV with exactly its header's number of
    fields, IncidntNum and PdId are integers, and X and Y are empty or decimal numbers.
    The header side is one row per file holding the position of every known field, so
    binding a data line is a lookup by position; its rows are counted first and it is
    broadcast when the count is within MAX_BROADCAST_FILES, so a file holding most of
    the lines never lands in one task.

    `headers` gives the header lines separately (for lines arriving in pieces); with
    `keep_headerless=True` lines whose file has no header yet are returned as a third
    table (file_name, line_no, line) instead of being quarantined.
    """
    header = F.transform(split_fields(F.col("line")), clean_field)
    positions = F.struct(*[F.array_position(F.col("header"), F.lit(src)).cast("int").alias(out)
                           for src, out, _ in EXTRACT_FIELDS])
    header_lines = lines if headers is None else headers
    headers = (header_lines.where(F.col("line_no") == 1)
               .select("file_name", header.alias("header"))
               .select("file_name", F.size("header").alias("width"), positions.alias("pos")))
    data = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_name", "line_no", "line",
                    is_well_formed(F.col("line")).alias("well_formed"),
                    F.transform(split_fields(F.col("line")), clean_field).alias("fields")))
    if headers.count() <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    joined = data.join(headers, "file_name", "left")
    values = [F.when(F.col(f"pos.{out}") > 0, F.try_element_at(F.col("fields"), F.col(f"pos.{out}"))).alias(out)
              for _, out, _ in EXTRACT_FIELDS]
    bound = joined.select("file_name", "line_no", "line", "well_formed", "width",
                          F.size("fields").alias("count"), *values)

    def integer(c: str) -> Column:
        return F.coalesce(F.col(c).rlike(INTEGER), F.lit(False)) & F.col(c).try_cast("bigint").isNotNull()

    def decimal_or_empty(c: str) -> Column:
        return F.coalesce(F.col(c).rlike(DECIMAL), F.col(c).isNull())

    reason = (
        F.when(F.col("width").isNull(), F.lit("no header"))
        .when(~F.col("well_formed"), F.lit("malformed csv"))
        .when(F.col("count") != F.col("width"), F.lit("field count"))
        .when(~integer("incident_num"), F.lit("bad IncidntNum"))
        .when(~integer("pd_id"), F.lit("bad PdId"))
        .when(~decimal_or_empty("x"), F.lit("bad X"))
        .when(~decimal_or_empty("y"), F.lit("bad Y"))
    )
    checked = bound.withColumn("reason", reason)
    parsed = checked.where(F.col("reason").isNull()).select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[(F.col(out).cast(typ) if typ != "string" else F.col(out)).alias(out) for _, out, typ in EXTRACT_FIELDS],
    )
    if keep_headerless:
        waiting = checked.where(F.col("width").isNull()).select("file_name", "line_no", "line")
        checked = checked.where(F.col("width").isNotNull())
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    if keep_headerless:
        return parsed, quarantine, waiting
    return parsed, quarantine
