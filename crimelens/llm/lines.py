"""Removal of lines that many documents share, such as menus, footers and legal notices.

A line is compared by its key: blanks at both ends stripped, A-Z lowered. A key that is long
enough and occurs in enough documents keeps its lines in one document only, the one with
the largest id.

1. Lines are exploded with their places, and the keys hashed to 96 bits; only these short
   rows are shuffled. Documents are counted per key, each once however often it repeats a line.
2. Keys over the threshold meet the lines again. A key that holds more than its share of all
   lines goes to every task instead of drawing its lines into one: at most `HOT` keys can.
3. The places of dropped lines return to their documents, which are put together without them.

A null or empty text is one empty line. Documents are told apart by id: rows that repeat an
id count once and keep or lose the same keys. All rows without an id count as one document,
which loses its lines to any other. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.tables import load, written

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
HOT = 10_000
BLANK = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_array(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def lowered(text: Column) -> Column:
    """A-Z in lower case, other letters as they are; `lower` does the same to plain ASCII, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def without(lines: Column, dropped: Column) -> Column:
    """The text made of `lines` but those at the places `dropped`."""
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    # Wrapped in an array, the lines are split once a text and not once a line.
    return F.transform(F.array(lines), lambda x: F.array_join(F.transform(places, lambda i: F.get(x, i)), "\n"))[0]


def without_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, n_lines, n_dropped): each text without the lines that it shares with enough others."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t"), F.xxhash64(text).alias("row"))
    lines = rows.select("id", "row", F.posexplode(line_array(lowered(F.col("t")))).alias("at", "line"))
    lines = lines.select("id", "row", "at", F.btrim("line", F.lit(BLANK)).alias("line")).where(F.char_length("line") >= least_chars)
    lines = written(lines.select("id", "row", "at", F.xxhash64("line").alias("a"), F.hash("line").alias("b")), "lines")
    found = (lines.groupBy("a", "b", "id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("n"), F.max("id").alias("last"))
             .where(F.col("documents") >= least_documents).drop("documents"))
    found = written(found, "shared_lines")
    total = found.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") > total / HOT
    drop = lambda keys: lines.join(keys, ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("last"))).select("id", "row", "at")
    gone = drop(F.broadcast(found.where(hot))).unionAll(drop(found.where(~hot)))
    gone = gone.groupBy("id", "row").agg(F.collect_set("at").alias("dropped")).toDF("i", "r", "dropped")
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("i")) & F.col("row").eqNullSafe(F.col("r")), "left")
    kept = F.when(F.col("dropped").isNull(), F.coalesce("t", F.lit(""))).otherwise(without(line_array(F.col("t")), F.col("dropped")))
    return joined.select(F.col("id").alias(key), kept.alias("text"), F.size(line_array(F.col("t"))).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because other documents hold them, and a digest of the text kept."""
    cleaned = without_shared_lines(load(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
