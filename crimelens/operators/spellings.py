"""Rare spellings of names, each linked with the usual spelling that it was probably meant to be.

Names are not compared all with all. One edit changes at most two pairs of neighbouring
letters, so two names that are `d` edits apart have a pair in common even among the 2d + 1
rarest pairs of each. Names meet by those pairs alone, and no close pair of names is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimelens.operators.near_repeats import METRES_PER_DEGREE

MOST_EDITS = 2
# Pairs of letters are counted in so many groups, so that their counts may be broadcast whatever the alphabet.
GROUPS = 1 << 12


def edits_allowed(length: Column) -> Column:
    """Letters that may differ: none in names shorter than 5 letters, one below 9, else two."""
    return F.when(length < 5, 0).when(length < 9, 1).otherwise(MOST_EDITS)


def _by_rare_pairs(names: DataFrame) -> DataFrame:
    """`names`, once for each of its rarest pairs of letters; start and end count as letters."""
    framed = F.concat(F.lit("^"), "name", F.lit("$"))
    pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substr(framed, i, F.lit(2))))
    pieces = names.select("*", F.explode(pairs).alias("pair")).withColumn("group", F.pmod(F.hash("pair"), F.lit(GROUPS)))
    seen = pieces.groupBy("group").agg(F.count(F.lit(1)).alias("seen"))
    rank = F.row_number().over(Window.partitionBy("spelling").orderBy("seen", "pair"))
    ranked = pieces.join(F.broadcast(seen), "group").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= 2 * edits_allowed(F.length("name")) + 1).drop("group", "seen", "rank")


def usual_spellings(names: DataFrame, path: str, ratio: int, metres: float) -> DataFrame:
    """(spelling, n, usual, usual_n, edits, metres) for each spelling that a more usual one explains.

    `names` holds each `spelling` once, with the `name` to compare, the `numbers` that must be
    equal, its rows `n` and its place `x`, `y` or null. The usual spelling has at least `ratio`
    times as many rows and lies within `metres`, if both places are known. Of several, the one
    with the fewest edits counts, then the most frequent, then the first by name. `path` is a
    new folder for the names and their index.
    """
    spark = names.sparkSession
    names.where(F.length("name") > 0).write.parquet(f"{path}/names")
    _by_rare_pairs(spark.read.schema(names.schema).parquet(f"{path}/names")).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    usual = index.where(F.col("n") >= ratio).select(
        "numbers", "pair", *(F.col(c).alias(f"usual_{c}") for c in ("spelling", "name", "n", "x", "y")))
    across, up = METRES_PER_DEGREE
    apart = F.hypot(across * (F.col("x") - F.col("usual_x")), up * (F.col("y") - F.col("usual_y")))
    met = index.join(usual, ["numbers", "pair"]).where(F.col("usual_n") >= ratio * F.col("n")).withColumn("metres", apart)
    near = met.where(F.coalesce(F.col("metres") <= metres, F.lit(True))).withColumn(
        "edits", F.levenshtein("name", "usual_name", MOST_EDITS))  # -1 beyond that
    shorter = F.least(F.length("name"), F.length("usual_name"))
    best = near.where((F.col("edits") >= 0) & (F.col("edits") <= edits_allowed(shorter))).groupBy("spelling", "n").agg(
        F.min(F.struct("edits", -F.col("usual_n"), "usual_spelling", "usual_n", "metres")).alias("u"))
    return best.select("spelling", "n", F.col("u.usual_spelling").alias("usual"), "u.usual_n", "u.edits", "u.metres")
