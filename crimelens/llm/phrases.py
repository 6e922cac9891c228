"""Phrases whose words stand together far more often than their parts' frequencies explain.

Counting every sequence of words would take many times the room of the texts. By Toivonen's
method, a sample of the documents proposes phrases, and one pass over all documents then counts
exactly what the proposal cannot rule out: every single word, and every longer phrase whose
first and last words but one are both proposed. Those are the proposed phrases and their
negative border. If a phrase turns out frequent that was not proposed, longer phrases
may have been passed over. One more pass then counts all that were, except those that hold
a phrase already known to be rare. So the result does not depend on the sample, and the
texts are read four times at most.

Tasks look proposed phrases up in a bitmap of bounded size. Phrases that share a bit only let a
few more be counted. Until the frequent ones are known, phrases travel as hashes; a last pass
spells those out and counts them by their words.

Texts are cut into pieces at punctuation and line ends, and phrases stay within a piece. Null and
empty texts have no words; a null language is `und`. Repeated rows count as often as
they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm import words as w
from crimelens.llm.tables import load, small_batches, written

LONGEST = 5
LEAST = 100  # occurrences
BEST = 2000  # phrases of each language
SAMPLE = 1 / 16  # share of the documents that propose phrases
PROPOSED = 2  # occurrences in the sample
SLICE = 1 << 22  # bytes of text that are taken at a time
HELD = 1 << 22  # phrases that a task holds before it adds them up
# The products may pass 64 bits.
SCORE = "cast(1000 * a as decimal(38, 0)) * total div (cast(l as decimal(38, 0)) * r)"

_BREAK, _BLANK = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BLANK[list(b" \t")] = True


def pieces(text: bytes) -> tuple[w.Words, np.ndarray]:
    """The words of a text, with one space before each, and a number for each word's piece."""
    data = np.frombuffer(text, np.uint8)
    inside = ~(_BREAK | _BLANK)[data]
    edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.cumsum(_BREAK[data])[starts] if len(starts) else starts
    sizes = ends - starts
    new = np.cumsum(sizes + 1) - sizes
    out = np.full(int(new[-1] + sizes[-1]) if len(new) else 0, ord(" "), np.uint8)
    place = np.ones(len(out), bool)
    place[new - 1] = False
    out[place] = data[inside]
    return w.Words(0, np.array([len(new)]), out, new, new + sizes), piece


def phrase_hashes(lang: str, words: w.Words, piece: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each number of words, the hash of the phrase that starts at each word; 0 where the piece ends before."""
    values = w.mix(w.hashes(words) + np.uint64(zlib.crc32(lang.encode())))
    out = [values]
    for size in range(2, longest + 1):
        runs = w.windows(values, size, int(w.BASE)) | np.uint64(1)
        runs[piece[size - 1:] != piece[:len(runs)]] = 0
        out.append(runs)
    return out


def places(count: int) -> int:
    """Bits of the address of a place in a bitmap that suits so many phrases: sparse, but at most 128 MB."""
    return min(30, max(18, (16 * count).bit_length()))


def bitmap(hashes: DataFrame, width: int) -> np.ndarray:
    """A bit for each value of the upper `width` bits of the column `h`; only bits come to the driver."""
    place = F.shiftrightunsigned("h", 64 - width) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(1 << width - 3, np.uint8)
    for k, bits in parts.collect():
        out[(k - 1) * len(bits):k * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def admitted(hashes: list[np.ndarray], size: int, bits: np.ndarray | None) -> np.ndarray:
    """Whether, for each phrase of `size` words, its first and last size - 1 words are proposed; None proposes everything."""
    whole = hashes[size - 1] != 0
    if size == 1 or bits is None:
        return whole
    known = has(bits, hashes[size - 2])
    return known[:-1] & known[1:] & whole


def passed_over(hashes: list[np.ndarray], bits: np.ndarray, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """For each number of words, whether a phrase may be frequent but was not admitted by `bits`; of those that were, `frequent` has the frequent ones."""
    may = None
    for size, values in enumerate(hashes, 1):
        seen = admitted(hashes, size, bits)
        may = values != 0 if size == 1 else may[:-1] & may[1:] & (values != 0)
        yield may & ~seen
        may &= ~seen | has(frequent, values)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and lowered text of many documents at a time."""
    for batch in batches:
        lang, text = batch.column(0), batch.column(1)
        for name in pc.unique(lang).to_pylist():
            some, size = [], 0
            for x in text.filter(pc.equal(lang, name)).to_pylist():
                some.append(x.encode().lower())  # of bytes, only A-Z are lowered
                size += len(some[-1])
                if size > SLICE:
                    yield name, b"\n".join(some)
                    some, size = [], 0
            if some:
                yield name, b"\n".join(some)


def _counted(batches: Iterator[pa.RecordBatch], longest: int, bits: np.ndarray | None, frequent: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Hashes and counts of the phrases that `bits` admits or, given the `frequent` ones of these, of those passed over; `inner` are those that a longer phrase may hold."""
    found, held = {True: [], False: []}, 0

    def flush():
        for inner, some in found.items():
            if some:
                h, n = np.unique(np.concatenate(some), return_counts=True)
                some.clear()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(h), inner)), pa.array(h.view(np.int64)), pa.array(n)], names=["inner", "h", "n"])

    for name, text in _texts(batches):
        hashes = phrase_hashes(name, *pieces(text), longest)
        chosen = (admitted(hashes, size, bits) for size in range(1, longest + 1)) if frequent is None else passed_over(hashes, bits, frequent)
        for size, new in enumerate(chosen, 1):
            found[size < longest].append(hashes[size - 1][new])
            held += len(found[size < longest][-1])
        if held > HELD:
            yield from flush()
            held = 0
    yield from flush()


def _strings(words: w.Words, first: np.ndarray, size: int) -> pa.Array:
    """The phrases of `size` words that start at the given words."""
    starts = words.starts[first]
    spans = words.ends[first + size - 1] - starts
    ends = np.cumsum(spans)
    data = words.data[np.repeat(starts - ends + spans, spans) + np.arange(ends[-1] if len(ends) else 0)]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)).cast(pa.string())


def _named(batches: Iterator[pa.RecordBatch], longest: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The phrases whose hashes are in `bits`, spelled out, with their counts; size 0 counts all words."""
    def rows(name, size, phrases, n):
        return pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array([size] * len(n), pa.int32()), phrases,
                                           pa.array(n, pa.int64())], names=["lang", "size", "phrase", "n"])

    for name, text in _texts(batches):
        words, piece = pieces(text)
        yield rows(name, 0, pa.array([""]), [len(piece)])
        for size, hashes in enumerate(phrase_hashes(name, words, piece, longest), 1):
            at = np.flatnonzero(has(bits, hashes) & (hashes != 0))
            _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
            yield rows(name, size, _strings(words, at[first], size), n)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, sample: float = SAMPLE, proposed: int = PROPOSED,
                     text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, size, phrase, n) for every phrase that occurs at least `least` times in a language; size 0 holds the number of all words."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))

    def count(some, size, least, *bitmaps):
        known = docs.sparkSession.sparkContext.broadcast(bitmaps)
        found = some.mapInArrow(lambda b: _counted(b, size, *known.value), "inner boolean, h bigint, n bigint")
        return written(found.groupBy("inner", "h").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n"), "phrases")

    proposal = count(rows.sample(sample, 1), longest - 1, proposed, None).select("h")
    width = places(proposal.count())
    bits = bitmap(proposal, width)
    found = count(rows, longest, least, bits)
    if not found.where("inner").join(proposal, "h", "left_anti").isEmpty():
        found = found.unionAll(count(rows, longest, least, bits, bitmap(found, width)))
    # Phrases that share a hash were counted together; spelled out, each gets its own count.
    frequent = docs.sparkSession.sparkContext.broadcast(bitmap(found, width))
    named = rows.mapInArrow(lambda b: _named(b, longest, frequent.value), "lang string, size int, phrase string, n bigint")
    named = named.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return written(named.where((F.col("n") >= least) | (F.col("size") == 0)), "frequent_phrases")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST, sample: float = SAMPLE,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language.

    A phrase that occurs a times is cut in two where its parts, occurring l and r times, explain it
    best: score = 1000 * a * n / (l * r), rounded down, is lowest there, n being the number of all
    words. A phrase that only ever occurs inside a longer one is left out.
    """
    found = frequent_phrases(docs, least, longest, sample, text=text, lang=lang)
    totals = found.where("size = 0").select("lang", F.col("n").alias("total"))
    phrases = found.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    parts = lambda name, count: found.where(F.col("size").between(1, longest - 1)).select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    # A longer phrase is never more frequent, so if any holds this one each time, one with a single word more does.
    start = lambda words: F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)
    rest = lambda part: F.substring("phrase", F.char_length(part) + 2, F.char_length("phrase"))
    inner = F.explode(F.array(start(F.col("size") - 1), rest(start(F.lit(1)))))
    covered = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").distinct()
    cuts = (phrases.join(covered, ["lang", "phrase", "a"], "left_anti")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("first", start(F.col("k")))
            .withColumn("rest", rest(F.col("first"))))
    scored = (cuts.join(parts("first", "l"), ["lang", "first"]).join(parts("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", F.expr(SCORE)))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language among the documents."""
    found = collocations(load(spark, folder, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
