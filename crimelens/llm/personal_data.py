"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns with checks find the plain cases. They take the longest run of fitting characters,
so two numbers side by side are one run that fails its check, and phone numbers without a
country code fit no pattern. A semi-Markov conditional random field judges every stretch that
the patterns leave open as a whole: it weighs each candidate span and chooses boundaries and
kinds together. It learns from stretches in which the patterns agree, on a bounded sample of
texts, from their phone numbers written without country code, and from plain numbers. It only
adds spans that pass their kind's check and overlap none found before.

Null and empty texts have no spans. Rows are judged one by one, so ids may repeat or be null.
Without an example to learn from, the patterns alone decide.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm import segments
from crimelens.llm.tables import by_batch, load, small_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"  # before an at sign
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
EXAMPLES = 400  # most texts that the field learns from
LONGEST = 16  # atoms in a span
BITS = 12
# A stretch: an e-mail-like word, or digits with what may stand in and around numbers. It has no greatest
# length, as a number must not be cut; words are tried from their beginnings only, which takes linear time.
STRETCH = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++|(?<![0-9A-Za-z])[+(]?[0-9][0-9\x20().+-]{5,}(?![0-9A-Za-z])")
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a match of a kind's pattern passes its check."""
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in text.split(".")))
    if kind == "card":
        number = digits(text)
        return 13 <= len(number) <= 19 and luhn(number)
    return kind == "email" or 9 <= len(digits(text)) <= 15


def addresses(text: str):
    """Start and end of each e-mail address; looks around at signs only, as a long word may be a whole text."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        low = at + 1
        if domain and start < at:
            yield start, domain.end()
            low = domain.end()
        at = text.find("@", low)


def plain_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Matches that pass their checks, by kind and place; and longer ones that fail."""
    out, failed = [("email", i, j) for i, j in addresses(text)], []
    if re.search("[0-9]", text):
        for kind, pattern in PATTERNS.items():
            for m in pattern.finditer(text):
                (out if valid(kind, m[0]) else failed).append((kind, *m.span()))
    return out, [s for s in failed if s[2] - s[1] > 12]


def features(text: str, left: str, right: str) -> list[int]:
    """Numbers of the hashed features of a whole span and of what stands beside it."""
    number, shape = digits(text), re.sub("[0-9]+", "9", re.sub("[A-Za-z]+", "a", text))
    card, phone = len(number) == len(text.replace(" ", "").replace("-", "")) and 13 <= len(number) <= 19, text.startswith("+")
    side = lambda x: x if not x.isalnum() else "9" if x.isdigit() else "a"
    found = [f"shape {shape}", f"digits {len(number)}", f"size {min(len(text), 30)}", f"sides {side(left)} {side(right)}",
             f"card {card and luhn(number)} {card}", f"phone {phone} {phone and 9 <= len(number) <= 15} {text[-1].isdigit()}",
             f"parts {bool(PATTERNS['ip'].fullmatch(text)) and valid('ip', text)}", f"address {list(addresses(text)) == [(0, len(text))]}"]
    return [zlib.crc32(x.encode()) >> 32 - BITS for x in found]


def stretches(text: str) -> list[tuple[int, int]]:
    """Start and end of each stretch that may hold personal data."""
    return [m.span() for m in STRETCH.finditer(text)] if "@" in text or re.search("[0-9]", text) else []


def cut(text: str, start: int, end: int) -> tuple[np.ndarray, tuple]:
    """Bounds of a stretch's atoms, and what its lattice is made from."""
    atoms = ATOM.findall(text[start:end])
    bounds = start + np.cumsum([0] + [len(a) for a in atoms])
    return bounds, (atoms, text[max(0, start - 1):start], text[end:end + 1], LONGEST, features)


def without_country_code(phone: str) -> list[str]:
    """The same number as it is written at home: as it stands, and with dashes alone."""
    local = re.sub(r"^\+[0-9]+[ .-]*", "", phone)
    return [x for x in (local, re.sub("[^0-9]+", "-", local).strip("-")) if len(digits(x)) >= 9 and STRETCH.fullmatch(x)]


# Dates, times, fractions and counts, which look like phone numbers in part.
PLAIN = [x for k in range(60) for x in (f"{1970 + k}-{1 + k % 12:02}-{1 + k % 28:02}{f' {k % 24:02}' * (k % 2)}",
                                        f"{k}.{k * 7919:0{6 + k % 7}}", str(3 ** (13 + k % 19)))]


def example(text: str, start: int, end: int, inside: list[Span]) -> tuple | None:
    """A stretch with its labelled segments, if they begin and end where its atoms do."""
    bounds, x = cut(text, start, end)
    place = {int(b): k for k, b in enumerate(bounds)}
    true = {(place.get(i), place.get(j), 1 + KINDS.index(kind)) for kind, i, j in inside}
    return None if any(None in s for s in true) else (segments.lattice(*x), true)


def train(texts: list[str | None]) -> np.ndarray | None:
    """Fit the field on stretches whose pattern matches all pass, none overlapping another."""
    examples = [example(x, 0, len(x), []) for x in PLAIN]
    for text in texts:
        found, failed = plain_spans(text or "")
        long = [s for s in failed if len(digits(text[s[1]:s[2]])) > 19]
        for start, end in stretches(text or ""):
            inside = sorted((s for s in found if s[1] < end and s[2] > start), key=lambda s: s[1])
            if any(a[2] > b[1] for a, b in zip(inside, inside[1:])) or any(s[1] < end and s[2] > start for s in long):
                continue
            examples.append(example(text, start, end, inside))
            for local in (x for kind, i, j in inside if kind == "phone" for x in without_country_code(text[i:j])):
                examples.append(example(f" {local} ", 1, 1 + len(local), [("phone", 1, 1 + len(local))]))
    examples = [x for x in examples if x]
    return segments.train(examples, 1 << BITS, 1 + len(KINDS)) if any(s for _, s in examples) else None


def spans(text: str, weights: np.ndarray | None) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans, both by kind and place."""
    base, _ = plain_spans(text)
    if weights is None:
        return base, base
    starts, ends, added = [], [], []
    for _, i, j in sorted(base, key=lambda s: s[1]):
        if starts and i < ends[-1]:
            ends[-1] = max(ends[-1], j)
        else:
            starts.append(i)
            ends.append(j)
    before = lambda at: ends[at - 1] if at else 0
    for start, end in stretches(text):
        if before(bisect_right(starts, start)) >= start + len(text[start:end].rstrip()):
            continue  # nothing is left to find
        bounds, x = cut(text, start, end)
        for i, j, label in segments.decode(segments.lattices(*x), len(bounds) - 1, weights):
            span = (KINDS[label - 1], int(bounds[i]), int(bounds[j]))
            if before(bisect_left(starts, span[2])) <= span[1] and valid(span[0], text[span[1]:span[2]]):
                added.append(span)
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def fit(docs: DataFrame, examples: int = EXAMPLES, text: str = "text") -> np.ndarray | None:
    """Fit on a hash sample of the texts that hold runs of digits or an at sign, at most `examples`."""
    rows = docs.select(F.col(text).alias("t")).withColumn("h", F.xxhash64("t"))
    may = F.col("t").rlike("[0-9][ .-]?[0-9][^A-Za-z]{5}|@")
    # The hashes are picked first, so that no task sends texts which others then displace.
    last = rows.where(may).select("h").distinct().orderBy("h").limit(examples).agg(F.max("h")).first()[0]
    sample = rows.where(F.col("h") <= last).where(may).distinct().orderBy("h") if last is not None else rows.limit(0)
    return train([r["t"] for r in sample.collect()])


def find(docs: DataFrame, weights: np.ndarray | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, spans) of every row: arrays of kind:start:end, in code points, the end exclusive."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    name = lambda found: [f"{k}:{i}:{j}" for k, i, j in found]

    def run(batch):
        both = [spans(t or "", shared.value) for t in batch.column(1).to_pylist()]
        return {key: batch.column(0), "base": [name(b) for b, _ in both], "spans": [name(s) for _, s in both]}

    return by_batch(docs, [F.col(key), F.col(text)], run, f"{key} {docs.schema[key].dataType.simpleString()}, base array<string>, spans array<string>")


def hide(text: str, found: list[Span]) -> str:
    """The text with each span replaced by the name of its kind; spans that overlap are replaced as one."""
    out, at = [], 0
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def without_personal_data(docs: DataFrame, weights: np.ndarray | None, text: str = "text") -> DataFrame:
    """The rows of `docs` with personal data replaced in their texts."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            texts = [t and hide(t, spans(t, shared.value)[1]) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.column(place).type))

    small_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans of each kind the patterns find, a digest of these, and all spans.

    The counts and the digest don't depend on what the field learned, so they compare across tables.
    """
    docs = load(spark, folder, "documents")
    found = find(docs, fit(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))
