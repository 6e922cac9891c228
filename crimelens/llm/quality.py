"""Text quality without labelled examples: a weak-label model and a hashed linear scorer.

Simple labellers look at one trait of a text each and vote good, bad or not at all. Their votes
overlap, so expectation-maximisation can tell from agreement alone how far each may be
trusted, and what the votes on a text say together. It runs on counts of vote patterns over
all texts. The posterior labels of a bounded sample train a linear model on hashed
word shapes, which then scores every text, also where labellers abstain.

Null, empty and blank texts hold no words and score 0. Rows are scored one by one, so
ids may repeat or be null. In a table without any words, nothing is learnt and every text
with words scores by the prior.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm import words as w
from crimelens.llm.tables import by_batch, load

KEPT = 0.5
SAMPLE = 4000  # most texts that the scorer is trained on
BITS = 11
GOOD, BAD, ABSTAIN = 1, 0, 2

_LETTER, _UPPER, _SIGN = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER[65:91] = True
_SIGN[[b for b in b"#$%&*@^_=+|~<>{}[]\\!"]] = True
# Classes that a word's shape is made of: letters, capitals, digits, and each sign itself.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[_LETTER], _CLASS[_UPPER], _CLASS[48:58] = ord("a"), ord("A"), ord("0")

# For each trait: up to which share a text is good (if its lack tells anything), and from which on it is bad.
LABELLERS = {
    "signs": (None, 0.06),  # of its characters
    "capitals": (None, 0.6),  # of its letters
    "echoes": (None, 0.2),  # words equal to the one before
    "decorated": (None, 0.3),  # words with a sign in them
    "bare": (None, 0.3),  # words without any letter
    "repeats": (0.5, 0.8),  # words that occurred before
}
FEW = 4  # words added to each text's number, so that one odd word in a short text counts less


class Traits(NamedTuple):
    shares: np.ndarray  # a column for each labeller
    words: np.ndarray
    features: np.ndarray | None  # shares of hashed word shapes


def traits(texts: pa.Array, hashed: bool = False):
    """Traits of a slice of texts at a time."""
    for part in w.split(texts):
        n = len(part.counts)
        text = np.repeat(np.arange(n), part.counts)
        count = lambda on: np.bincount(text, weights=on, minlength=n)
        total = lambda kind: (lambda sums: sums[part.ends] - sums[part.starts])(np.concatenate(([0], np.cumsum(kind[part.data]))))
        values = w.hashes(part, lower=True)
        echo = np.zeros(len(values), bool)
        echo[1:] = (values[1:] == values[:-1]) & (text[1:] == text[:-1])
        signs, letters = total(_SIGN), total(_LETTER)
        order = np.lexsort((values, text))
        again = np.zeros(len(values), bool)
        again[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        words = part.counts + FEW
        shares = np.column_stack((count(signs) / np.maximum(count(part.ends - part.starts), 1), count(total(_UPPER)) / np.maximum(count(letters), 1),
                                  count(echo) / words, count(signs > 0) / words, count(letters == 0) / words, count(again) / words))
        features = None
        if hashed:
            codes = _CLASS[part.data].astype(np.uint64)
            new = np.ones(len(codes), bool)
            new[1:] = codes[1:] != codes[:-1]
            new[part.starts] = True
            place = np.cumsum(new)
            mixed = np.where(new, w.mix(codes + np.uint64(977) * (place - place[part.starts][np.searchsorted(part.starts, np.arange(len(codes)), "right") - 1]).astype(np.uint64)), np.uint64(0)) if len(part.starts) else codes
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
            shape = w.mix(sums[part.ends] - sums[part.starts] + echo.astype(np.uint64)) >> np.uint64(64 - BITS)
            features = np.bincount(text * (1 << BITS) + shape.astype(np.int64), minlength=n << BITS).reshape(n, -1) / words[:, None]
            features = np.hstack((np.sqrt(features), shares)).astype(np.float32)
        yield Traits(shares, part.counts, features)


def votes(shares: np.ndarray) -> np.ndarray:
    """Each labeller's vote on each text."""
    low, high = np.array([(-1 if good is None else good, bad) for good, bad in LABELLERS.values()]).T
    return np.where(shares <= low, GOOD, np.where(shares >= high, BAD, ABSTAIN))


def posterior(patterns: np.ndarray, model: tuple[float, np.ndarray]) -> np.ndarray:
    """Probability that texts with these votes are good."""
    prior, chances = model
    logs = [np.log(p) + sum(np.log(chances[k, label, patterns[:, k]]) for k in range(patterns.shape[1]))
            for label, p in ((BAD, 1 - prior), (GOOD, prior))]
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[float, np.ndarray]:
    """Expectation-maximisation: the share of good texts, and how each labeller votes (labeller, true label, vote)."""
    chances = np.full((patterns.shape[1], 2, 3), 0.2)
    chances[:, GOOD, GOOD] = chances[:, BAD, BAD] = 0.6  # better than chance, to begin with
    prior = 0.8
    for _ in range(rounds):
        good = posterior(patterns, (prior, chances))
        for label, weight in ((GOOD, good * counts), (BAD, (1 - good) * counts)):
            for k in range(patterns.shape[1]):
                cast = np.bincount(patterns[:, k], weights=weight, minlength=3) + (1 + 2 * (np.arange(3) == label))
                chances[k, label] = cast / cast.sum()
        prior = (good @ counts + 1) / (counts.sum() + 2)
    return prior, chances


def linear(x: np.ndarray, y: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the constant."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    weights, mean, square = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    y = y.astype(np.float32)
    for t in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-(x @ weights))) - y) / max(1, len(x)) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= (0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return weights


def fit(docs: DataFrame, sample: int = SAMPLE, text: str = "text") -> np.ndarray:
    """Weights of the scorer. Votes are counted over all texts; about `sample` distinct texts, picked by hash, train it."""
    def vote(batch):
        found = [(votes(t.shares) @ 3 ** np.arange(len(LABELLERS)), t.words) for t in traits(batch.column(0))]
        join = lambda i: np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64)
        return {"pattern": join(0).astype(np.int64), "words": join(1).astype(np.int64)}

    rows = by_batch(docs, [F.col(text)], vote, "pattern bigint, words bigint").where("words > 0")
    counted = rows.groupBy("pattern").count().orderBy("pattern").toArrow()  # at most 3 to the power of the labellers
    patterns = counted["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    model = accuracies(patterns, counted["count"].to_numpy().astype(float))
    # A quick count of all rows sets the rate of a hash sample of about the bound.
    total = int(counted["count"].to_numpy().sum())
    chance = F.pmod(F.xxhash64(text), F.lit(1 << 40)) / float(1 << 40)
    some = docs.where(F.col(text).rlike(r"[^\x20\x09-\x0D]") & (chance < sample / max(total, 1))).select(text).distinct()
    some = some.orderBy(F.xxhash64(text), text).limit(2 * sample)
    texts = some.mapInArrow(_features, "features binary, pattern bigint").toArrow()
    if not len(texts):
        return np.append(np.zeros((1 << BITS) + len(LABELLERS)), np.log(model[0] / (1 - model[0])))
    x = np.stack([np.frombuffer(f, np.float16) for f in texts["features"].to_pylist()]).astype(np.float32)
    return linear(x, posterior(texts["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(LABELLERS)) % 3, model))


def _features(batches):
    for batch in batches:
        for t in traits(batch.column(0), hashed=True):
            yield pa.RecordBatch.from_pydict({"features": [f.tobytes() for f in t.features.astype(np.float16)],
                                              "pattern": (votes(t.shares) @ 3 ** np.arange(len(LABELLERS))).astype(np.int64)})


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): the probability that the row's text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batch):
        out = [np.where(t.words > 0, 1 / (1 + np.exp(-(t.features @ shared.value[:-1] + shared.value[-1]).astype(float))), 0.0)
               for t in traits(batch.column(1), hashed=True)]
        return {key: batch.column(0), "score": np.concatenate(out) if out else np.zeros(0)}

    return by_batch(docs, [F.col(key), F.col(text)], run, f"{key} {docs.schema[key].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether a filter would keep it."""
    docs = load(spark, folder, "documents")
    return score(docs, fit(docs)).withColumn("kept", F.col("score") >= KEPT)
