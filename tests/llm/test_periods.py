"""Periodic runs against a brute-force version. All texts here are made up for the tests."""

import random
import re

import numpy as np

from crimelens.llm import periods

SCHEMA = "doc_id bigint, text string, k string, runs string"


def brute_force(words, shortest=12):
    """Every (start, length, period), the period being the smallest of its stretch."""
    best, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i + q - start >= max(shortest, 2 * q):
                    best.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def collapsed(words, found):
    gone = {i for s, n, q in found for i in range(s + q, s + n)}
    return " ".join(x for i, x in enumerate(words) if i not in gone)


def sequences(rng):
    """Word sequences that repeat themselves in all sorts of ways."""
    word = lambda n: [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(n)]
    for _ in range(150):
        out = []
        for _ in range(rng.randint(1, 5)):
            block = word(rng.randint(1, 12)) * rng.randint(1, 30)
            block = block[:rng.randint(1, len(block))]
            out += block * rng.randint(1, 3) + [str(rng.random())] * rng.randint(0, 1)
        yield out[:1200]
    for n in (33, 64, 65, 150, 311):
        block = [str(rng.random()) for _ in range(n)]
        yield ["x", *block, *block, "y"]
        yield (block * 4)[:2 * n + 5] + block[7:] * 2
    first, then = ["a", "b"], ["a"]
    for _ in range(9):  # a Fibonacci sequence, as full of runs as any
        first, then = first + then, first
    yield first


def test_runs_match_brute_force():
    for words in sequences(random.Random(6)):
        names = {x: k for k, x in enumerate(sorted(set(words)))}
        codes = np.random.default_rng(1).integers(0, 2**64, len(names), dtype=np.uint64)
        found = periods.runs(codes[[names[x] for x in words]], len(words))
        assert sorted((s, e - s, q) for s, e, q in found.tolist()) == brute_force(words), words


def test_texts_lose_their_repetitions(spark):
    texts = [" ".join(x) for x in sequences(random.Random(7))]
    texts += [None, "", " \n", "one", "ha " * 11, "ha " * 12, "é\tü\n" * 3000, "  x " * 9]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash", "clash"), (None, "no id " * 7, "clash", "clash")]
    found = periods.without_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = []
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        some = brute_force(words) if len(words) < 5000 else [(0, len(words), 2)]
        expected.append((i, collapsed(words, some), some))
    assert sorted(((r["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in found), key=repr) == sorted(expected, key=repr)
    digests = periods.run_digests(spark.createDataFrame([(1, "a b " * 6 + "c " * 12, "", ""), (2, None, "", "")], SCHEMA)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in digests] == [(2, 0, 12, 2, 6000), (0, None, None, None, None)]
    assert periods.without_runs(spark.createDataFrame([], SCHEMA)).count() == 0
