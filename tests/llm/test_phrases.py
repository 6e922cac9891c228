"""Collocations against a brute-force version. All texts here are made up for the tests."""

import collections
import random
import re

import pytest

from crimelens.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, h string, n string, size string"


def brute_force(rows, least, best):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = {(p[0], *p[i:i + m], n) for p, n in found.items() for m in range(2, len(p) - 1) for i in range(1, len(p) - m + 1)}
    out = collections.defaultdict(list)
    for (lang, *words), a in found.items():
        if (lang, *words, a) not in inside:
            cut = lambda k: (counts[lang, *words[:k]], counts[lang, *words[k:]])
            score, k = min((1000 * a * totals[lang] // (cut(k)[0] * cut(k)[1]), k) for k in range(1, len(words)))
            out[lang].append((-score, -a, " ".join(words).encode(), *cut(k)))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                  for lang, some in out.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(some)[:best], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    vocabulary = ["the", "of", "New", "york", "état", "ÉTAT", "a", "b", "c's", " ", "x|y", *(f"w{k}" for k in range(60))]
    fixed = ["New York city hall opens today", "a a a a a a a", "état de la nation", "b c's b c's b"]

    def text():
        out = []
        for _ in range(rng.randint(1, 40)):
            out.append(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary))
            out.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", ", "?!"]))
        return "".join(out)

    texts = [(i, text(), rng.choice(["en", "fr", None])) for i in range(400)]
    texts += [(400, None, "en"), (401, "", None), (402, " .\n", "de"), (403, "new york " * 30_000, "en"), texts[0], texts[0], (None, "no id no id", "und")]
    return [(*r, "clash", "clash", "clash", "clash") for r in texts]


@pytest.mark.parametrize("sample", [0.3, 1e-9])  # also when nothing is proposed at first
def test_collocations_match_brute_force(spark, rows, sample):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(df, least=15, best=50, sample=sample).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 15, 50)
    assert {r["lang"] for r in found} == {"en", "fr", "und"}


def test_phrases_that_were_not_proposed_take_one_more_pass(spark, rows, monkeypatch):
    tables, written = [], phrases.written
    monkeypatch.setattr(phrases, "written", lambda df, name: tables.append(name) or written(df, name))
    phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=15, sample=1e-9)
    assert tables == ["phrases"] * 3 + ["frequent_phrases"]  # the proposal, what it admits, what it passed over


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 3 * 10**11 + 7, 9 * 10**14 + 1, 4 * 10**11 + 3, 5 * 10**11 + 9
    row = spark.sql(f"SELECT {a}L a, {n}L total, {l}L l, {r}L r").selectExpr(f"{phrases.SCORE} AS score").first()
    assert row["score"] == 1000 * a * n // (l * r)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
