"""Shared lines against a brute-force version. All texts here are made up for the tests."""

import random
import re

from crimelens.llm import lines

SCHEMA = "doc_id bigint, text string, id string, t string, at string, row string"


def expected(rows, least_chars=20, least_documents=3):
    """Lines kept of each row."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    last = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items()}
    shared = lambda k: len(k) >= least_chars and len(holders[k]) >= least_documents
    return [[x for x in (text or "").split("\n") if not shared(key(x)) or last[key(x)] == i] for i, text, *_ in rows]


def test_shared_lines_match_brute_force(spark):
    rng = random.Random(8)
    common = ["All rights reserved by nobody", "ÀÉÎ légal notice for every page", "short", "", "x" * 19, "y" * 20, "Terms | Privacy | Contact us"]
    dress = lambda line: rng.choice(["", " ", "\t\x0b"]) + rng.choice([line, re.sub("[a-z]", lambda m: m[0].upper(), line)]) + rng.choice(["", "\r", "  "])
    texts = ["\n".join(dress(rng.choice(common)) if rng.random() < 0.5 else f"own line {i} with number {rng.random()}" for _ in range(rng.randint(1, 9)))
             for i in range(80)]
    texts += [None, "", "\n", "\n\n", " \n ", " " + "y" * 20, "Y" * 20 + " ", "long " * 50_000, "\n".join(["y" * 20] * 3000)]
    rows = [(i, t, *["clash"] * 4) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (5, "Terms | Privacy | Contact us\nother text", *["clash"] * 4), (None, "y" * 20, *["clash"] * 4), (None, None, *["clash"] * 4)]
    found = lines.without_shared_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    name = lambda r: repr(r)
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found), key=name) == sorted(
        ((r[0], "\n".join(kept), (r[1] or "").count("\n") + 1, (r[1] or "").count("\n") + 1 - len(kept)) for r, kept in zip(rows, expected(rows))), key=name)


def test_no_documents_give_no_lines(spark):
    assert lines.without_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
