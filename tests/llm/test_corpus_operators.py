"""The corpus operators against brute-force versions, round trips and odd rows. All texts here are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crimelens.llm import (archive, fingerprints, mixing, near_duplicates, packing, personal_data, quality, repeats, search,
                           segments, setsketch, string_kernel, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, target string, k string, t string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 300))) for _ in range(60)]
    for k in range(30):  # near copies and shared passages
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(" ".join(texts[k].split()[:60]) + " " + texts[k + 1])
    texts += [None, "", "  \t\n", "one", "one", "One", texts[0], texts[0], "é" * 5000, "x " * 3000, "a b c"]
    return [(i, t, ["s1", "s2", None][i % 3], "clash", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_windows_are_removed(docs, rows, empty):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    assert len(found) == len(rows)
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k:k + 35])] > 1:
                gone[k:k + 35] = [True] * 35
        assert found[i]["text"] == " ".join(x for x, g in zip(w, gone) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), sum(gone))
    assert repeats.without_repeats(empty).count() == 0


def test_near_duplicate_groups_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    for chunk, bucket in ((near_duplicates.CHUNK, near_duplicates.BUCKET), (500, 2)):  # also with buckets and pools cut into many parts
        found = near_duplicates.groups(docs, shingle=4, chunk=chunk, bucket=bucket).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.groups(empty).count() == 0
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)


def test_near_duplicates_are_removed_by_row(spark):
    x, y, z = (" ".join(f"{c}{k}" for k in range(40)) for c in "xyz")
    rows = [(3, x), (5, x), (5, y), (7, z), (7, z), (7, z + " more"), (8, y + " more"), (9, None), (9, None), (None, x), (None, x)]
    df = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id bigint, text string, row string").repartition(3)
    kept = collections.Counter((r["doc_id"], r["text"]) for r in near_duplicates.without_near_duplicates(df).collect())
    last = [row for row in kept if row[0] == 7]
    assert len(last) == 1 and kept.pop(last[0]) == 1
    assert kept == {(3, x): 1, (5, y): 1, (9, None): 2, (None, x): 2}


def test_chains_of_near_duplicates_over_many_parts(spark):
    """Each text is linked with the next one only, and most are far from the first."""
    rows = [(i, " ".join(f"w{k}" for k in range(2 * i, 2 * i + 60))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = near_duplicates.groups(df, chunk=200, bucket=3).collect()
    assert {r["component_id"] for r in found} == {0}


def test_texts_with_common_words_form_no_pool(spark, monkeypatch):
    """The texts share a third of their words, as pages made from one template do."""
    rng = random.Random(9)
    common = " ".join(f"c{k}" for k in range(50))
    rows = [(i, common + " " + " ".join(f"x{rng.random()}" for _ in range(50))) for i in range(600)]
    rows += [(1000 + i, rows[i][1] + " more") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    sizes, inner = [], near_duplicates.links_within
    def seen(members, attach, size, judge, percent):
        sizes.append(members.count())
        return inner(members, attach, size, judge, percent)
    monkeypatch.setattr(near_duplicates, "links_within", seen)
    found = near_duplicates.groups(df).where("doc_id <> component_id").collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1000 + i, i) for i in range(5)]
    assert sizes[1] == 10  # only the copies and their originals are compared in full


def test_pairs_at_the_threshold_are_linked_whatever_their_registers_say():
    x = np.random.default_rng(125621).integers(0, 2**64, 10, dtype=np.uint64)  # 81 of 128 registers agree, far fewer than 80 %
    sets = [np.sort(x[:9]), np.sort(np.delete(x, 8))]
    assert near_duplicates.linked(np.array([1, 2]), sets, 80) == [(1, 2)]


def test_setsketch_merges_and_estimates():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    a, b = x[:2000], x[500:]
    ra, rb = setsketch.registers(a, 1024), setsketch.registers(b, 1024)
    assert (setsketch.merge(ra, rb) == setsketch.registers(x, 1024)).all()
    one = lambda v: np.array([len(v)])
    assert abs(setsketch.estimate(ra[None], rb[None], one(a), one(b))[0] - 0.5) < 0.07


def test_packing_holds_every_id_once(docs, rows, empty):
    plain = Tokenizer.from_file(packing.default_vocabulary())
    ids = {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [packing.END] for r in rows}
    for size in (64, 1024):
        pieces = packing.packed(docs, size=size).collect()
        back, places = collections.defaultdict(list), collections.defaultdict(list)
        for p in pieces:
            back[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
            places[p["sequence_id"]].append((p["offset"], p["length"]))
        assert {i: [x for _, part in sorted(parts) for x in part] for i, parts in back.items()} == ids
        for spans in places.values():
            at = 0
            for offset, length in sorted(spans):
                assert offset == at
                at += length
            assert at == size or at < size and at & (at - 1) == 0
    assert packing.packed(empty).count() == 0


def test_closest_fill_is_the_best_subset():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 90)
        sums = {0}
        for n, k in counts.items():
            sums = {s + n * c for s in sums for c in range(k + 1)}
        taken = packing.closest_fill(counts, sorted(counts), room)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in taken.items())


def test_special_text_gets_the_same_ids():
    plain, fast = Tokenizer.from_file(packing.default_vocabulary()), packing.encoder(packing.default_vocabulary())
    everything = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    for text in ["a<|endoftext|>b", "  x  \n\n y\t", "I'll we're 12345 ½²", "\u0085᠎ ​", *("".join(everything[k:k + 50]) for k in range(0, len(everything), 50))]:
        assert fast.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids


def test_long_runs_of_blanks_get_the_same_ids():
    plain = Tokenizer.from_file(packing.default_vocabulary())
    for text in (" " * 2_000_000, "a" + " \n" * 500_000 + "b c"):
        assert packing.token_ids(text, packing.default_vocabulary()) == plain.encode(text, add_special_tokens=False).ids


def test_search_finds_the_exact_best(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(v) for v in rng.integers(-4, 5, 6) / 256]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [0.5]), (304, []), (None, [0.1] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").repartition(4)
    usable = {i: np.pad(np.floor(256 * np.array(v)), (0, 6 - len(v))) for i, v in vectors + odd[3:5]}
    for block, part in ((search.QUERY_BLOCK, search.PART), (2, 40)):  # also in many meetings
        found = collections.defaultdict(list)
        for r in search.nearest(df, df.where("vec_id % 50 = 0 or vec_id = 303"), block=block, part=part).orderBy("query_id", "rank").collect():
            found[r["query_id"]].append((r["vec_id"], r["score"]))
        for q in [*range(0, 300, 50), 303]:
            scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
            assert found[q] == [(i, -s) for s, i in scores]
    assert search.nearest(df.limit(0), df.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    big = "<p>ü</p>" * 400
    pages = [(1, "http://a.example/ä b", big), (2, None, big), (3, "http://c.example", "small"), (4, "http://d.example", "small"), (5, "http://e.example", None)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    index = archive.write_archives(df, f"file://{scratch}/archives")
    found = {int(r["id"]): r for r in archive.read_records(index).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i]["payload"] == (None if i == 1 else data)
    assert (found[1]["record_type"], found[1]["refers_to"]) == ("revisit", "2")
    assert [r["id"] for r in archive.read_records(index.where("id = '3'")).collect()] == ["3"]
    assert archive.read_records(archive.write_archives(df.limit(0), f"file://{scratch}/none")).count() == 0


def test_personal_data_spans():
    texts = [f"write to user.{i}@mail{i % 9}.example.com or +1 ({200 + i}) 555-{1000 + i} from 10.{i}.3.4, card 4242424242424242 not {10**15 + 7 * i}" for i in range(60)]
    weights = personal_data.train(texts)
    base, found = personal_data.spans("pay 4242424242424242 4111111111111111 or +1 (826) 555-4081 190.137.223.204", weights)
    assert [s[0] for s in base] == ["ip"]
    assert found == [("ip", 59, 74), ("card", 4, 20), ("card", 21, 37), ("phone", 41, 58)]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("a@.-_ ") for _ in range(rng.randint(0, 25)))
        assert list(personal_data.addresses(text)) == [m.span() for m in email.finditer(text)]
    assert personal_data.hide("a b@c.de f", [("email", 2, 8)]) == "a [EMAIL] f"
    assert personal_data.spans("", weights) == ([], [])
    long = "a" * 300_000 + "@ " + "1" * 300_000
    assert personal_data.spans(long, weights)[1] == []


def test_long_lines_of_card_numbers_are_found_whole():
    """The numbers are made up for the test; they only pass the check digit rule."""
    rng = random.Random(4)
    def card():
        number = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        number += next(d for d in "0123456789" if personal_data.luhn(number + d))
        return " ".join(number[k:k + 4] for k in range(0, 16, 4))
    weights = personal_data.train([f"mail user.{i}@mail.example.com or +1 ({200 + i}) 555-{1000 + i} from 10.{i}.3.4, card {card()} not {10**15 + 7 * i}" for i in range(60)])
    for n in (60, 200):  # also past the atoms that are decoded at a time
        cards = [card() for _ in range(n)]
        line = f"pay {' '.join(cards)} today"
        assert [(kind, line[i:j]) for kind, i, j in personal_data.spans(line, weights)[1]] == [("card", c) for c in cards]


@pytest.fixture(scope="module")
def field():
    """Learned from texts that are made up for the test, as are their numbers."""
    return personal_data.train([f"write to user.{i}@mail{i % 9}.example.com or +1 ({200 + i}) 555-{1000 + i} from 10.{i}.3.4, card 4242424242424242 not {10**15 + 7 * i}" for i in range(60)])


def test_phone_numbers_without_country_code_are_found(field):
    text = "call (555) 123-4567 or 555-123-4567, not on 2015-01-05 12:30 or 2016-11-30, order 12345678, 1.500.000 or 3.14159265"
    base, found = personal_data.spans(text, field)
    assert base == [] and [text[i:j] for _, i, j in found] == ["(555) 123-4567", "555-123-4567"]
    assert {k for k, _, _ in found} == {"phone"}


def test_decoding_finds_the_best_of_all_cuts(field):
    def cuts(n, spans):
        if n == 0:
            yield []
        for (i, j), row in spans:
            if j == n:
                for rest in cuts(i, spans):
                    yield rest + [(i, j, row)]
    for text in ("+1 (826) 555-4081 1.2.3.4", "4242 4242 4242 4242", "a.b@c.de"):
        bounds, x = personal_data.cut(text, 0, len(text))
        lattice = segments.lattice(*x)
        scores = segments._scores(lattice, field)
        best = max(sum(row.max() for *_, row in c) for c in cuts(len(bounds) - 1, list(zip(lattice.spans, scores))))
        labelled = {(i, j): label for i, j, label in segments.decode(iter([lattice]), len(bounds) - 1, field)}
        inside = {a for i, j in labelled for a in range(i, j)}
        score = sum(row[labelled[s]] if s in labelled else row[0] for s, row in zip(lattice.spans, scores)
                    if s in labelled or s[1] == s[0] + 1 and s[0] not in inside)
        assert score == pytest.approx(best)


def test_personal_data_of_any_table(spark, scratch, empty):
    """Batches without any span follow others; numbers have thousands of digits; ids repeat. All data is made up for the test."""
    rows = [(i % 900, f"mail user.{i}@mail.example.com or +1 ({200 + i % 700}) 555-{1000 + i}" if i < 1000 else f"nothing here {i}", "clash") for i in range(3500)]
    rows += [(None, None, "clash"), (1, "", "clash"), (2, "0" * 6000 + "1.2.3.4 and " + "9" * 5000 + ".2.3.4", "clash")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    df.coalesce(1).write.parquet(f"file://{scratch}/documents.parquet")
    found = personal_data.personal_data_spans(spark, f"file://{scratch}").collect()
    assert len(found) == len(rows) and sum(r["n_email"] for r in found) == sum(r["n_phone"] for r in found) == 1000
    assert [r["n_ip"] for r in found if r["n_ip"]] == [1]
    model = personal_data.fit(df)
    hidden = personal_data.without_personal_data(df, model)
    assert hidden.columns == df.columns
    assert hidden.where("text = 'mail [EMAIL] or [PHONE]'").count() == 1000 and hidden.where("text LIKE 'nothing%'").count() == 2500
    assert personal_data.fit(empty) is None and personal_data.find(empty, None).count() == 0


def test_counts_of_personal_data_are_those_of_the_patterns(spark, scratch):
    """What the field adds shows among all spans only. The numbers are made up for the test."""
    rows = [(i, f"mail user.{i}@mail.example.com or +1 ({200 + i}) 555-{1000 + i}") for i in range(300)]
    rows += [(300, "call 555-123-4567 now")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in personal_data.personal_data_spans(spark, scratch).collect()}
    assert found[300]["spans"] == "phone:5:17" and found[300]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert [found[300][f"n_{kind}"] for kind in personal_data.KINDS] == [0, 0, 0, 0]
    assert [found[0][f"n_{kind}"] for kind in personal_data.KINDS] == [1, 0, 0, 1]


def test_fingerprints_estimate_overlap(docs, rows, empty):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(docs).collect()}
    same = collections.defaultdict(set)
    for i, text, *_ in rows:
        same[text or ""].add(found[i])
    assert all(len(f) == 1 for f in same.values())
    edits = {r["doc_id"]: r for r in fingerprints.edited_likeness(docs).collect()}
    texts = [r[1] or "" for r in rows]
    for i, text in enumerate(texts):
        after = texts[(i + 1) % len(texts)]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert edits[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert edits[i]["fingerprint"] == found[i]
    assert fingerprints.edited_likeness(empty).count() == 0


def test_mix_reaches_its_targets(docs, rows, empty):
    found = mixing.plan(docs, weights=(3.0, 1.0, 2.0)).collect()
    words = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in found} == words
    targets = {r["source_size"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(t <= 2 * s + 1e-6 for s, t in targets.items()) and all(r["copies"] <= 2 for r in found)
    assert mixing.mixed(docs).count() == sum(r["copies"] for r in found)
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(empty).count() == 0


def test_quality_scores_tell_junk(spark, small_dir, mid_dir, empty):
    truth = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = quality.quality_scores(spark, mid_dir).join(truth, "doc_id").select("kept", "quality").collect()
    good = [r["kept"] for r in found if r["quality"] == 1]
    assert np.mean(good) > 0.97 and np.mean([r["kept"] == (r["quality"] == 1) for r in found]) > 0.95
    assert quality.score(empty, quality.fit(empty)).count() == 0


def test_insults_with_inserted_letters_stay_close():
    """The words are made up for the test."""
    good = "you and the quiet river run past the old mill"
    bad = good.replace("river", "blorgnax")
    texts = [f"{good} {k}. {bad if k % 2 else good}" for k in range(200)]
    model = string_kernel.train(texts, np.arange(200) % 2)
    score = lambda *x: string_kernel.scores(pa.array(x), model)
    assert score("you blorxgnax", "you blorxqgnax", "you blor-gnax").min() > 10 * score("you river", "the past").max()


def test_toxicity_on_held_out_texts(spark, mid_dir, docs, empty):
    truth = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = toxicity.toxicity_scores(spark, mid_dir).where("held_out").join(truth, "doc_id").collect()
    toxic = [r["score"] for r in found if r["toxic"] == 1]
    clean = [r["score"] for r in found if r["toxic"] == 0]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.85
    model = toxicity.fit(docs, truth.limit(0))
    assert {r["score"] < 0.01 for r in toxicity.score(docs, model).collect()} == {True}
    assert toxicity.without_toxic(empty, model).count() == 0
