"""Groups of near-duplicate texts, found by SetSketch registers and confirmed on full shingle sets.

A text is the set of its word shingles, A-Z lowered. Two texts are linked if their sets'
Jaccard similarity reaches the threshold; a group is whatever links connect.

1. Each text gets SetSketch registers. Texts with the same set form a class, of which one
   goes on; bands of registers put similar classes into common buckets.
2. Inside each bucket, the registers' joint likelihood picks the classes that may be similar
   enough. What they connect forms a pool: no link leads out of it, and texts that merely
   share a template stay apart.
3. Inside each pool, exact intersection sizes decide.
4. The links of all tasks are merged into groups.

Buckets and pools are cut into parts of bounded size, one a task, and each part also gets the
first text of the whole. Texts linked with it are connected, whichever parts they are in.
Only those that aren't meet the other parts, too, so a group of any number of alike texts is
sent out once. A task follows links from text to text and drops whatever it has reached,
which costs far less than all pairs, and it reports only enough links to hold a group together.

With 32 bands of 4 registers, a pair at the threshold of 0.8 misses all common buckets once
in 20 million times. The registers' likelihood passes over such a pair once in 10 billion
times, so both together lose it once in 20 million times.

A text with fewer words than a shingle is one shingle itself. Null, empty and blank texts
have none and stay alone. Repeated rows share a group. Rows with the same id and different
texts share the links of either text once that id stands for a class. Null ids are put in
no group. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from crimelens.llm import setsketch
from crimelens.llm import words as w
from crimelens.llm.tables import by_batch, load, written

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 32, 4
MARGIN = 0.25
CHUNK = 1 << 16  # shingles of a pool that go to one task together
BUCKET = 1 << 12  # texts of a bucket that go to one task together
_OTHER = np.uint64(0xA24BAED4963EE407)


def shingle_sets(texts: pa.Array, size: int):
    """For each text in order, its sorted set of shingle hashes."""
    for part in w.split(texts):
        words = w.hashes(part, lower=True)
        runs = w.windows(words, size, int(w.BASE))
        bounds = part.bounds
        for k, n in enumerate(part.counts.tolist()):
            at = bounds[k]
            if n >= size:
                yield np.unique(runs[at:at + n - size + 1])
            elif n:
                short = words[at:at + n] * w.powers(int(_OTHER), n)
                yield w.mix(short.sum(keepdims=True) + np.uint64(n))
            else:
                yield words[:0]


def _sketched(batch: pa.RecordBatch, size: int) -> dict:
    first, second, count, keys, sketches = [], [], [], [], []
    for x in shingle_sets(batch.column(1), size):
        count.append(len(x))
        first.append(int(x.sum()))
        second.append(int((w.mix(x + _OTHER)).sum()))
        registers = setsketch.registers(x, BANDS * ROWS)
        sketches.append(registers.tobytes())
        keys.append(setsketch.bands(registers, ROWS).view(np.int64))
    whole = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
    flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
    return {"id": batch.column(0), "n": count, "a": whole(first), "b": whole(second), "registers": sketches,
            "keys": pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), flat)}


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every id in `links` (a, b): the smallest id that it is connected with.

    Each round hooks every group onto its smallest neighbour and follows those hooks
    once more, so the rounds grow with the logarithm of a group's extent.
    """
    links = written(links, "links")
    labels = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id"))
    while True:
        labels = written(labels, "labels")
        left, right = labels.toDF("a", "x"), labels.toDF("b", "y")
        open_ = links.join(left, "a").join(right, "b").where("x <> y").select("x", "y")
        both = open_.select(F.greatest("x", "y").alias("root"), F.least("x", "y").alias("low"))
        hooks = written(both.groupBy("root").agg(F.min("low").alias("low")), "hooks")
        if hooks.isEmpty():
            return labels
        further = hooks.toDF("low", "lower")
        hooks = hooks.join(further, "low", "left").select("root", F.coalesce("lower", "low").alias("low"))
        labels = labels.join(hooks, "root", "left").select("id", F.coalesce("low", "root").alias("root"))


def _followed(ids: np.ndarray, alike) -> list[tuple]:
    """Links that hold together the groups among some texts; each leads from a group's smallest id.

    From each text the search goes on to those that `alike` finds for it, and only texts not
    reached yet are compared.
    """
    waiting, out = np.argsort(ids, kind="stable"), []
    while len(waiting):
        seed, waiting = waiting[0], waiting[1:]
        queue = [seed]
        while queue and len(waiting):
            found = alike(queue.pop(), waiting)
            queue += waiting[found].tolist()
            out += [(ids[seed], ids[k]) for k in waiting[found].tolist()]
            waiting = np.delete(waiting, found)
    return out


def _likely(sizes: np.ndarray, registers: np.ndarray, percent: int):
    """Places, among other sets, of those that may be similar enough by their sizes and registers.

    The margin below the threshold is seven standard errors of the registers' estimate.
    """
    def alike(one, others):
        near = np.flatnonzero(100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one]))
        some = others[near]
        return near[setsketch.reaches(registers[one], registers[some], sizes[one], sizes[some], percent / 100 - MARGIN)]
    return alike


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links among sets of shingles, by their exact similarity."""
    sizes = np.array([len(x) for x in sets])
    likely = _likely(sizes, np.stack([setsketch.registers(x, BANDS * ROWS) for x in sets]), percent)

    def alike(one, others):
        near = likely(one, others)
        if not len(near):
            return near
        some = others[near]
        first = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
        values = np.concatenate([sets[k] for k in some])
        place = np.minimum(np.searchsorted(sets[one], values), sizes[one] - 1)
        common = np.add.reduceat((sets[one][place] == values).astype(np.int64), first)
        return near[100 * common >= percent * (sizes[some] + sizes[one] - common)]

    return _followed(ids, alike)


def judge_sets(ids: np.ndarray, rows: list[tuple[int, bytes]], percent: int) -> list[tuple]:
    return linked(ids, [np.frombuffer(x, np.uint64) for _, x in rows], percent)


def judge_registers(ids: np.ndarray, rows: list[tuple[int, bytes]], percent: int) -> list[tuple]:
    registers = np.stack([np.frombuffer(x, np.uint16) for _, x in rows])
    return _followed(ids, _likely(np.array([n for n, _ in rows]), registers, percent))


def _meet(batches, judge, percent: int, kind):
    """Links among the texts that meet in a task; rows come sorted by meeting."""
    schema = pa.schema([("a", kind), ("b", kind)])

    def links(rows):
        found = judge(np.array([k for k, *_ in rows]), [x for _, *x in rows], percent)
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i in (0, 1)], schema=schema)

    group, rows = None, []
    for batch in batches:
        for *name, key, n, data in zip(*(batch.column(i).to_pylist() for i in range(6))):
            if name != group:
                if len(rows) > 1:
                    yield links(rows)
                group, rows = name, []
            rows.append((key, n, data))
    if len(rows) > 1:
        yield links(rows)


def links_within(members: DataFrame, attach, size: int, judge, percent: int) -> DataFrame:
    """Links (a, b) that connect what is alike inside each root of `members` (root, id, weight).

    `attach` adds to rows of (root, i, j, id) what `judge` compares: the size of each set, and its data.
    A task takes texts of up to `size` in weight, and the root's first text with them.
    """
    kind = members.schema["id"].dataType.simpleString()
    arrow = to_arrow_type(members.schema["id"].dataType)
    own = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    number = F.least(F.count(F.lit(1)), F.ceil(F.sum("weight") / size)).cast("int")

    def met(rows):
        rows = attach(rows).select("root", "i", "j", "id", "n", "data").repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
        return written(rows.mapInArrow(lambda b: _meet(b, judge, percent, arrow), f"a {kind}, b {kind}"), "links")

    roots = members.groupBy("root").agg(F.min("id").alias("first"), number.alias("parts"))
    parts = F.when(F.col("id") == F.col("first"), every("parts")).otherwise(F.array(own("parts")))
    placed = written(members.join(roots, "root").withColumn("i", F.explode(parts)), "parts")
    found = met(placed.select("root", "i", F.lit(0).alias("j"), "id"))
    apart = placed.where("parts > 1 and id <> first").join(found.toDF("first", "id").distinct(), ["first", "id"], "left_anti")
    apart = written(apart, "apart")
    if apart.isEmpty():
        return found
    others = apart.groupBy("root").agg(number.alias("others"))
    sent = apart.join(others, "root").select("root", F.explode(every("parts")).alias("i"), own("others").alias("j"), "id", F.col("i").alias("at"))
    again = placed.join(others, "root").select("root", "i", F.explode(every("others")).alias("j"), "id")
    return found.unionAll(met(again.unionAll(sent.where("i <> at").drop("at"))))


def groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, key: str = "doc_id", text: str = "text",
           chunk: int = CHUNK, bucket: int = BUCKET) -> DataFrame:
    """(key, n_shingles, component_id) for each row: the smallest id of its group of near duplicates."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))
    sketches = written(by_batch(docs, [F.col(key).alias("id"), F.col(text).alias("t")], lambda b: _sketched(b, shingle),
                                f"id {kind}, n bigint, a bigint, b bigint, registers binary, keys array<bigint>"), "sketches")
    some = sketches.where("n > 0 and id is not null")
    classes = written(some.groupBy("a", "b", "n").agg(F.min("id").alias("head")), "classes")
    heads = some.join(classes.withColumn("id", F.col("head")), ["id", "a", "b", "n"], "left_semi").dropDuplicates(["id", "a", "b", "n"])
    bands = heads.select("id", F.explode("keys").alias("root"))
    # Buckets that hold the same texts are one.
    held = [F.count(F.lit(1)).alias("size"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor(F.xxhash64("id")).alias("sum")]
    buckets = bands.groupBy("root").agg(*held).where("low < high").groupBy("size", "low", "high", "sum").agg(F.min("root").alias("root"))
    members = bands.join(buckets.select("root"), "root").distinct().withColumn("weight", F.lit(1))
    likely = links_within(written(members, "buckets"), lambda x: x.join(heads.select("id", "n", F.col("registers").alias("data")), "id"),
                          bucket, judge_registers, percent)
    pools = connected(likely)
    members = pools.join(classes.groupBy(F.col("head").alias("id")).agg(F.sum("n").alias("weight")), "id")

    def with_sets(places):
        sets = by_batch(rows.join(places.select("id").distinct(), "id"), [F.col("id"), F.col("t")],
                        lambda b: _sets(b, shingle), f"id {kind}, n bigint, data binary")
        return places.join(sets, "id")

    merged = connected(links_within(members, with_sets, chunk, judge_sets, percent)).toDF("head", "root")
    named = classes.join(merged, "head", "left").select("a", "b", "n", F.coalesce("root", "head").alias("component_id"))
    out = sketches.select("id", "n", "a", "b").join(named, ["a", "b", "n"], "left")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _sets(batch: pa.RecordBatch, shingle: int) -> dict:
    sets = list(shingle_sets(batch.column(1), shingle))
    return {"id": batch.column(0), "n": [len(x) for x in sets], "data": [x.tobytes() for x in sets]}


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, one with the smallest id; rows with a null id or without words stay.

    Rows are told apart by a hash of id and text, so ids may repeat: of equal rows one
    stays, and an id's other texts are judged by themselves.
    """
    name = F.xxhash64(docs[key], docs[text])
    rows = docs.where(F.col(key).isNotNull()).select(name.alias("row"), F.col(key).alias("id"), F.col(text).alias("t"))
    found = groups(rows, key="row", text="t").where("n_shingles > 0").groupBy("row", "component_id").agg(F.count(F.lit(1)).alias("copies"))
    named = written(found.join(rows.select("row", "id").distinct(), "row"), "groups")
    first = named.groupBy("component_id").agg(F.min(F.struct("id", "row", "copies")).alias("first")).select("first.*")
    repeated = written(first.where("copies > 1").select("row"), "repeated")
    gone = written(named.join(first.where("copies = 1"), "row", "left_anti").select("row"), "gone")
    kept = docs.join(gone, name == gone["row"], "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.unionAll(docs.join(repeated, name == repeated["row"], "left_semi").dropDuplicates([key, text]))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of 4-word shingles, its group, and whether it stands for the group."""
    found = groups(load(spark, folder, "documents"), shingle=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
