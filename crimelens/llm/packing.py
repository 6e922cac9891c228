"""Packing of tokenized documents into sequences of one size with hardly any padding.

Documents longer than a sequence fill whole ones; what is left of each is packed by minimum
bin slack. A bitset holds every sum that the lengths at hand can make, so the multiset
that comes closest to filling a sequence is found at once and its counts are traced back.
If even that leaves a gap, the next document is cut to close it. Every task packs the
documents that it reads, a bounded number at a time: nothing is shuffled.

A null or empty text consists of the end token alone. Rows are packed one by one, so ids may
repeat or be null. An empty table gives no sequence.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crimelens.llm.tables import load, small_batches

SIZE = 1024
END = 0  # id that ends each document
ROUND = 1 << 19  # ids that a task holds before it packs them
LONG_BLANK = 10_000
# How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a `tokenizers` file; gives the same ids several times faster."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): k for word, k in stored["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def slow_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text. The faster encoder cannot split very long runs of blanks, so the other takes texts that hold one."""
    if len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
        return slow_encoder(path).encode(text, add_special_tokens=False).ids
    return encoder(path).encode(text, allowed_special="all")


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """Of the lengths at hand (ascending, with their counts), the multiset whose sum comes closest to `room` from below."""
    sums, used = [1], []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        bits, left, some = sums[-1], min(counts[length], room // length), 1
        while left:
            some = min(some, left)
            bits |= bits << length * some & (1 << room + 1) - 1
            left -= some
            some *= 2
        sums.append(bits)
        used.append(length)
        if bits >> room:
            break
    total, taken = sums[-1].bit_length() - 1, {}
    for length, before in zip(reversed(used), reversed(sums[:-1])):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Packer:
    """Fills sequences with pieces (document, start, length) and keeps those that don't fill one yet."""

    def __init__(self, size: int):
        self.size = size
        self.pieces = defaultdict(list)  # by length
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []  # those at hand, ascending
        self.total = 0

    def add(self, piece: tuple) -> None:
        length = piece[-1]
        if not self.counts.get(length):
            insort(self.lengths, length)
            self.counts[length] = 0
        self.counts[length] += 1
        self.pieces[length].append(piece)
        self.total += length

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths.remove(length)
        self.total -= length
        return self.pieces[length].pop()

    def cut(self, room: int) -> tuple:
        """The first `room` ids of the longest piece; the rest of it stays."""
        doc, start, length = self.take(self.lengths[-1])
        self.add((doc, start + room, length - room))
        return doc, start, room

    def full(self):
        """Sequences without a gap, as long as there are enough ids: the longest piece, and what fills up its room best.

        The same lengths fill further sequences while they last. A gap is smaller than
        every piece left, or it would have been filled, so one cut closes it.
        """
        while self.total >= self.size:
            longest = self.lengths[-1]
            self.counts[longest] -= 1
            lengths = closest_fill(self.counts, self.lengths, self.size - longest)
            self.counts[longest] += 1
            gap = self.size - longest - sum(n * k for n, k in lengths.items())
            lengths[longest] = lengths.get(longest, 0) + 1
            for _ in range(1 if gap else min(self.counts[n] // k for n, k in lengths.items())):
                pieces = [self.take(n) for n, k in lengths.items() for _ in range(k)]
                yield [*pieces, self.cut(gap)] if gap else pieces

    def rest(self):
        """What is left, as sequences whose sizes are powers of two."""
        while self.total:
            room, out = 1 << self.total.bit_length() - 1, []
            while room:
                piece = self.take(self.lengths[-1]) if self.lengths[-1] <= room else self.cut(room)
                out.append(piece)
                room -= piece[-1]
            yield out


def _packed(batches, path: str, size: int, key: str):
    first = TaskContext.get().partitionId() << 33
    packer, docs, made, held = Packer(size), {}, 0, 0
    columns = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = None

    def emit(sequences):
        nonlocal made
        out = [[] for _ in columns]
        for pieces in sequences:
            offset = 0
            for doc, start, length in pieces:
                k, ids = docs[doc]
                for column, value in zip(out, (k, start, length, ids[start:start + length].tobytes(), len(ids), first + made, offset)):
                    column.append(value)
                offset += length
            made += 1
        types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=columns)

    n = 0
    for batch in batches:
        kind = batch.column(0).type
        for k, text in zip(batch.column(0), batch.column(1)):
            ids = np.array(token_ids(text.as_py() or "", path) + [END], "<u4")
            docs[n] = k.as_py(), ids
            whole = len(ids) // size * size
            for start in range(0, whole, size):
                packer.add((n, start, size))
            if whole < len(ids):
                packer.add((n, whole, len(ids) - whole))
            n += 1
            held += len(ids)
            if held >= ROUND:
                yield emit(packer.full())
                docs = {piece[0]: docs[piece[0]] for pieces in packer.pieces.values() for piece in pieces}
                held = 0
    if n:
        yield emit(packer.full())
        yield emit(packer.rest())


def packed(docs: DataFrame, vocabulary: str | None = None, size: int = SIZE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents and their places: (key, start, length, ids, doc_tokens, sequence_id, offset).

    `ids` holds little-endian unsigned 32-bit token ids. The pieces of a sequence lie side by
    side from offset 0 on. All sequences are full but the last few of each task, whose
    sizes are powers of two.
    """
    small_batches(docs.sparkSession)
    path = vocabulary or default_vocabulary()
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col(key), F.col(text)).mapInArrow(lambda b: _packed(b, path, size, key), schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    return packed(load(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
