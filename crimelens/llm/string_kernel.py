"""A subsequence string kernel over the words of a text, and a support vector machine on it.

Two words are alike when they share subsequences of `ORDER` letters, in order but not
necessarily side by side; a subsequence spread over more letters counts less. An insult
with a letter inserted, dropped or set apart by signs therefore stays close to the plain
one. Case, digits and signs are ignored, and letters written one by one ("l i k e t h i s")
are read as one word.

The machine is trained on labelled sentences. A text's label says only that some sentence
of it offends, so training alternates: it picks each offending text's worst sentences by
their worst word, then refits with those against the worst words of clean sentences.
Words enter through their kernel values with a fixed number of landmark words (Nystroem's
method). Since the kernel is a sum over subsequences, the fitted function folds into one
weight for each hashed subsequence, and scoring a text costs a few table lookups a letter.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crimelens.llm import words as w

ORDER = 4
SPAN = 6  # letters a subsequence may stretch over
DECAY = 0.6  # for each letter that it skips
BITS = 18
LANDMARKS = 160
GAPS = [(0, *g) for s in range(ORDER - 1, SPAN) for g in [(*c, s) for c in combinations(range(1, s), ORDER - 2)]]

_CODES = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 32, (ORDER, 256), dtype=np.uint32)
_LETTER = np.zeros(256, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True
EDGE = 1  # stands before each word's first letter


class Units(NamedTuple):
    """Words of some texts, reduced to letters with an edge mark in front."""

    text: np.ndarray  # index of each word's text
    sentence: np.ndarray  # a number for each word's sentence
    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray  # by hashed subsequence
    bias: float
    scale: np.ndarray  # logistic weights of the constant and of the two worst words' sum


def units(part: w.Words) -> Units:
    """The words of a slice of texts that hold letters."""
    spans = part.ends - part.starts
    first = np.cumsum(spans) - spans
    total = int(spans.sum())
    raw = part.data[np.repeat(part.starts - first, spans) + np.arange(total)] if total else part.data[:0]
    word = np.repeat(np.arange(len(spans)), spans)
    kept = np.flatnonzero(_LETTER[raw])
    word, letters = word[kept], _LETTER[raw[kept]]
    sizes = np.bincount(word, minlength=len(spans))
    stops = np.concatenate((np.zeros(1, np.int64), np.cumsum(_STOP[part.data])))
    text = np.repeat(np.arange(len(part.counts)), part.counts)
    lone = (sizes == 1) & (spans <= 2)
    joined = np.zeros(len(sizes), bool)
    joined[1:] = lone[1:] & lone[:-1] & (text[1:] == text[:-1])
    unit = np.cumsum(~joined) - 1
    heads = np.flatnonzero(~joined)
    sizes = np.bincount(unit, weights=sizes, minlength=len(heads)).astype(np.int64)
    some = np.flatnonzero(sizes)
    sizes = sizes[some] + 1
    starts = np.cumsum(sizes) - sizes
    out = np.full(int(sizes.sum()), EDGE, np.uint8)
    inner = np.ones(len(out), bool)
    inner[starts] = False
    out[inner] = letters
    heads = heads[some]
    return Units(text[heads], stops[part.starts[heads]] + text[heads], out, starts, sizes)


def subsequences(u: Units):
    """For each way to skip letters: positions, hashed subsequences there, and their decay."""
    left = np.repeat(u.starts + u.sizes, u.sizes) - np.arange(len(u.letters))
    coded = [codes[u.letters] for codes in _CODES]
    for gaps in GAPS:
        at = np.flatnonzero(left > gaps[-1])
        key = coded[0][at].copy()
        for k in range(1, ORDER):
            key += coded[k][at + gaps[k]]
        key ^= key >> np.uint32(15)
        key *= np.uint32(0x85EBCA6B)
        yield at, key >> np.uint32(32 - BITS), DECAY ** (gaps[-1] + 1 - ORDER)


def norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's subsequence vector, by its number of letters."""
    total = sum(np.maximum(sizes - g[-1], 0) * DECAY ** (2 * (g[-1] + 1 - ORDER)) for g in GAPS)
    return np.sqrt(np.maximum(total, 1.0))


def margins(u: Units, weights: np.ndarray) -> np.ndarray:
    """Sum of a word's subsequence weights over its length, for each word."""
    if not len(u.starts):
        return np.zeros(0, np.float32)
    sums = np.zeros(len(u.letters), np.float32)
    for at, key, decay in subsequences(u):
        sums[at] += weights[key] * np.float32(decay)
    return np.add.reduceat(sums, u.starts) / norms(u.sizes).astype(np.float32)


def two_worst(text: np.ndarray, values: np.ndarray, n: int, least: float = -3.0) -> np.ndarray:
    """The two largest values of each text, `least` where there are none."""
    out = np.full((n, 2), least)
    if len(values):
        heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        top = np.maximum.reduceat(values, heads)
        out[text[heads], 0] = np.maximum(top, least)
        spans = np.diff(np.append(heads, len(values)))
        first = np.flatnonzero(values == np.repeat(top, spans))
        first = first[np.append(True, text[first][1:] != text[first][:-1])]
        rest = values.copy()
        rest[first] = least
        out[text[heads], 1] = np.maximum(np.maximum.reduceat(rest, heads), least)
    return out


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text offends; texts without letters get that of a harmless text."""
    out = []
    for part in w.split(texts):
        u = units(part)
        worst = two_worst(u.text, margins(u, model.weights) + model.bias, len(part.counts))
        out.append(1 / (1 + np.exp(-(model.scale[0] + model.scale[1] * worst.sum(axis=1)))))
    return np.concatenate(out) if out else np.zeros(0)


def _pick(u: Units, rows: np.ndarray) -> Units:
    """The given words only."""
    sizes = u.sizes[rows]
    starts = np.cumsum(sizes) - sizes
    letters = u.letters[np.repeat(u.starts[rows] - starts, sizes) + np.arange(int(sizes.sum()))]
    return Units(u.text[rows], u.sentence[rows], letters, starts, sizes)


def _spelled(u: Units) -> np.ndarray:
    """A hash of each word's letters."""
    if not len(u.starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(u.letters)) - np.repeat(u.starts, u.sizes)
    return np.add.reduceat((u.letters.astype(np.uint64) + np.uint64(1)) * w.powers(int(w.BASE), int(u.sizes.max()))[place], u.starts)


def _kernel(u: Units, slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Kernel of each word with the landmarks. `slots` gives each hashed subsequence its row of `vectors`, 0 if no landmark has it."""
    out = np.zeros((len(u.starts), vectors.shape[1]), np.float32)
    word = np.repeat(np.arange(len(u.starts)), u.sizes)
    for at, key, decay in subsequences(u):
        row = slots[key]
        at, row = at[row > 0], row[row > 0]
        for k in range(0, len(at), 1 << 15):
            some = slice(k, k + (1 << 15))
            heads = np.flatnonzero(np.append(True, np.diff(word[at[some]]) > 0))
            out[word[at[some]][heads]] += np.add.reduceat(vectors[row[some]], heads, axis=0) * np.float32(decay)
    return out / norms(u.sizes)[:, None].astype(np.float32)


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear squared-hinge machine by Newton steps; the last column of `x` is the constant."""
    out = np.zeros(x.shape[1])
    flat = np.eye(x.shape[1]) * ridge
    flat[-1, -1] = 1e-3
    for _ in range(25):
        near = np.flatnonzero(y * (x @ out) < 1)
        part = x[near] * cost[near, None]
        new = np.linalg.solve(flat + part.T @ x[near], part.T @ y[near])
        if np.abs(new - out).max() < 1e-4:
            return new
        out = new
    return out


def _logistic(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    out = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        slope = x.T @ (cost * (y - p)) - 0.01 * out
        bend = (x * (cost * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
        out = out + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return out


def train(texts: list[str | None], labels: np.ndarray, clean_weight: float = 1.0, rounds: int = 4) -> Model:
    """Fit on whole texts with labels 0 and 1; each clean text stands for `clean_weight` texts of the corpus.

    Without both labels there is nothing to tell apart: every text then scores the share
    of label 1 (0 without any text).
    """
    labels = np.asarray(labels)
    if not 0 < labels.sum() < len(labels):
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6)
        return Model(np.zeros(1 << BITS, np.float32), 0.0, np.array([np.log(share / (1 - share)), 0.0]))
    parts = [(p.first, units(p)) for p in w.split(pa.array(texts, pa.large_string()))]
    shift = np.cumsum([0] + [len(u.letters) for _, u in parts])
    ends = np.cumsum([0] + [int(u.sentence[-1]) + 1 if len(u.sentence) else 0 for _, u in parts])
    u = Units(np.concatenate([f + u.text for f, u in parts]), np.concatenate([e + u.sentence for e, (_, u) in zip(ends, parts)]),
              np.concatenate([u.letters for _, u in parts]), np.concatenate([s + u.starts for s, (_, u) in zip(shift, parts)]),
              np.concatenate([u.sizes for _, u in parts]))
    # Distinct words, and in how many texts of either label each occurs.
    first = np.concatenate([_spelled(u) for _, u in parts])
    _, one, kind = np.unique(first, return_index=True, return_inverse=True)
    pairs = np.unique(kind * len(labels) + u.text)
    bad = labels[pairs % len(labels)] == 1
    n_bad = np.bincount(pairs[bad] // len(labels), minlength=len(one))
    n_good = np.bincount(pairs[~bad] // len(labels), minlength=len(one))
    vocabulary = _pick(u, one)
    odds = np.log((n_bad + 0.1) / (labels.sum() + 1)) - np.log((n_good + 0.1) / ((labels == 0).sum() + 1))
    lean = odds * np.sqrt(n_bad)
    rng = np.random.Generator(np.random.PCG64(1))
    marks = np.unique(np.concatenate((np.argsort(-lean, kind="stable")[:LANDMARKS // 2],
                                      rng.permutation(len(one))[:LANDMARKS // 2])))
    landmark = _pick(vocabulary, marks)
    known = np.unique(np.concatenate([key for _, key, _ in subsequences(landmark)]))
    slots = np.zeros(1 << BITS, np.int32)
    slots[known] = np.arange(1, len(known) + 1)
    vectors = np.zeros((len(known) + 1, len(marks)), np.float32)
    word = np.repeat(np.arange(len(marks)), landmark.sizes)
    for at, key, decay in subsequences(landmark):
        np.add.at(vectors, (slots[key], word[at]), decay)
    vectors /= norms(landmark.sizes).astype(np.float32)
    values, base = np.linalg.eigh(_kernel(landmark, slots, vectors).astype(float))
    good = values > 1e-3 * values.max()
    root = base[:, good] / np.sqrt(values[good])
    current, weights, bias = lean, None, 0.0
    for _ in range(rounds):
        # The worst word stands for its sentence, the two worst sentences for an offending text.
        value = current[kind]
        order = np.lexsort((-value, u.sentence))
        worst = order[np.append(True, np.diff(u.sentence[order]) > 0)]
        worst = worst[np.lexsort((-value[worst], u.text[worst]))]
        heads = np.flatnonzero(np.append(True, np.diff(u.text[worst]) > 0))
        place = np.arange(len(worst)) - np.repeat(heads, np.diff(np.append(heads, len(worst))))
        toxic = labels[u.text[worst]] == 1
        yes = kind[worst[toxic & (place < 2)]]
        no = np.concatenate((kind[worst[~toxic & (place < 4)]], rng.permutation(np.flatnonzero(n_good))[:4000]))
        rows, count = np.unique(np.concatenate((yes, no + len(one))), return_counts=True)
        sign = np.where(rows < len(one), 1.0, -1.0)
        x = _kernel(_pick(vocabulary, rows % len(one)), slots, vectors) @ root
        fit = _svm(np.column_stack((x, np.ones(len(x)))), sign,
                   count * np.where(sign > 0, 1 / max(1, len(yes)), 1 / len(no)) * 1000)
        weights, bias = (vectors @ (root @ fit[:-1]).astype(np.float32))[slots], float(fit[-1])
        current = margins(vocabulary, weights) + bias
    worst = two_worst(u.text, current[kind], len(labels))
    scale = _logistic(np.column_stack((np.ones(len(worst)), worst.sum(axis=1))), labels, np.where(labels == 1, 1.0, clean_weight))
    return Model(weights, bias, scale)
