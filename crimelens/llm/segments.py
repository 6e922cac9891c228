"""A semi-Markov conditional random field over the atoms of a short stretch of text.

The stretch is cut into segments, each with a label, all at once: a segment of several
atoms is scored as a whole by features of its text and its neighbours, segments of label
0 hold one atom, and dynamic programming sums over, or picks the best of, all ways to cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np


class Lattice(NamedTuple):
    """The segments that a stretch of `n` atoms may hold, with the numbers of their features."""

    n: int
    spans: list[tuple[int, int]]
    features: list[list[int]]


PART = 1 << 10  # atoms whose segments are in memory together when a stretch is decoded


def lattice(atoms: list[str], left: str, right: str, longest: int, features: Callable[[str, str, str], list[int]],
            first: int = 0, last: int | None = None) -> Lattice:
    """Segments of up to `longest` atoms; `left` and `right` stand beside the stretch. Only those that start from `first` to before `last`."""
    spans, found = [], []
    for i in range(first, len(atoms) if last is None else min(last, len(atoms))):
        for j in range(i + 1, min(i + longest, len(atoms)) + 1):
            if j > i + 1 and (atoms[i].isspace() or atoms[j - 1].isspace()):
                continue
            spans.append((i, j))
            found.append(features("".join(atoms[i:j]), atoms[i - 1] if i else left, atoms[j] if j < len(atoms) else right))
    return Lattice(len(atoms), spans, found)


def _scores(x: Lattice, weights: np.ndarray) -> np.ndarray:
    """A row of label scores for each span; label 0 is open to single atoms only."""
    out = np.array([weights[f].sum(axis=0) for f in x.features])
    out[[j - i > 1 for i, j in x.spans], 0] = -np.inf
    return out


def lattices(atoms: list[str], left: str, right: str, longest: int, features: Callable[[str, str, str], list[int]]) -> Iterator[Lattice]:
    """The lattice of a stretch of any length, in parts by where segments start."""
    for first in range(0, len(atoms), PART):
        yield lattice(atoms, left, right, longest, features, first, first + PART)


def decode(parts: Iterator[Lattice], n: int, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best cut of all `n` atoms, as the (start, end, label) of its labelled segments."""
    best, back = np.full(n + 1, -np.inf), [None] * (n + 1)
    best[0] = 0.0
    for x in parts:
        for (i, j), row in zip(x.spans, _scores(x, weights)):  # spans come in order of their starts
            label = int(row.argmax())
            if best[i] + row[label] > best[j]:
                best[j], back[j] = best[i] + row[label], (i, j, label)
    out, at = [], n
    while at:
        out.append(back[at])
        at = back[at][0]
    return [s for s in reversed(out) if s[2]]


def _marginals(x: Lattice, scores: np.ndarray) -> np.ndarray:
    """Probability of each span and label, by the forward-backward sums over all cuts."""
    forward, backward = np.full(x.n + 1, -np.inf), np.full(x.n + 1, -np.inf)
    forward[0] = backward[x.n] = 0.0
    total = np.logaddexp.reduce(scores, axis=1)
    for (i, j), t in zip(x.spans, total):
        forward[j] = np.logaddexp(forward[j], forward[i] + t)
    for (i, j), t in zip(reversed(x.spans), total[::-1]):
        backward[i] = np.logaddexp(backward[i], backward[j] + t)
    starts, ends = np.array(x.spans).T
    return np.exp(forward[starts, None] + scores + backward[ends, None] - forward[x.n])


def train(examples: list[tuple[Lattice, set]], n_features: int, n_labels: int, rounds: int = 8, ridge: float = 1e-4) -> np.ndarray:
    """Weights (feature, label) that make the labelled segments (start, end, label) of each example likely."""
    weights, squares = np.zeros((n_features, n_labels)), np.full((n_features, n_labels), 1e-6)
    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(rounds):
        for k in order.permutation(len(examples)):
            x, true = examples[k]
            covered = {a for i, j, _ in true for a in range(i, j)}
            slope = -_marginals(x, _scores(x, weights))
            for row, (i, j) in enumerate(x.spans):
                for label in range(1, n_labels):
                    slope[row, label] += (i, j, label) in true
                slope[row, 0] += j == i + 1 and i not in covered
            step = -ridge * weights
            for f, s in zip(x.features, slope):
                step[f] += s
            squares += step**2
            weights += 0.3 * step / np.sqrt(squares)
    return weights
