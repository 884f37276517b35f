"""Plan sequence packing using only a histogram of piece lengths.

All patterns of up to three length classes that fill a sequence are enumerated. Non-negative least squares
fits the pattern repeat counts to the histogram (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The counts are rounded, and the remaining pieces are packed with best-fit
decreasing. Runtime and plan size depend on the sequence length, not on the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many classes, which gives about 22,000 patterns.
MAX_LENGTH_CLASSES = 512
TOLERANCE = 1e-9


class Batch(NamedTuple):
    """A group of `repeats` sequences that share the same ordered piece `lengths`."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Batch]:
    """Return batches that pack exactly the histogram's pieces into sequences of at most `capacity` tokens."""
    batches, residual = plan_pattern_batches(histogram, capacity)
    return best_fit_decreasing(residual, batches, capacity)


def plan_pattern_batches(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Batch], Counter]:
    """Allocate available pieces to the fitted patterns and return the batches and the residual histogram."""
    class_width = -(-capacity // MAX_LENGTH_CLASSES)
    max_class = capacity // class_width
    lengths_by_class = [[] for _ in range(max_class + 1)]
    for length in sorted(histogram, reverse=True):
        lengths_by_class[min(-(-length // class_width), max_class)].append(length)
    demand = np.array(
        [sum(histogram[length] for length in lengths) for lengths in lengths_by_class],
        float,
    )

    patterns = enumerate_full_patterns(demand > 0)
    counts = fit_pattern_counts(patterns, demand)
    available, batches = Counter(histogram), []
    for index in sorted(np.flatnonzero(counts), key=lambda index: -counts[index]):
        slots = [
            lengths_by_class[length_class]
            for length_class in patterns[index]
            if length_class
        ]
        batches += _allocate_sequences(slots, round(counts[index]), available)
    return batches, +available


def enumerate_full_patterns(present: np.ndarray) -> np.ndarray:
    """Return all non-increasing triples of `present` classes that sum to the last class; 0 is an empty slot."""
    usable = np.append(True, present[1:])
    second, third = np.tril_indices(len(usable))
    triples = np.column_stack([len(usable) - 1 - second - third, second, third])
    triples = triples[triples[:, 0] >= second]
    return triples[usable[triples].all(axis=1)]


def fit_pattern_counts(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the per-class `demand` with non-negative least squares.

    Uses the active-set method of Lawson and Hanson (1974). It selects no more patterns than there are classes,
    so rounding the counts adds little error, and it never materializes the full pattern matrix.
    """
    basis = _Basis(patterns)
    counts = np.zeros(0)
    last_error = np.inf
    while len(patterns):
        residual = demand - np.bincount(
            patterns[basis.chosen].ravel(), np.repeat(counts, 3), len(demand)
        )
        residual[0] = 0
        gains = residual[patterns].sum(axis=1)
        if gains.max() <= TOLERANCE * demand.max() or residual @ residual >= last_error:
            break
        last_error = residual @ residual
        if not basis.add(int(gains.argmax())):
            break
        counts = np.append(counts, 0)
        while len(negative := np.flatnonzero((solution := basis.solve(demand)) < 0)):
            step_sizes = counts[negative] / (counts[negative] - solution[negative])
            leaving_index = negative[step_sizes.argmin()]
            counts = np.delete(
                np.maximum(counts + step_sizes.min() * (solution - counts), 0),
                leaving_index,
            )
            basis.remove(leaving_index)
        counts = solution
    return np.bincount(np.array(basis.chosen, int), counts, len(patterns))


def best_fit_decreasing(
    histogram: Mapping[int, int], batches: list[Batch], capacity: int
) -> list[Batch]:
    """Add each piece, longest first, to the fullest sequence it fits in, or to a new sequence if there is none."""
    by_free_space = sorted((capacity - sum(batch.lengths), batch) for batch in batches)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect.bisect_left(by_free_space, (length,))
            free, batch = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (capacity, Batch((), count))
            )
            per_seq = min(free // length, count)
            filled = min(batch.repeats, count // per_seq)
            bisect.insort(
                by_free_space,
                (
                    free - per_seq * length,
                    Batch(batch.lengths + (length,) * per_seq, filled),
                ),
            )
            if batch.lengths and filled < batch.repeats:
                bisect.insort(
                    by_free_space, (free, Batch(batch.lengths, batch.repeats - filled))
                )
            count -= per_seq * filled
    return [batch for _, batch in by_free_space]


def _allocate_sequences(
    slots: list[list[int]], num_sequences: int, available: Counter
) -> Iterator[Batch]:
    """Allocate up to `num_sequences` sequences with one candidate length per slot, decrementing `available`."""
    while num_sequences:
        lengths = []
        for slot in slots:
            lengths.append(
                next(
                    (
                        length
                        for length in slot
                        if available[length] > lengths.count(length)
                    ),
                    None,
                )
            )
        if None in lengths:
            return
        repeats = min(
            num_sequences,
            *(available[length] // lengths.count(length) for length in lengths),
        )
        for length in lengths:
            available[length] -= repeats
        num_sequences -= repeats
        yield Batch(tuple(lengths), repeats)


class _Basis:
    """The selected patterns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray):
        self.chosen: list[int] = []
        self._patterns = patterns
        self._inverse = np.zeros((0, 0))

    def solve(self, demand: np.ndarray) -> np.ndarray:
        """Return the unconstrained least-squares counts of the selected patterns, which may be negative."""
        return self._inverse @ self._products(demand)

    def add(self, index: int) -> bool:
        """Add a pattern if it is linearly independent of the basis, and return whether it was added."""
        column = np.bincount(
            self._patterns[index], minlength=self._patterns[index].sum() + 1
        )
        column[0] = 0
        weights = self.solve(column)
        schur_complement = column @ column - self._products(column) @ weights
        if schur_complement > TOLERANCE:
            update = np.append(weights, -1)
            self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
                update, update / schur_complement
            )
            self.chosen.append(index)
        return schur_complement > TOLERANCE

    def remove(self, pos: int) -> None:
        row = self._inverse[pos]
        self._inverse = np.delete(
            np.delete(self._inverse - np.outer(row, row / row[pos]), pos, 0), pos, 1
        )
        del self.chosen[pos]

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return vector[self._patterns[self.chosen]].sum(axis=1)
