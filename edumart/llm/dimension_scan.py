"""Compare queries with the vectors of one inverted list, reading as few dimensions as possible.

After a random rotation, the first d of D dimensions account for about d / D of any squared distance. A candidate
whose partial distance is far above that fraction of the k-th best distance can therefore be pruned, with an
error probability that decays exponentially in the test's margin (Gao and Long, "High-dimensional approximate
nearest neighbor search with reliable and efficient distance comparison operations", 2023). Vectors are stored in
column blocks, and each block is read only for the pairs that passed the test on all earlier blocks.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Allows for single-precision rounding error, so that ties with the k-th best match are not pruned.
PRUNING_TOLERANCE = 1e-4
INITIAL_TILE_SIZE = 32
VALUES_PER_BATCH = 4_000_000


class Vectors(NamedTuple):
    """Vector `ids`, their double-precision `originals`, and the rotated unit vectors as column `blocks`."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]


class Matches(NamedTuple):
    """Parallel arrays of query indices, neighbour ids and cosine similarities."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def scan_top_k(
    queries: Vectors, min_scores: np.ndarray, candidates: Vectors, k: int, margin: float
) -> Matches:
    """Return each query's top `k` candidates among those that may reach its cosine threshold in `min_scores`.

    Candidates with the query's own id are excluded. Candidates are scanned in tiles of increasing size, and the
    matches from each tile raise the thresholds for the next.
    """
    best = Matches(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    min_scores = min_scores.copy()
    start, tile_size = 0, INITIAL_TILE_SIZE
    while start < len(candidates.ids):
        blocks = [block[start : start + tile_size] for block in candidates.blocks]
        query_idx, cand_idx = prune_pairs(
            queries.blocks, blocks, 2 - 2 * min_scores + PRUNING_TOLERANCE, margin
        )
        not_self = queries.ids[query_idx] != candidates.ids[start + cand_idx]
        query_idx = query_idx[not_self]
        cand_idx = start + cand_idx[not_self]
        matches = (
            query_idx,
            candidates.ids[cand_idx],
            cosine_similarities(
                queries.originals[query_idx], candidates.originals[cand_idx]
            ),
        )
        best, ranks = top_matches(Matches(*map(np.append, best, matches)), k)
        np.maximum.at(
            min_scores, best.queries[ranks == k - 1], best.scores[ranks == k - 1]
        )
        start, tile_size = start + tile_size, max(
            INITIAL_TILE_SIZE,
            min(2 * tile_size, VALUES_PER_BATCH // queries.originals.size),
        )
    return best


def prune_pairs(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    sq_radii: np.ndarray,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune block by block and return the indices of the pairs whose squared distance may be within `sq_radii`."""
    cumulative_dims = np.cumsum([block.shape[1] for block in queries])
    ratios = [
        min(1, dims / cumulative_dims[-1] * (1 + margin / math.sqrt(dims)) ** 2)
        for dims in cumulative_dims
    ]
    first_dists = (
        _squared_norms(queries[0])[:, None]
        + _squared_norms(candidates[0])
        - 2 * queries[0] @ candidates[0].T
    )
    query_idx, cand_idx = np.nonzero(first_dists <= ratios[0] * sq_radii[:, None])
    dists = first_dists[query_idx, cand_idx]
    for query_block, cand_block, ratio in zip(
        queries[1:], candidates[1:], ratios[1:], strict=True
    ):
        dists += _squared_norms(
            query_block.take(query_idx, axis=0) - cand_block.take(cand_idx, axis=0)
        )
        within_radius = dists <= ratio * sq_radii[query_idx]
        query_idx = query_idx[within_radius]
        cand_idx = cand_idx[within_radius]
        dists = dists[within_radius]
    return query_idx, cand_idx


def top_matches(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Return each query's top `k` matches, deduplicated by id, and their 0-based ranks. Ties go to the smaller id."""
    order = np.lexsort((-matches.scores, matches.ids, matches.queries))
    is_best_for_id = np.ones(len(order), bool)
    is_best_for_id[1:] = (np.diff(matches.queries[order]) != 0) | (
        np.diff(matches.ids[order]) != 0
    )
    order = order[is_best_for_id]
    order = order[np.lexsort((-matches.scores[order], matches.queries[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(
        matches.queries[order], matches.queries[order]
    )
    return Matches(*(column[order[ranks < k]] for column in matches)), ranks[ranks < k]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity, summing every row in the same order so that equal vectors tie exactly."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
