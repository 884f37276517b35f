"""Match 64-bit fingerprints by Hamming distance using the anchor points algorithm (Afrati et al., 2014).

The anchors are the codewords of a covering code: every bit string has a *home* anchor within the covering
radius. A string at distance t from it lies within radius + t of that anchor. So if every string is replicated
to all anchors within radius + t, each anchor only needs to compare its `resident` strings (those whose home it
is) with all the replicas that it receives.

A code over all 64 bits would replicate a fingerprint to about 10,000 anchors at t = 3. But two matching
fingerprints differ by at most t // 2 bits in one of their halves, so each half is covered separately by the
perfect Hamming code of length 31 and radius 1. That gives 2^27 anchors and 31 replicas per fingerprint at
t = 3, with no false negatives.
"""

import itertools
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumart.llm.batches import (
    Batches,
    chunk_by_size,
    map_batches,
    concat_ranges,
    rebatch_by_group,
)
from edumart.llm.steps import CheckpointManager
from edumart.operators.joins import lookup_join

CODE_BITS = 31
COVERING_RADIUS = 1
NUM_HALVES = 2
# Sample one in this many fingerprints to detect skewed anchors. This affects only load balancing.
SAMPLING_STRIDE = 64
REPLICAS_PER_BATCH = 500_000
COMPARISONS_PER_BATCH = 2_000_000

_CELL_KEYS = ["anchor", "tile"]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    checkpoints: CheckpointManager,
    cell_size: int,
) -> DataFrame:
    """Return edges (`source`, `target`) that span the connected components of matching fingerprints.

    Distinct fingerprints match if they differ in at most `max_distance` bits. Each task returns a spanning
    forest of its matches, so a cluster of near-duplicates yields no more edges than it has replicas. An anchor
    with more than `cell_size` residents or replicas is split into tiles, each of which compares one subset of
    the residents with one subset of the replicas.
    """
    replicas_df = _replicate_to_anchors(fingerprints, max_distance)
    skewed_anchors_df = checkpoints.keep(
        _find_skewed_anchors(fingerprints, max_distance, cell_size)
    )
    tiled_df = (
        replicas_df.withColumn("tile", F.lit(0))
        if skewed_anchors_df.isEmpty()
        else _assign_tiles(replicas_df, skewed_anchors_df)
    )
    partitioned_df = tiled_df.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS)
    return map_batches(
        partitioned_df,
        partial(_compare_fingerprints, max_distance),
        "source long, target long",
    )


def find_anchors_within(
    bit_strings: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find every codeword within `reach` bits of each string; return arrays of string indices and codewords."""
    flip_masks, mask_syndromes = _build_flip_masks(reach)
    syndromes = compute_syndromes(bit_strings)
    starts = np.searchsorted(mask_syndromes, syndromes)
    ends = np.searchsorted(mask_syndromes, syndromes, "right")
    string_indices = np.repeat(np.arange(len(bit_strings)), ends - starts)
    return (
        string_indices,
        bit_strings[string_indices] ^ flip_masks[concat_ranges(starts, ends - starts)],
    )


def compute_syndromes(bit_strings: np.ndarray) -> np.ndarray:
    """Return the XOR of the 1-based positions of each string's set bits, which is 0 for codewords."""
    return np.bitwise_xor.reduce(
        [(bit_strings >> bit & 1) * (bit + 1) for bit in range(CODE_BITS)]
    )


@cache
def _build_flip_masks(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks with up to `reach` set bits and their syndromes, sorted by syndrome.

    XORing a string with a mask of the same syndrome yields a codeword.
    """
    bit_combinations = (
        itertools.combinations(range(CODE_BITS), count) for count in range(reach + 1)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in itertools.chain(*bit_combinations)]
    )
    masks = masks[np.argsort(compute_syndromes(masks))]
    return masks, compute_syndromes(masks)


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    replicate = partial(
        _replicate_batches, COVERING_RADIUS + max_distance // NUM_HALVES
    )
    return map_batches(
        fingerprints, replicate, "anchor long, fingerprint long, resident boolean"
    )


def _replicate_batches(reach: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    chunk_size = max(
        1, REPLICAS_PER_BATCH * (CODE_BITS + 1) // len(_build_flip_masks(reach)[0])
    )
    for batch in batches:
        for start, half in itertools.product(
            range(0, len(batch), chunk_size), range(NUM_HALVES)
        ):
            fingerprints = batch["fingerprint"][start : start + chunk_size].to_numpy()
            bit_strings = (fingerprints >> 32 * half) & (1 << CODE_BITS) - 1
            string_indices, codewords = find_anchors_within(bit_strings, reach)
            is_resident = (
                np.bitwise_count(codewords ^ bit_strings[string_indices])
                <= COVERING_RADIUS
            )
            anchors = codewords | half << CODE_BITS
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "fingerprint": fingerprints[string_indices],
                    "resident": is_resident,
                }
            )


def _find_skewed_anchors(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return anchors that need multiple tiles, with their tile `rows` (residents) and `columns` (replicas)."""
    stride = min(SAMPLING_STRIDE, max(1, cell_size // SAMPLING_STRIDE))
    sample_df = fingerprints.filter(F.pmod(F.hash("fingerprint"), F.lit(stride)) == 0)

    def estimate_splits(sample_count: Column) -> Column:
        return F.greatest(F.ceil(sample_count * stride / cell_size), F.lit(1))

    split_counts = estimate_splits(F.count_if("resident")).alias(
        "rows"
    ), estimate_splits(F.count("*")).alias("columns")
    return (
        _replicate_to_anchors(sample_df, max_distance)
        .groupBy("anchor")
        .agg(*split_counts)
        .filter(F.col("columns") > 1)
    )


def _assign_tiles(replicas_df: DataFrame, skewed_anchors_df: DataFrame) -> DataFrame:
    """Assign each resident to all tiles in its row, and each replica as a candidate to all tiles in its column."""
    num_rows = F.coalesce("rows", F.lit(1))
    num_columns = F.coalesce("columns", F.lit(1))
    row = F.pmod(F.xxhash64("fingerprint"), num_rows)
    column = F.pmod(F.xxhash64("fingerprint"), num_columns)
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    tiles = F.when(F.col("resident"), F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    is_resident = F.col("resident") & (F.floor(F.col("tile") / num_columns) == row)
    tiled_df = lookup_join(replicas_df, skewed_anchors_df, "anchor", "left").withColumn(
        "tile", F.explode(tiles)
    )
    return tiled_df.select(*_CELL_KEYS, "fingerprint", is_resident.alias("resident"))


def _compare_fingerprints(
    max_distance: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch, group_sizes in rebatch_by_group(batches, _CELL_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        resident_indices = np.flatnonzero(
            batch["resident"].to_numpy(zero_copy_only=False)
        )
        group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)[
            resident_indices
        ]
        starts = (np.cumsum(group_sizes) - group_sizes)[group_indices]
        candidate_counts = group_sizes[group_indices]
        roots = np.arange(len(batch))
        for chunk in chunk_by_size(candidate_counts, COMPARISONS_PER_BATCH):
            left = np.repeat(resident_indices[chunk], candidate_counts[chunk])
            right = concat_ranges(starts[chunk], candidate_counts[chunk])
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            )
            _union_trees(
                roots, left[distances <= max_distance], right[distances <= max_distance]
            )
        child_indices = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "source": fingerprints[child_indices],
                "target": fingerprints[roots[child_indices]],
            }
        )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's trees in place, in a union-find forest where every node points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
