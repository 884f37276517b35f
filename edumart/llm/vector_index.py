"""Inverted file (IVF) index: vectors are rotated, split into dimension blocks and assigned to the nearest list."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_batches
from edumart.llm.dimension_scan import VALUES_PER_BATCH, l2_normalize
from edumart.llm.sampling import bounded_sample
from edumart.llm.steps import stored

MIN_SAMPLES_PER_LIST = 16
KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer: a random `rotation`, the dimensions per block, and the lists' unit-norm `centroids`."""

    rotation: np.ndarray
    block_width: int
    centroids: np.ndarray

    @property
    def block_names(self) -> list[str]:
        return [
            f"block_{start}" for start in range(0, len(self.rotation), self.block_width)
        ]

    def originals(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return as_matrix(rows["embedding"], len(self.rotation))

    def blocks(self, embeddings: np.ndarray) -> list[np.ndarray]:
        rotated = (l2_normalize(embeddings) @ self.rotation).astype(np.float32)
        split_indices = range(self.block_width, len(self.rotation), self.block_width)
        return [
            np.ascontiguousarray(block)
            for block in np.split(rotated, split_indices, axis=1)
        ]

    def lists_by_nearness(self, embeddings: np.ndarray) -> np.ndarray:
        return np.argsort(-(embeddings @ self.centroids.T), axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """Materialized index `rows` (`vec_id`, `embedding`, `list` and block columns) and inverted list `sizes`."""

    quantizer: Quantizer
    rows: DataFrame
    sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    lists: int | None = None,
    sample_size: int = 32_768,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index all rows that pass `filter_valid_vectors`. `lists` defaults to the square root of their count.

    Only centroid training uses a sample, of at most `sample_size` rows. `lists` is capped at 1/16 of that sample.
    """
    rows = filter_valid_vectors(vectors)
    count, dimensions = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = bounded_sample(
        rows, F.xxhash64(F.lit(seed), "vec_id", "embedding"), sample_size
    ).toArrow()
    lists = max(1, min(lists or math.isqrt(count), len(sample) // MIN_SAMPLES_PER_LIST))
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    centroids = _spherical_kmeans(
        l2_normalize(as_matrix(sample["embedding"], dimensions)).astype(np.float32),
        lists,
    )
    quantizer = Quantizer(rotation, block_width, centroids)

    index_columns = {
        "list": F.lit(0),
        **dict.fromkeys(quantizer.block_names, F.lit(None).cast("array<float>")),
    }
    indexed = stored(
        map_batches(
            rows,
            partial(_index_rows, quantizer),
            rows.withColumns(index_columns).schema,
        )
    )
    list_sizes = np.zeros(len(centroids), int)
    for list_id, size in (
        indexed.groupBy("list").agg(F.count_distinct("vec_id")).collect()
    ):
        list_sizes[list_id] = size
    return VectorIndex(quantizer, indexed, list_sizes)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, nonzero vector with no nulls."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(f"a vector has more than the index's {dimensions} dimensions")
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _spherical_kmeans(points: np.ndarray, lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means. `points` must be unit vectors in random order."""
    centroids = points[:lists].copy()
    for _ in range(KMEANS_ITERATIONS if len(points) else 0):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, _find_nearest_centroids(points, centroids), points)
        is_nonzero = np.linalg.norm(cluster_sums, axis=1) > 0
        centroids[is_nonzero] = l2_normalize(cluster_sums[is_nonzero])
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, 1 + len(points) * len(centroids) // VALUES_PER_BATCH
    )
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _index_rows(quantizer: Quantizer, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        embeddings = quantizer.originals(batch)
        batch = batch.append_column(
            "list",
            pa.array(
                _find_nearest_centroids(embeddings, quantizer.centroids), pa.int32()
            ),
        )
        for name, block in zip(
            quantizer.block_names, quantizer.blocks(embeddings), strict=True
        ):
            offsets = np.arange(len(block) + 1, dtype=np.int32) * block.shape[1]
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets, block.ravel())
            )
        yield batch
