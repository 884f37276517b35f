"""Tests comparing approximate nearest neighbour search with brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from edumart.llm import dimension_scan, neighbours
from edumart.llm.corpus import read_corpus
from edumart.llm.dimension_scan import l2_normalize
from edumart.llm.neighbours import (
    nearest_embeddings,
    estimate_probes_for_recall,
    search,
)
from edumart.llm.vector_index import build_index
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(num_vectors, dimensions=128):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(100, dimensions))
    return rng.choice(centroids, num_vectors) + 0.3 * rng.normal(
        size=(num_vectors, dimensions)
    )


def validate_and_compute_recall(result_df, vectors, query_ids):
    """Validate scores and ranking, then return recall@5. Vector ids must be indices into `vectors`."""
    matches_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(collect_tuples(result_df)):
        matches_by_query[query_id].append((-score, vec_id))
        assert rank == len(matches_by_query[query_id])
    assert list(matches_by_query) == list(query_ids)
    for query_id, matches in matches_by_query.items():
        scores = (l2_normalize(vectors) * l2_normalize(vectors)[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        assert matches == sorted(matches)
        assert [-score for score, _ in matches] == pytest.approx(
            [scores[vec_id] for _, vec_id in matches], abs=1e-12
        )
        hits += len(
            {vec_id for _, vec_id in matches}
            & set(np.argsort(-scores, kind="stable")[:5])
        )
    return hits / (5 * len(query_ids))


def test_search_meets_recall_target_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors = np.array(
        [
            row[1]
            for row in sorted(
                collect_tuples(read_corpus(spark, data_dir, "embeddings"))
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, data_dir), vectors, range(0, len(vectors), 50)
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_for_held_out_queries(spark):
    vectors = generate_clustered_vectors(3_000)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_size=1_000)
    probes = estimate_probes_for_recall(index, vectors_df.filter("vec_id >= 200"), 5)
    assert index.sizes.sum() == 3_000 and probes <= len(index.sizes) / 5
    assert (
        validate_and_compute_recall(
            search(index, vectors_df.filter("vec_id < 200"), probes=probes),
            vectors,
            range(200),
        )
        >= 0.9
    )


def test_splits_skewed_inverted_list_and_breaks_ties_by_smallest_id(
    adverse_spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 20 * 30)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 16)
    vectors = generate_clustered_vectors(300, 20)
    vectors[::3] = vectors[0]
    vectors_df = create_df(adverse_spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = search(
        build_index(vectors_df, lists=4),
        vectors_df.filter("vec_id < 60"),
        probes=4,
        margin=math.inf,
    )
    assert validate_and_compute_recall(result_df, vectors, range(60)) == 1


def test_first_block_prunes_most_candidates_without_losing_neighbours():
    vectors = l2_normalize(generate_clustered_vectors(2_000))
    read_counts = []

    class CountingBlock(np.ndarray):
        def take(self, indices, axis):
            read_counts.append(len(indices))
            return np.asarray(self).take(indices, axis)

    distances = 2 - 2 * vectors[:50] @ vectors.T
    radii = np.sort(distances, axis=1)[:, 5] + 1e-9
    blocks = [block.view(CountingBlock) for block in np.split(vectors, 8, axis=1)]
    query_indices, _ = dimension_scan.prune_pairs(
        np.split(vectors[:50], 8, axis=1), blocks, radii, 2.1
    )
    assert read_counts[0] < distances.size / 20 and len(query_indices) == 50 * 6


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1e200, 0.0]),
        (1, [3e-200, 4e-200]),
        (2, [-1.0]),
        (3, [0.0, 1.0]),
        (3, [2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, rows * 2 + list(enumerate(invalid_vectors, 10)), VECTORS_SCHEMA
        )
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    expected = [(0, 1, 3, 1), (0, 2, 1, 0.6), (0, 3, 2, -1)]
    assert_rows_equal(
        result_df.selectExpr("query_id", "rank", "vec_id", "round(score, 12)"), expected
    )


@pytest.mark.parametrize(("indexed", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_search_returns_no_rows_without_queries_or_candidates(spark, indexed, asked):
    vectors_df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert_rows_equal(
        search(build_index(vectors_df.limit(indexed)), vectors_df.limit(asked)), []
    )
