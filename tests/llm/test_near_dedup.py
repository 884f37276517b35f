"""Tests comparing SimHash and anchor-point matching with brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from edumart.llm import anchors
from edumart.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_components,
    simhash,
)
from edumart.llm.steps import CheckpointManager
from tests.llm.corpora import (
    DOCS_SCHEMA,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_connected_components_match_brute_force(adverse_spark, tmp_path):
    rows = make_edge_case_documents() + [
        (100 + n, replace_random_words(generate_text(200, n % 3), n % 7, n))
        for n in range(90)
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    labels = find_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    assert 10 < len(set(labels)) < len(set(fingerprints)) - 10

    data_dir = write_corpus(
        tmp_path, documents=create_df(adverse_spark, rows, DOCS_SCHEMA).toArrow()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[label][0], labels.count(label))
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    ]
    assert_rows_equal(near_duplicate_components(adverse_spark, data_dir), expected)


def test_simhash_matches_reference_across_multiple_shingle_batches():
    text = generate_text(70_000, 0)
    assert simhash(text.encode(), 3) % 2**64 == compute_reference_simhash(text)


def test_covering_code_maps_each_bit_string_to_exactly_one_codeword():
    bit_strings = np.random.default_rng(0).integers(0, 2**anchors.CODE_BITS, 5_000)
    input_indices, codewords = anchors.find_anchors_within(
        bit_strings, anchors.COVERING_RADIUS
    )
    assert list(input_indices) == list(range(len(bit_strings)))
    assert (
        not anchors.compute_syndromes(codewords).any()
        and np.bitwise_count(codewords ^ bit_strings).max() == 1
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"),
    [(0, 999), (1, 999), (2, 999), (3, 999), (3, 8), (5, 999)],
)
def test_spanning_edges_preserve_components_across_distances_and_cell_sizes(
    side_by_side, spark, distance, cell_size
):
    rng = random.Random(0)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted({value - 2**63 for value in fingerprints})

    def check(distance, cell_size):
        with CheckpointManager(spark) as checkpoints:
            fingerprints_df = create_df(
                spark, [(value,) for value in fingerprints], "fingerprint bigint"
            )
            edges = set(
                map(
                    frozenset,
                    collect_tuples(
                        anchors.find_spanning_edges(
                            fingerprints_df, distance, checkpoints, cell_size
                        )
                    ),
                )
            )
        expected = find_connected_components(
            fingerprints,
            lambda left, right: ((left ^ right) % 2**64).bit_count() <= distance,
        )
        assert (
            find_connected_components(
                fingerprints, lambda *pair: frozenset(pair) in edges
            )
            == expected
        )

    side_by_side(check)


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    # These 16,384 fingerprints form 3.8 million pairs within Hamming distance 3.
    with CheckpointManager(spark) as checkpoints:
        edges_df = anchors.find_spanning_edges(
            spark.range(2**14).toDF("fingerprint"), 3, checkpoints, 2**15
        )
        assert edges_df.count() < 32 * 2**14


@pytest.mark.parametrize(
    "rows", [[(1, "A b"), (1, "A b"), (2, "a B"), (None, "c"), (3, None), (4, " ")], []]
)
def test_deduplication_keeps_one_row_per_component_with_all_columns(spark, rows):
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IS NULL OR doc_id IN (1, 3)").distinct(),
    )
