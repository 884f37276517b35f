"""Tests for row numbering, pagination and bitsets against Python's built-in sorting and sets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edumart.jobs.exports import export_pages
from edumart.operators.bitsets import (
    build_bitsets,
    intersect_bitsets,
    count_set_bits,
    add_shared_prefix_length,
    union_bitsets,
)
from edumart.operators.ordering import (
    MAX_TOP_ROWS,
    SEQUENCE_CHUNK_SIZE,
    explode_range,
    add_row_number_per_key,
    page,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

PAIRS_SCHEMA = "a bigint, b bigint"


def generate_pairs(count):
    rng = random.Random(count)
    return [
        (rng.choice([None, 5, 5, *range(-3, 3)]), rng.choice([None, 1, 2]))
        for _ in range(count)
    ]


def sort_and_number_rows(rows):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value or 0) for value in row]
    )
    return [(row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)]


@pytest.mark.parametrize("count", [0, 1, 999, 1_000, 1_001, 2_500])
def test_exported_pages_contain_every_row_exactly_once(
    side_by_side, spark, tmp_path, count
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def check(count):
        rows = generate_pairs(count)
        exported = export_pages(
            create_df(session, rows, PAIRS_SCHEMA), str(tmp_path / str(count))
        )
        assert_rows_equal(
            exported,
            [
                (row_number, (row_number - 1) // 1_000, *row)
                for row_number, *row in sort_and_number_rows(rows)
            ],
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "offset", [0, 1_500, MAX_TOP_ROWS, MAX_TOP_ROWS + 990, 2 * MAX_TOP_ROWS]
)
def test_page_matches_sorted_slice_at_small_and_large_offsets(
    side_by_side, spark, offset
):
    rows = generate_pairs(MAX_TOP_ROWS + 1_000)
    df = create_df(spark, rows, PAIRS_SCHEMA)
    expected = sort_and_number_rows(rows)
    side_by_side(
        lambda offset: assert_rows_equal(
            page(df, offset, 50), expected[offset : offset + 50]
        )
    )


def test_row_numbers_start_at_one_for_hot_and_regular_keys(spark):
    row_counts = {1: 400, 2: 300, **dict.fromkeys(range(3, 100), 3)}
    df = create_df(
        spark,
        [(key, -index) for key, size in row_counts.items() for index in range(size)],
        PAIRS_SCHEMA,
    )
    expected = [
        (key, -index, size - index)
        for key, size in row_counts.items()
        for index in range(size)
    ]
    assert_rows_equal(add_row_number_per_key(df, "a", ["b"], "number"), expected)


def test_explode_range_crosses_chunk_boundaries(spark):
    upper_bounds = [-1, 0, 1, SEQUENCE_CHUNK_SIZE, 2 * SEQUENCE_CHUNK_SIZE + 1]
    df = create_df(spark, [(bound,) for bound in [None, *upper_bounds]], "last bigint")
    expected = [
        (bound, number) for bound in upper_bounds for number in range(1, bound + 1)
    ]
    assert_rows_equal(explode_range(df, F.col("last"), "number"), expected)


@pytest.mark.parametrize("step", [1, 3])
def test_shared_prefix_ends_before_first_missing_id(spark, step):
    reference_ids = range(0, 200, step)
    gaps = [
        [0],
        [3],
        [60, 66],
        [62],
        [63],
        [64],
        [127],
        [129],
        range(64, 128),
        range(64),
        [],
    ]
    rows = [
        (key, member)
        for key, gap in enumerate(gaps)
        for member in range(-5, 205)
        if member not in gap
    ]
    preceding_count = F.ceil(F.col("word") * 64 / step)
    reference_bitsets = build_bitsets(spark.range(0, 200, step), [], "id").withColumn(
        "earlier", preceding_count
    )
    intersections = intersect_bitsets(
        build_bitsets(create_df(spark, 2 * rows, PAIRS_SCHEMA), ["a"], "b"),
        reference_bitsets,
    )
    expected = [
        next(
            (n for n, member in enumerate(reference_ids) if member in gap),
            len(reference_ids),
        )
        for gap in gaps
    ]
    assert_rows_equal(
        add_shared_prefix_length(intersections, ["a"], "run")
        .groupBy("a")
        .agg(F.max("run")),
        enumerate(expected),
    )


def test_bitsets_are_exact_at_word_and_bigint_boundaries(spark):
    rng = random.Random(0)
    ids = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**40, 2**63 - 1]
    members = {key: set(rng.sample(ids, 7)) for key in range(6)}
    rows = [(key, member) for key in members for member in [None, *members[key]]] + [
        (None, 1)
    ]
    bitsets = build_bitsets(create_df(spark, 2 * rows, PAIRS_SCHEMA), ["a"], "b")

    intersection_sizes = (
        intersect_bitsets(bitsets, bitsets.withColumnRenamed("a", "b"))
        .groupBy("a", "b")
        .agg(count_set_bits())
    )
    expected = Counter(
        {(a, b): len(members[a] & members[b]) for a in members for b in members}
    )
    assert {
        (a, b): size for a, b, size in collect_tuples(intersection_sizes)
    } == +expected
    assert union_bitsets(bitsets, []).agg(count_set_bits()).first()[0] == len(
        set().union(*members.values())
    )
