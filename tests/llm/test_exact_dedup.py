"""Tests comparing radix-partitioned exact deduplication with reference SQL and grouping by full text."""

import itertools

import pytest
from pyspark.sql import functions as F

from edumart.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    mark_exact_duplicates,
)
from edumart.plain_sql import plain_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df


def test_sample_data_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        exact_duplicate_groups(spark, data_dir),
        plain_sql(exact_duplicate_groups),
        data_dir,
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables_match_reference_sql(adverse_spark, tmp_path, rows):
    data_dir = write_corpus(
        tmp_path, documents=create_df(adverse_spark, rows, DOCS_SCHEMA).toArrow()
    )
    assert_matches_sql(
        exact_duplicate_groups(adverse_spark, data_dir),
        plain_sql(exact_duplicate_groups),
        data_dir,
    )


def test_distinguishes_texts_that_end_or_differ_at_radix_digit_boundaries(spark):
    # Radix digits of 1, 8 and 64 bytes end at byte offsets 1, 9 and 73, which can split a multibyte character.
    texts = [
        "a" * length + suffix
        for length, suffix in itertools.product(
            [0, 1, 8, 9, 72, 73], ["", "\0", "é", "è"]
        )
    ]
    marked_df = mark_exact_duplicates(
        create_df(spark, enumerate(texts * 2), DOCS_SCHEMA),
        lambda text: text,
        first_digit_bytes=1,
    )
    assert_rows_equal(
        marked_df,
        [(i, i % len(texts), 2, i < len(texts)) for i in range(2 * len(texts))],
    )


def test_handles_skewed_duplicate_group(adverse_spark):
    text_col = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.concat(F.lit("x" * 300), "id")
    )
    marked_df = mark_exact_duplicates(
        adverse_spark.range(30_000).select(
            F.col("id").alias("doc_id"), text_col.alias("text")
        )
    )
    expected = [(1, True, 20_000), (10_000, True, 1), (10_000, False, 9_999)]
    assert_rows_equal(marked_df.groupBy("group_size", "kept").count(), expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = create_df(
        spark,
        [(1, "a b"), (2, "a  b"), (2, "a  b"), (2, "c"), (None, None)],
        DOCS_SCHEMA,
    )
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(docs_df).withColumn("kept", F.lit(0))
    )
    assert_rows_equal(
        deduped_df,
        [
            (*row, *["kept"] * len(CONFLICTING_COLUMNS), 0)
            for row in [(2, "a  b"), (2, "c"), (None, None)]
        ],
    )
