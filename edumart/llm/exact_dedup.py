"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one bucket. Each pass splits every bucket by the next bytes of its texts, the *digit*.
A document is resolved (`settled`) once it is alone in its bucket or its text is exhausted. Documents that end in
the same bucket are therefore byte-identical, with no risk of hash collisions. The digit width grows with each
pass, so a text of n bytes is resolved in about log n passes, and only unresolved documents carry their remaining
bytes into the next pass.

Buckets are only aggregated and joined, so duplicate groups and common prefixes can be arbitrarily large.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.corpus import (
    DOC_KEY,
    WHITESPACE,
    key_columns,
    to_keyed_rows,
    read_corpus,
    text_or_empty,
)
from edumart.llm.steps import CheckpointManager, stored
from edumart.operators.frames import union_all
from edumart.operators.joins import lookup_join

Normalizer = Callable[[Column], Column]

DIGIT_GROWTH = 8
MAX_DIGIT_BYTES = 16 * 1024 * 1024


def without_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_whitespace,
    first_digit_bytes: int = 256,
) -> DataFrame:
    """Return `docs` without `text`, adding each duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are compared after applying `normalize`, with null treated as empty. Exactly one row per group is kept,
    even among duplicate rows: the one with the most code points, then the smallest id (nulls last). Input columns
    with the same names as the three new ones are replaced. Empty input returns an empty DataFrame.
    """
    if first_digit_bytes < 1:
        raise ValueError("a digit needs at least one byte")
    docs = docs.drop("keep_id", "group_size", "kept")
    rank = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("serial"),
    )
    initial_df = docs.select(
        F.struct("*").dropFields("text").alias("row"),
        rank.alias("rank"),
        F.lit(0).cast("long").alias("bucket"),
        normalize(text_or_empty()).cast("binary").alias("rest"),
    )
    with CheckpointManager(docs.sparkSession) as checkpoints:
        digit_bytes, resolved_dfs = first_digit_bytes, []
        unresolved_df = checkpoints.keep(_with_next_digit(initial_df, digit_bytes))
        while not resolved_dfs or not unresolved_df.isEmpty():
            split_df = _split_buckets(unresolved_df, digit_bytes)
            digit_bytes = min(digit_bytes * DIGIT_GROWTH, MAX_DIGIT_BYTES)
            split_df = checkpoints.keep(_with_next_digit(split_df, digit_bytes))
            resolved_dfs.append(split_df.filter("settled"))
            unresolved_df = split_df.filter(~F.col("settled")).select(
                "row", "rank", "bucket", "digit", "rest"
            )
        is_kept = F.col("rank.serial") == F.col("bucket")
        return stored(
            union_all(resolved_dfs).select(
                "row.*", "keep_id", "group_size", is_kept.alias("kept")
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `mark_exact_duplicates` flags as `kept`."""
    marked = mark_exact_duplicates(
        docs.select("doc_id", "text", *key_columns()), normalize
    )
    return (
        to_keyed_rows(docs)
        .join(marked.filter("kept"), DOC_KEY, "left_semi")
        .select("row.*")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact duplicate group, ignoring whitespace differences."""
    digest = F.sha2(without_whitespace(text_or_empty()), 256).alias("text_sha256")
    marked = mark_exact_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _with_next_digit(df: DataFrame, digit_bytes: int) -> DataFrame:
    return df.withColumns(
        {
            "digit": F.substring("rest", 1, digit_bytes),
            "rest": F.substr("rest", F.lit(digit_bytes + 1)),
        }
    )


def _split_buckets(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each bucket by digit, using the `serial` of each new bucket's top-ranked row as its bucket id."""
    multi_row_buckets = (
        df.groupBy("bucket", "digit")
        .agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    best_rank = F.coalesce("best", "rank")
    is_resolved = F.isnull("best") | (F.length("digit") < digit_bytes)
    return lookup_join(df, multi_row_buckets, ["bucket", "digit"], "left").select(
        "row",
        "rank",
        best_rank["serial"].alias("bucket"),
        best_rank["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        is_resolved.alias("settled"),
        F.when(~is_resolved, F.col("rest")).alias("rest"),
    )
