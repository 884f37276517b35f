"""Reconcile source data with the staged and loaded tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.casts import column
from edumart.functions.numbers import zero_if_null
from edumart.operators.frames import counted, filter_not_null, union_with_label
from edumart.operators.joins import salted_join
from edumart.sources.parquet import read_tables


def count_row_occurrences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row with one occurrence count column per table. Tables must have the same columns."""
    column_names = next(iter(tables.values())).columns
    combined_df = union_with_label(
        "_side",
        dict(
            enumerate(df.select(*map(column, column_names)) for df in tables.values())
        ),
    )
    count_exprs = [
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return combined_df.groupBy(*map(column, column_names)).agg(*count_exprs)


def compare_rows(staged: DataFrame, source: DataFrame) -> DataFrame:
    """Return rows whose counts differ between `staged` and `source`. The result is empty if the tables match."""
    row_counts = count_row_occurrences(
        {"staged_copies": staged, "source_copies": source}
    )
    return row_counts.filter(F.col("staged_copies") != F.col("source_copies"))


def compare_checksums(staged: DataFrame, source: DataFrame) -> DataFrame:
    """Compare two tables by checksum and return one row with `source_rows`, `staged_rows` and `is_equal`.

    The checksum is the sum of 64-bit row hashes. Unlike `compare_rows`, this avoids shuffling the rows,
    but it cannot identify which rows differ.
    """
    hashes = union_with_label(
        "side", {"source": _hash_rows(source), "staged": _hash_rows(staged)}
    )
    is_source = F.col("side") == "source"
    row_hash = F.col("hash").cast("decimal(28,0)")
    checksum_diff = zero_if_null(
        F.sum(F.when(is_source, row_hash).otherwise(-row_hash))
    )
    source_count = F.count_if(is_source)
    staged_count = F.count_if(~is_source)
    is_equal = (
        (source_count == staged_count)
        & (checksum_diff == 0)
        & F.lit(source.dtypes == staged.dtypes)
    )
    return hashes.agg(
        source_count.alias("source_rows"),
        staged_count.alias("staged_rows"),
        is_equal.alias("is_equal"),
    )


def reconcile_view_load(views: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return daily counts of staged views, rows dropped by the fact load and rows added by duplicate lessons."""
    lesson_row_counts = counted(
        filter_not_null(lessons, "lesson_id"), ["lesson_id"], "listings"
    )
    has_lesson_id = F.col("lesson_id").isNotNull()
    return (
        salted_join(
            views.select("lesson_id", "viewed_at"),
            lesson_row_counts,
            "lesson_id",
            "left",
        )
        .groupBy(F.to_date("viewed_at").alias("view_date"))
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if(~has_lesson_id).alias("null_lesson_rows"),
            F.count_if(has_lesson_id & F.col("listings").isNull()).alias(
                "unknown_lesson_rows"
            ),
            zero_if_null(F.sum(F.col("listings") - 1)).alias("extra_rows"),
            zero_if_null(F.sum("listings")).alias("fact_rows"),
        )
    )


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged lessons with their newer source, row by row."""
    return compare_rows(*read_tables(spark, data_dir, "lessons", "lessons_next"))


def view_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of views dropped or duplicated by the fact load."""
    return reconcile_view_load(*read_tables(spark, data_dir, "lesson_views", "lessons"))


def _hash_rows(df: DataFrame) -> DataFrame:
    # Spark's hash functions skip nulls, so include null flags to detect a value moving into a null column.
    columns = [column(name) for name in df.columns]
    return df.select(
        F.xxhash64(*columns, *(col.isNull() for col in columns)).alias("hash")
    )
