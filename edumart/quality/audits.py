"""Audits of the natural and foreign key constraints that the platform assumes but does not enforce."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.numbers import zero_if_null, sum_if
from edumart.operators.frames import (
    counted,
    select_distinct_not_null,
    filter_not_null,
    union_with_label,
    union_all,
)
from edumart.operators.skew import aggregate_in_small_partitions
from edumart.sources.parquet import read_table, read_tables

NATURAL_KEYS = {
    "users": ["user_id"],
    "courses": ["course_id"],
    "lessons": ["lesson_id"],
    "enrollments": ["user_id", "course_id"],
    "lesson_views": ["user_id", "lesson_id", "viewed_at"],
}

# The parent table that each foreign key column references.
PARENT_TABLE_BY_KEY = {
    "user_id": "users",
    "course_id": "courses",
    "lesson_id": "lessons",
}

FOREIGN_KEYS = (
    ("lessons", "course_id"),
    ("enrollments", "course_id"),
    ("enrollments", "user_id"),
    ("lesson_views", "user_id"),
    ("lesson_views", "lesson_id"),
)


def audit_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting null-key rows, duplicate rows and keys with conflicting rows."""

    def count_variants(subset_df: DataFrame) -> DataFrame:
        variants = counted(subset_df, subset_df.columns, "rows")
        return variants.groupBy(*keys).agg(
            F.sum("rows").alias("rows"), F.count("*").alias("variants")
        )

    key_counts = aggregate_in_small_partitions(df, keys, count_variants)
    has_null_key = reduce(lambda a, b: a | b, (F.col(name).isNull() for name in keys))
    violations = {
        "null_key_rows": sum_if(has_null_key, "rows"),
        "repeated_rows": zero_if_null(F.sum(F.col("rows") - F.col("variants"))),
        "conflicting_keys": F.count_if(~has_null_key & (F.col("variants") > 1)),
    }
    return key_counts.agg(
        zero_if_null(F.sum("rows")).alias("row_count"),
        *(count.alias(name) for name, count in violations.items()),
        (sum(violations.values()) == 0).alias("passed"),
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the `key` values in `child_df` that are null or missing from `parent_df`, with their row counts."""
    key_counts = counted(child_df, [key], "row_count")
    return key_counts.join(
        select_distinct_not_null(parent_df, key), key, "left_anti"
    ).withColumnRenamed(key, "missing_id")


def find_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each ID and column with conflicting values, counting null as a distinct value."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in df.columns
        if name != key
    ]
    unpivoted_df = filter_not_null(df, key).select(
        F.col(key).alias("entity_id"), F.inline(F.array(column_structs))
    )
    return (
        counted(unpivoted_df, unpivoted_df.columns, "rows")
        .groupBy("entity_id", "column_name")
        .agg(F.count("*").alias("value_count"), F.sum("rows").alias("row_count"))
        .filter(F.col("value_count") > 1)
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each operational table for null keys, duplicate rows and conflicting keys."""
    audits = {
        name: audit_key(read_table(spark, data_dir, name), keys)
        for name, keys in NATURAL_KEYS.items()
    }
    return union_with_label("table_name", audits)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values that are missing from the user, course or lesson table."""

    def find_table_orphans(name: str, key: str) -> DataFrame:
        orphans = find_orphans(
            *read_tables(spark, data_dir, name, PARENT_TABLE_BY_KEY[key]), key
        )
        return orphans.select(
            F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )

    return union_all(find_table_orphans(name, key) for name, key in FOREIGN_KEYS)


def conflicting_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, course and lesson IDs with conflicting rows, which split into multiple rows in the marts."""
    conflicts = {
        name: find_conflicts(read_table(spark, data_dir, name), key)
        for key, name in PARENT_TABLE_BY_KEY.items()
    }
    return union_with_label("table_name", conflicts)
