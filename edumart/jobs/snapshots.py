"""Merge a newer full snapshot into a stored dimension, writing only the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.casts import cast_to_schema
from edumart.jobs.core import build_scratch_warehouse, get_star_table
from edumart.operators.frames import filter_not_null, union_all
from edumart.operators.joins import null_safe_join
from edumart.quality.reconciliation import count_row_occurrences
from edumart.sources.parquet import read_table
from edumart.storage.changes import build_tombstones
from edumart.storage.scratch import materialize
from edumart.storage.table import Table
from edumart.storage.versions import Load


def merge_snapshot(
    table: Table, snapshot: DataFrame, key: str, load: Load | None = None
) -> DataFrame:
    """Update `table` to match `snapshot`, and return each key's `change_type`, `old_rows` and `new_rows`.

    A key is `unchanged` only if its rows are equal as multisets. Rows with a null key are merged as a
    single group, but not reported.
    """
    target_df = table.read()
    source_df = cast_to_schema(snapshot, target_df.schema)
    change_type = (
        F.when(F.sum("old_rows") == 0, "added")
        .when(F.sum("new_rows") == 0, "removed")
        .when(F.bool_and(F.col("old_rows") == F.col("new_rows")), "unchanged")
        .otherwise("changed")
    )
    row_counts = [F.sum(column).alias(column) for column in ("old_rows", "new_rows")]
    occurrences_df = count_row_occurrences(
        {"old_rows": target_df, "new_rows": source_df}
    )
    diff_df = materialize(
        occurrences_df.groupBy(key).agg(change_type.alias("change_type"), *row_counts)
    )

    changed_keys_df = diff_df.filter(F.col("change_type") != "unchanged").select(key)
    changes_df = union_all(
        [
            null_safe_join(source_df, changed_keys_df, [key], "left_semi"),
            build_tombstones(changed_keys_df),
        ]
    )
    table.upsert(changes_df, [key], load)
    return filter_not_null(diff_df, key)


def dim_lesson_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer lessons snapshot into the lesson dimension and return a change summary per lesson."""
    dim_lesson = get_star_table(
        build_scratch_warehouse(spark, data_dir, "dim_lesson").core, "dim_lesson"
    )
    return merge_snapshot(
        dim_lesson, read_table(spark, data_dir, "lessons_next"), "lesson_id"
    )
