"""Add placeholder dimension rows (inferred members) for users and courses that are referenced but missing."""

from pyspark.sql import DataFrame, SparkSession

from edumart.jobs.core import build_scratch_warehouse
from edumart.jobs.marts import COURSE_COMPLETION, create_marts
from edumart.operators.frames import select_distinct_not_null, union_all
from edumart.session import run_concurrently
from edumart.storage.warehouse import Layer

# Maps each dimension to its key and the tables that reference it.
DIMENSION_REFERENCES = {
    "dim_user": ("user_id", ("fact_enrollments", "fact_lesson_views")),
    "dim_course": ("course_id", ("fact_enrollments", "dim_lesson")),
}


def add_placeholders(core: Layer) -> None:
    """Append a key-only row for every referenced id that is missing from its dimension. Idempotent.

    Merging account changes or a newer snapshot replaces a placeholder; appending the real row does not.
    """

    def append_missing_keys(dimension: str) -> None:
        key, referencing_tables = DIMENSION_REFERENCES[dimension]
        foreign_keys_df = select_distinct_not_null(
            union_all(core.read(name).select(key) for name in referencing_tables), key
        )
        core.table(dimension).append(
            foreign_keys_df.join(
                select_distinct_not_null(core.read(dimension), key), key, "left_anti"
            )
        )

    run_concurrently(core.spark, append_missing_keys, DIMENSION_REFERENCES)


def completion_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the completion mart with placeholders, so unknown users and courses are not grouped or dropped."""
    warehouse = build_scratch_warehouse(spark, data_dir)
    add_placeholders(warehouse.core)
    create_marts(warehouse.core, warehouse.mart, [COURSE_COMPLETION])
    return warehouse.mart.read(COURSE_COMPLETION.name)
