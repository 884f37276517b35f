"""Entry points for the mart jobs. Each reads from a data directory and runs in its own scratch warehouse."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart import schemas
from edumart.jobs.accounts import merge_user_updates
from edumart.jobs.core import (
    append_views,
    load_star_schema,
    build_scratch_warehouse,
    get_star_table,
)
from edumart.jobs.marts import (
    MEASURE_COLUMNS,
    COURSE_COMPLETION,
    INACTIVE_USERS,
    LESSON_POPULARITY,
    STANDARD_MARTS,
    Mart,
    create_marts,
    get_key_distribution,
    read_mart_rows,
    compute_mart_totals,
    outdated_rows,
    refresh,
    publish_mart,
)
from edumart.operators.frames import union_with_label
from edumart.plans import marts as plans
from edumart.plans.basics import build_viewed_bitsets
from edumart.plans.star import filter_known_lesson_views
from edumart.quality.profiles import compute_table_totals
from edumart.sources.parquet import ParquetFolder, read_table, read_tables
from edumart.storage.warehouse import Layer, Warehouse

# The fact table repeats each view once per matching dim_lesson row; divide by that count to undo the join fan-out.
CORRECTED_VIEW_COUNTS_SQL = """
SELECT lesson_id, coalesce(fact_rows DIV listings, 0) AS total_views,
       coalesce(viewers, 0) AS unique_users, first_view, last_view
FROM (SELECT lesson_id, count(*) AS listings FROM {dim_lesson} WHERE lesson_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT lesson_id, count(*) AS fact_rows, count(DISTINCT user_id) AS viewers,
           min(viewed_at) AS first_view, max(viewed_at) AS last_view
    FROM {fact_lesson_views} GROUP BY ALL
) USING (lesson_id)
"""


def lesson_popularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of view counts, distinct viewers and first and last view times per lesson."""
    lessons, courses, views = read_tables(
        spark, data_dir, "lessons", "courses", "lesson_views"
    )
    totals = plans.scale_totals_to_fact_grain(plans.lesson_totals(views), lessons)
    mart_rows = plans.lesson_popularity_from_totals(lessons, courses, totals)
    return publish_mart(Layer.scratch(spark), LESSON_POPULARITY, mart_rows).read()


def inactive_users_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of enrolled users who never viewed a known lesson."""
    users, enrollments = read_tables(spark, data_dir, "users", "enrollments")
    views = filter_known_lesson_views(
        *read_tables(spark, data_dir, "lesson_views", "lessons")
    )
    mart_rows = plans.inactive_users(users, enrollments, views)
    return publish_mart(Layer.scratch(spark), INACTIVE_USERS, mart_rows).read()


def course_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the completion mart: the fraction of a course's lessons viewed by each enrolled user."""
    users, courses, lessons, enrollments, views = read_tables(
        spark, data_dir, *schemas.OPERATIONAL_TABLES
    )
    viewed_bitsets = build_viewed_bitsets(views, lessons)
    mart_rows = plans.course_completion_from_bitsets(
        users, courses, lessons, enrollments, viewed_bitsets
    )
    return publish_mart(Layer.scratch(spark), COURSE_COMPLETION, mart_rows).read()


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, create the three marts and return the IDs and main measure of every row."""
    return read_mart_rows(
        _build_warehouse_with_marts(spark, data_dir, *STANDARD_MARTS).mart
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new views and report mart totals before (`stale`) and after (`refreshed`) a refresh."""
    warehouse = _build_warehouse_with_marts(spark, data_dir, *STANDARD_MARTS)
    append_views(warehouse.core, read_table(spark, data_dir, "lesson_views_next"))
    stale_totals = compute_mart_totals(warehouse.mart)
    refresh(warehouse.core, warehouse.mart, MEASURE_COLUMNS)
    totals_by_phase = union_with_label(
        "phase",
        {"stale": stale_totals, "refreshed": compute_mart_totals(warehouse.mart)},
    )
    return totals_by_phase.withColumnRenamed("table_name", "mart")


def refresh_stale_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge account updates, refresh only the dependent marts, and report every mart's totals."""
    warehouse = _build_warehouse_with_marts(spark, data_dir, *STANDARD_MARTS)
    merge_user_updates(
        get_star_table(warehouse.core, "dim_user"),
        read_table(spark, data_dir, "user_updates"),
    )
    refreshed_marts = refresh(warehouse.core, warehouse.mart, only_stale=True)
    totals = compute_mart_totals(warehouse.mart).withColumnRenamed("table_name", "mart")
    return totals.withColumn("refreshed", F.col("mart").isin(refreshed_marts))


def mart_refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new views and return the rows that a refresh of the completion mart would remove and add."""
    warehouse = _build_warehouse_with_marts(spark, data_dir, COURSE_COMPLETION)
    append_views(warehouse.core, read_table(spark, data_dir, "lesson_views_next"))
    return outdated_rows(warehouse.core, warehouse.mart, COURSE_COMPLETION.name)


def refreshed_lesson_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the popularity mart, append the next batch of views, then refresh and return the mart."""
    warehouse = _build_warehouse_with_marts(spark, data_dir, LESSON_POPULARITY)
    append_views(warehouse.core, read_table(spark, data_dir, "lesson_views_next"))
    refresh(warehouse.core, warehouse.mart, [LESSON_POPULARITY.name])
    return warehouse.mart.read(LESSON_POPULARITY.name)


def unpadded_lesson_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a popularity mart in which unviewed lessons have 0 views instead of 1."""
    mart = Mart("unpadded_lesson_popularity", "lesson_id", "lesson_popularity_unpadded")
    return _build_warehouse_with_marts(spark, data_dir, mart).mart.read(mart.name)


def recreated_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the inactive users mart, append the next batch of views, then recreate and return the mart."""
    warehouse = _build_warehouse_with_marts(spark, data_dir, INACTIVE_USERS)
    append_views(warehouse.core, read_table(spark, data_dir, "lesson_views_next"))
    create_marts(warehouse.core, warehouse.mart, [INACTIVE_USERS])
    return warehouse.mart.read(INACTIVE_USERS.name)


def mart_redefine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the popularity mart so that it counts every view once, refresh it and return it."""
    warehouse = _build_warehouse_with_marts(spark, data_dir, LESSON_POPULARITY)
    name = LESSON_POPULARITY.name
    create_marts(
        warehouse.core,
        warehouse.mart,
        [Mart(name, "lesson_id", sql=CORRECTED_VIEW_COUNTS_SQL)],
    )
    refresh(warehouse.core, warehouse.mart, [name])
    return warehouse.mart.read(name)


def mart_hash_distribution(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Write the three marts with hash bucketing and report each key's bucket."""
    definitions = [
        dataclasses.replace(mart, buckets=buckets) for mart in STANDARD_MARTS
    ]
    marts = _build_warehouse_with_marts(spark, data_dir, *definitions).mart
    return union_with_label(
        "mart",
        {mart.name: get_key_distribution(marts, mart.name) for mart in definitions},
    )


def courses_of_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inactive user's enrolled courses. Both marts are bucketed by user, so the join needs no shuffle."""
    marts = _build_warehouse_with_marts(
        spark, data_dir, INACTIVE_USERS, COURSE_COMPLETION
    ).mart
    inactive_enrollments = marts.read(COURSE_COMPLETION.name).join(
        marts.read(INACTIVE_USERS.name), "user_id", "left_semi"
    )
    return inactive_enrollments.select(
        "user_id", "user_name", "course_id", "course_title", "lessons_in_course"
    )


def load_core_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-mode load twice and report table and mart totals after each run to show the duplication."""
    source = ParquetFolder(spark, data_dir)
    core = Layer.scratch(spark)
    marts = Layer.scratch(spark)
    measure_columns = {**MEASURE_COLUMNS, COURSE_COMPLETION.name: "lessons_in_course"}

    def load_and_report() -> DataFrame:
        load_star_schema(source, core)
        create_marts(core, marts)
        star_totals = compute_table_totals(
            {name: core.read(name) for name in schemas.STAR_TABLES}
        )
        return star_totals.unionByName(compute_mart_totals(marts, measure_columns))

    return union_with_label(
        "load_number", {load_number: load_and_report() for load_number in (1, 2)}
    )


def _build_warehouse_with_marts(
    spark: SparkSession, data_dir: str, *definitions: Mart
) -> Warehouse:
    """Build a scratch warehouse with the given marts and the star schema tables they and the view fact depend on."""
    tables = {"dim_lesson"}.union(*(mart.inputs() for mart in definitions))
    warehouse = build_scratch_warehouse(spark, data_dir, *tables)
    create_marts(warehouse.core, warehouse.mart, definitions)
    return warehouse
