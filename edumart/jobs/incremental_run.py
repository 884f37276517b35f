"""Incrementally load one batch of account updates, lessons and views into an existing warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edumart import schemas
from edumart.functions.casts import cast_to_schema
from edumart.functions.times import time_bucket
from edumart.jobs.accounts import merge_user_updates
from edumart.jobs.core import append_views
from edumart.jobs.full_run import run_full_load
from edumart.jobs.marts import read_mart_rows, refresh
from edumart.jobs.snapshots import merge_snapshot
from edumart.jobs.text_loads import validate_and_count
from edumart.jobs.view_loads import new_views
from edumart.operators.joins import null_safe_join, filter_new_rows
from edumart.plans.star import VIEW_FACT
from edumart.session import run_concurrently
from edumart.sources.base import Source
from edumart.sources.parquet import ParquetFolder
from edumart.storage.scratch import Scratch
from edumart.storage.versions import Load
from edumart.storage.warehouse import Warehouse

INCREMENTAL_TABLES = ("user_updates", "lessons_next", "lesson_views_next")


def run_incremental_load(
    source: Source,
    warehouse: Warehouse,
    load: Load,
    tables: Sequence[str] = INCREMENTAL_TABLES,
) -> None:
    """Merge the dimensions, append the new views and refresh the marts whose input tables have changed.

    `tables` names the account updates, the full lessons snapshot and the views. Nothing is written unless all
    three can be read and cast. A view is new if it is in neither the fact table nor staging, which also retains
    views dropped by an earlier load. Existing fact rows keep the course assigned when they were loaded.

    Each table commits `load` with its rows, so a rerun resumes an interrupted load without creating duplicates.
    """

    def read_and_validate(name: str) -> DataFrame:
        df = source.read(name)
        schema = schemas.INPUT_TABLES[INCREMENTAL_TABLES[tables.index(name)]]
        validate_and_count(df, schema)
        return cast_to_schema(df, schema)

    core = warehouse.core
    updates, lessons, views = run_concurrently(
        core.spark, read_and_validate, tables
    ).values()
    candidate_views = new_views(core.table(VIEW_FACT), views)
    staged_views = warehouse.staging.read("lesson_views")
    warehouse.check_reachable()

    with Scratch(core.spark) as scratch:
        # Materialize the new views because the load reads them more than once.
        views_to_append = scratch.keep(
            filter_new_rows(
                candidate_views,
                _filter_to_matching_hours(staged_views, views, scratch),
                views.columns,
            )
        )
        merge_user_updates(core.table("dim_user"), updates, load)
        merge_snapshot(core.table("dim_lesson"), lessons, "lesson_id", load)
        append_views(core, views_to_append, load)
    refresh(core, warehouse.mart, only_stale=True)


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load followed by an incremental load, and return the rows of the three marts."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_full_load(source, warehouse, "first")
    run_incremental_load(source, warehouse, Load("next"))
    return read_mart_rows(warehouse.mart)


def _filter_to_matching_hours(
    staged_views: DataFrame, views: DataFrame, scratch: Scratch
) -> DataFrame:
    """Filter staged views to the hours in `views`. There are few hours, so other rows are dropped during the scan."""
    if staged_views.select("viewed_at").schema[0].dataType != schemas.TIMESTAMP:
        return staged_views
    hour_bucket = time_bucket("viewed_at").alias("_hour")
    batch_hours = scratch.keep(views.select(hour_bucket).distinct())
    return null_safe_join(
        staged_views.select(*views.columns, hour_bucket),
        batch_hours,
        ["_hour"],
        "left_semi",
    ).drop("_hour")
