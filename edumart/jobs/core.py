"""Load the stored star schema from staged tables."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart import schemas
from edumart.functions.casts import quoted
from edumart.operators.frames import (
    select_distinct_not_null,
    filter_not_null,
    create_report_df,
)
from edumart.operators.joins import lookup_join
from edumart.operators.skew import aggregate_in_small_partitions
from edumart.plans.star import (
    DIMENSIONS,
    FACTS,
    STAGING_TABLE_NAMES,
    VIEW_FACT,
    build_star_table,
    view_fact,
)
from edumart.quality.profiles import profile_columns
from edumart.session import run_concurrently
from edumart.sources.base import AliasedSource, Source
from edumart.sources.parquet import ParquetFolder, read_table
from edumart.storage.layout import ByPeriod
from edumart.storage.table import Table
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

REPAIR_REPORT_SCHEMA = schemas.columns(
    table_name=schemas.TEXT, rows_before=schemas.COUNT, rows_after=schemas.COUNT
)


def get_star_table(core: Layer, name: str, by_day: bool = False) -> Table:
    """Return a star schema table. With `by_day`, a new or replaced view fact table is partitioned by day."""
    layout = ByPeriod("viewed_at", "day") if by_day and name == VIEW_FACT else None
    return core.table(name, schemas.STAR_TABLES[name], layout)


def load_star_schema(
    staging: Source,
    core: Layer,
    tables: Collection[str] = tuple(schemas.STAR_TABLES),
    replace: bool = False,
    load: Load | None = None,
    by_day: bool = False,
) -> None:
    """Cast staged tables and load them into the star schema: dimensions first, then facts.

    Rows are appended by default, so reloading the same data creates duplicates, and each view then joins
    to every duplicate of its lesson. Pass `replace` for a full rebuild, or a `load` so that a rerun skips
    tables that already committed it. A cast error fails its table and the job; completed tables are not rolled
    back. Partitioning the view fact table with `by_day` costs a shuffle but allows reloading individual days.
    """
    pending_tables = [
        name for name in tables if not get_star_table(core, name).has_taken(load)
    ]
    staged_tables = run_concurrently(
        core.spark, lambda name: staging.read(STAGING_TABLE_NAMES[name]), pending_tables
    )
    core.check_reachable()

    def load_table(name: str) -> None:
        table = get_star_table(core, name, by_day)
        write = table.rebuild if replace else table.append
        write(build_star_table(name, staged_tables[name], core), load)
        log.info("loaded %s", name)

    for group in (DIMENSIONS, FACTS):
        run_concurrently(
            core.spark, load_table, [name for name in pending_tables if name in group]
        )


def append_views(core: Layer, views: DataFrame, load: Load | None = None) -> None:
    """Append a batch of views to the fact table without deduplication."""
    get_star_table(core, VIEW_FACT).append(
        view_fact(views, core.read("dim_lesson")), load
    )


def remove_duplicates(
    core: Layer, tables: Collection[str] = tuple(schemas.STAR_TABLES)
) -> DataFrame:
    """Deduplicate stored tables and report their row counts before and after."""

    def deduplicate_table(name: str) -> tuple[str, int, int]:
        table = core.table(name)
        original_rows = table.read()
        table.replace(
            aggregate_in_small_partitions(
                original_rows,
                [*map(quoted, original_rows.columns)],
                lambda df: df.distinct(),
            )
        )
        return name, original_rows.count(), table.read().count()

    return create_report_df(
        core.spark,
        run_concurrently(core.spark, deduplicate_table, tables).values(),
        REPAIR_REPORT_SCHEMA,
    )


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse and load the given star schema tables (all five by default) from `data_dir`."""
    warehouse = Warehouse.scratch(spark)
    load_star_schema(
        ParquetFolder(spark, data_dir),
        warehouse.core,
        tables or tuple(schemas.STAR_TABLES),
    )
    return warehouse


def load_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new star schema and report row and null counts per table and column."""
    core = build_scratch_warehouse(spark, data_dir).core
    return profile_columns(
        {name: core.read(name) for name in schemas.STAR_TABLES}
    ).drop("ordinal")


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension and return its stored rows."""
    return build_scratch_warehouse(spark, data_dir, "dim_user").read("core.dim_user")


def dim_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the course dimension and return its stored rows."""
    return build_scratch_warehouse(spark, data_dir, "dim_course").read(
        "core.dim_course"
    )


def dim_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lesson dimension, with durations in whole minutes, and return its stored rows."""
    return build_scratch_warehouse(spark, data_dir, "dim_lesson").read(
        "core.dim_lesson"
    )


def fact_lesson_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the view fact table, looking up each view's course in the stored lesson dimension."""
    return build_scratch_warehouse(spark, data_dir, "dim_lesson", VIEW_FACT).read(
        "core.fact_lesson_views"
    )


def fact_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrollment fact table, with timestamps truncated to dates, and return its stored rows."""
    return build_scratch_warehouse(spark, data_dir, "fact_enrollments").read(
        "core.fact_enrollments"
    )


def rebuild_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, rebuild it with the next lessons snapshot and return the view fact table."""
    core = build_scratch_warehouse(spark, data_dir).core
    load_star_schema(
        AliasedSource(ParquetFolder(spark, data_dir), {"lessons": "lessons_next"}),
        core,
        replace=True,
    )
    return core.read(VIEW_FACT)


def append_next_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the view fact table, append the next batch and return all stored rows."""
    core = build_scratch_warehouse(spark, data_dir, "dim_lesson", VIEW_FACT).core
    append_views(core, read_table(spark, data_dir, "lesson_views_next"))
    return core.read(VIEW_FACT)


def append_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append contact details for accounts that appear only in updates to the user dimension, and return it.

    The appended rows have three of the five columns, in a different order; missing columns are set to null.
    """
    users = get_star_table(
        build_scratch_warehouse(spark, data_dir, "dim_user").core, "dim_user"
    )
    updates = filter_not_null(read_table(spark, data_dir, "user_updates"), "user_id")
    non_delete_updates = updates.filter(~F.col("deleted").eqNullSafe(True))
    new_users = lookup_join(
        non_delete_updates,
        select_distinct_not_null(users.read(), "user_id"),
        "user_id",
        "left_anti",
    )
    users.append(new_users.select("email", "name", "user_id"))
    return users.read()
