"""Streaming loads into staging, the view fact table and the user dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edumart import schemas
from edumart.jobs.accounts import get_latest_changes
from edumart.jobs.core import append_views, build_scratch_warehouse, get_star_table
from edumart.operators.joins import filter_new_rows
from edumart.plans.star import VIEW_FACT
from edumart.sources.parquet import stream_tables
from edumart.storage.layout import ByPeriod
from edumart.storage.table import Table
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer
from edumart.streaming.runner import StreamRun


def start_view_fact(views: DataFrame, core: Layer, run: StreamRun) -> StreamingQuery:
    """Append incoming views to the fact table. Each micro-batch reads the latest lesson dimension."""
    return run.start(views, lambda batch, load: append_views(core, batch, load))


def stream_fact_lesson_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the view fact table from a stream of views and return its rows."""
    core = build_scratch_warehouse(spark, data_dir, "dim_lesson").core
    views = stream_tables(spark, data_dir, "lesson_views")
    start_view_fact(views, core, StreamRun.scratch(spark)).awaitTermination()
    return get_star_table(core, VIEW_FACT).read()


def distinct_views(staging: Layer) -> Table:
    """Return the staging table of deduplicated views."""
    return staging.table(
        "distinct_lesson_views", schemas.LESSON_VIEWS, ByPeriod("viewed_at", "month")
    )


def start_view_dedup(
    views: DataFrame, staging: Layer, run: StreamRun
) -> StreamingQuery:
    """Deduplicate views into staging, no matter how late a duplicate arrives.

    Batches are checked against the staging table itself, since `dropDuplicates` would copy it into the state store.
    A duplicate has the same timestamp as its original, so only the month partitions in the batch are scanned.
    """
    staging_table = distinct_views(staging)

    def append_new_views(batch: DataFrame, load: Load) -> None:
        staging_table.merge_small_folders()
        staging_table.append(
            filter_new_rows(
                batch.distinct(),
                staging_table.read_near(batch, "viewed_at"),
                batch.columns,
            ),
            load,
        )

    return run.start(views, append_new_views)


def stream_view_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two overlapping deliveries of views as one stream and return the deduplicated views."""
    views = stream_tables(spark, data_dir, "lesson_views", "lesson_views_next")
    staging = Layer.scratch(spark)
    start_view_dedup(views, staging, StreamRun.scratch(spark)).awaitTermination()
    return distinct_views(staging).read()


def start_user_upsert(
    updates: DataFrame, core: Layer, run: StreamRun
) -> StreamingQuery:
    """Upsert account changes, which may arrive out of order, into the user dimension.

    The state store holds the latest change for each account, including closures, so an older change that
    arrives late cannot overwrite it.
    """
    dim_user = get_star_table(core, "dim_user")

    def upsert_batch(latest_changes: DataFrame, load: Load) -> None:
        if dim_user.has_taken(load):
            # Spark commits a batch's state only when the batch is consumed, so consume replayed batches too.
            latest_changes.write.save(format="noop", mode="overwrite")
        else:
            dim_user.upsert(latest_changes, ["user_id"], load)

    return run.start(get_latest_changes(updates), upsert_batch)


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of account changes to the stored user dimension and return it."""
    core = build_scratch_warehouse(spark, data_dir, "dim_user").core
    updates = stream_tables(spark, data_dir, "user_updates")
    start_user_upsert(updates, core, StreamRun.scratch(spark)).awaitTermination()
    return core.read("dim_user")
