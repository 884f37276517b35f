"""Streaming jobs that update the three marts and the hourly course view counts after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edumart import schemas
from edumart.functions.times import start_of_hour
from edumart.jobs.mart_updates import (
    CompletionUpdater,
    InactiveUsersUpdater,
    PopularityUpdater,
)
from edumart.jobs.tallies import ViewAggregateStore
from edumart.operators.frames import filter_not_null
from edumart.operators.joins import salted_join
from edumart.plans.basics import get_course_lessons
from edumart.sources.parquet import read_table, read_tables, stream_tables
from edumart.storage.scratch import Scratch
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer
from edumart.streaming.runner import StreamRun


def start_lesson_popularity(
    views: DataFrame, updater: PopularityUpdater, run: StreamRun
) -> StreamingQuery:
    """Incrementally update the popularity mart, writing only the rows for lessons viewed in each batch."""
    return run.start(views, updater.apply)


def stream_lesson_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lesson popularity mart from a stream of views and return it."""
    updater = PopularityUpdater(
        Layer.scratch(spark), *read_tables(spark, data_dir, "lessons", "courses")
    )
    views = stream_tables(spark, data_dir, "lesson_views")
    start_lesson_popularity(views, updater, StreamRun.scratch(spark)).awaitTermination()
    return updater.read()


def start_course_completion(
    views: DataFrame, updater: CompletionUpdater, run: StreamRun
) -> StreamingQuery:
    """Incrementally update the completion mart, writing only the rows whose progress changed in each batch."""
    return run.start(views.select("user_id", "lesson_id"), updater.apply)


def stream_course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course completion mart from a stream of views and return it."""
    static_dfs = read_tables(
        spark, data_dir, "users", "courses", "lessons", "enrollments"
    )
    updater = CompletionUpdater(Layer.scratch(spark), *static_dfs)
    views = stream_tables(spark, data_dir, "lesson_views")
    start_course_completion(views, updater, StreamRun.scratch(spark)).awaitTermination()
    return updater.read()


def start_inactive_users(
    enrollments: DataFrame | None,
    views: DataFrame,
    updater: InactiveUsersUpdater,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally update the inactive users mart. One query reads both streams, so the mart has one writer."""
    if enrollments is None:
        return run.start(
            views, lambda batch, load: updater.apply(batch.limit(0), batch, load)
        )
    return run.start_together([enrollments.select("user_id"), views], updater.apply)


def stream_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inactive users mart from the enrollment and view streams and return it."""
    updater = InactiveUsersUpdater(
        Layer.scratch(spark), *read_tables(spark, data_dir, "users", "lessons")
    )
    enrollments, views = (
        stream_tables(spark, data_dir, name) for name in ("enrollments", "lesson_views")
    )
    start_inactive_users(
        enrollments, views, updater, StreamRun.scratch(spark)
    ).awaitTermination()
    return updater.read()


def get_hourly_view_counter(marts: Layer) -> ViewAggregateStore:
    """Return the aggregate store of view and distinct viewer counts per course and clock hour."""
    key_schema = schemas.columns(course_id=schemas.ID, hour_start=schemas.TIMESTAMP)
    return ViewAggregateStore(marts, "hourly_course_views", key_schema, "hour_start")


def start_hourly_course_views(
    views: DataFrame, lessons: DataFrame, marts: Layer, run: StreamRun
) -> StreamingQuery:
    """Count views by event-time hour, however late they arrive, once for each course that contains the lesson."""
    aggregate_store = get_hourly_view_counter(marts)
    course_lessons = get_course_lessons(lessons)

    def update_counts(batch: DataFrame, load: Load) -> None:
        course_views = salted_join(batch, course_lessons, "lesson_id").withColumn(
            "hour_start", start_of_hour("viewed_at")
        )
        with Scratch(batch.sparkSession) as scratch:
            aggregate_store.add(
                scratch.keep(course_views.select("course_id", "hour_start", "user_id")),
                load,
            )

    return run.start(filter_not_null(views, "lesson_id", "viewed_at"), update_counts)


def stream_hourly_course_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and exact distinct viewers per course and hour from a stream, and return the counts."""
    views = stream_tables(spark, data_dir, "lesson_views")
    marts = Layer.scratch(spark)
    lessons = read_table(spark, data_dir, "lessons")
    start_hourly_course_views(
        views, lessons, marts, StreamRun.scratch(spark)
    ).awaitTermination()
    return (
        get_hourly_view_counter(marts)
        .totals.read()
        .select("course_id", "hour_start", "views", "unique_users")
    )
