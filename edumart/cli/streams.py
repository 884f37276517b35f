"""Streaming command that updates a warehouse table as files arrive in a data directory.

Static inputs to each stream are read from the warehouse's star schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from edumart.cli.arguments import WAREHOUSE_OPTIONS, Call, command, option
from edumart.jobs.mart_updates import (
    CompletionUpdater,
    InactiveUsersUpdater,
    PopularityUpdater,
)
from edumart.sources.parquet import stream_tables
from edumart.streaming import activation, loads, marts, sessions
from edumart.streaming.runner import StreamRun

STREAMS = (
    "view-fact",
    "distinct-views",
    "user-changes",
    "lesson-popularity",
    "inactive-users",
    "course-completion",
    "hourly-views",
    "sessions",
    "activation",
)


@command(
    option("name", choices=STREAMS),
    option(
        "--source",
        dest="folder",
        required=True,
        metavar="PATH",
        help="a folder of Parquet tables",
    ),
    option(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where the stream records its progress",
    ),
    option(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "1 hour", say',
    ),
    option(
        "--views",
        nargs="+",
        metavar="TABLE",
        help="the tables of views; by default lesson_views",
    ),
    option(
        "--enrollments",
        nargs="+",
        metavar="TABLE",
        help="those of enrollments; without --views, enrollments",
    ),
    *WAREHOUSE_OPTIONS,
)
def stream(call: Call) -> None:
    """Process files that have arrived since the last run; with --every, keep running at that interval.

    New data is added to the existing table or mart, so specify only source tables not already loaded into it.
    """
    _start(call, StreamRun(call.checkpoint, call.every)).awaitTermination()


def _start(call: Call, stream_run: StreamRun) -> StreamingQuery:
    def read_stream(*tables: str) -> DataFrame:
        return stream_tables(call.spark, call.folder, *tables)

    core = call.warehouse.core
    mart = call.warehouse.mart
    if call.name == "user-changes":
        return loads.start_user_upsert(read_stream("user_updates"), core, stream_run)
    views_df = read_stream(*call.views or ["lesson_views"])
    enrollment_tables = call.enrollments or ["enrollments"]
    match call.name:
        case "view-fact":
            return loads.start_view_fact(views_df, core, stream_run)
        case "distinct-views":
            return loads.start_view_dedup(views_df, call.warehouse.staging, stream_run)
        case "lesson-popularity":
            updater = PopularityUpdater(
                mart, core.read("dim_lesson"), core.read("dim_course")
            )
            return marts.start_lesson_popularity(views_df, updater, stream_run)
        case "inactive-users":
            updater = InactiveUsersUpdater(
                mart, core.read("dim_user"), core.read("dim_lesson")
            )
            enrollments_df = (
                None
                if call.views and not call.enrollments
                else read_stream(*enrollment_tables)
            )
            return marts.start_inactive_users(
                enrollments_df, views_df, updater, stream_run
            )
        case "course-completion":
            static_dfs = map(
                core.read, ("dim_user", "dim_course", "dim_lesson", "fact_enrollments")
            )
            return marts.start_course_completion(
                views_df, CompletionUpdater(mart, *static_dfs), stream_run
            )
        case "hourly-views":
            return marts.start_hourly_course_views(
                views_df, core.read("dim_lesson"), mart, stream_run
            )
        case "sessions":
            return sessions.start_study_sessions(views_df, mart, stream_run)
        case "activation":
            tracker = activation.ActivationTracker(mart, core.read("dim_lesson"))
            return activation.start_enrollment_activation(
                read_stream(*enrollment_tables), views_df, tracker, stream_run
            )
    raise ValueError(f"there is no stream named {call.name}")
