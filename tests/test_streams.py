"""Tests for streaming queries: late-arriving data, micro-batch size limits, checkpoints and file discovery."""

import pytest
from edumart.jobs.mart_updates import (
    CompletionUpdater,
    InactiveUsersUpdater,
    PopularityUpdater,
)
from edumart.sources.parquet import read_tables, stream_tables
from edumart.streaming import activation, loads, marts, sessions
from edumart.streaming.runner import StreamRun
from tests.samples import SMALL_TABLES, at, write_tables
from tests.support import assert_rows_equal

NUM_PARTS = 3

# Maps each built-in streaming query to its streaming source tables and its target table.
STREAMS = {
    loads.stream_fact_lesson_views: (["lesson_views"], "fact_lesson_views"),
    loads.stream_view_dedup: (
        ["lesson_views", "lesson_views_next"],
        "distinct_lesson_views",
    ),
    loads.stream_user_upsert: (["user_updates"], "dim_user"),
    marts.stream_lesson_popularity: (["lesson_views"], "lesson_popularity_summary"),
    marts.stream_course_completion: (["lesson_views"], "course_completion_rate"),
    marts.stream_inactive_users: (
        ["enrollments", "lesson_views"],
        "inactive_users_summary",
    ),
    marts.stream_hourly_course_views: (["lesson_views"], "hourly_course_views"),
    sessions.stream_study_sessions: (["lesson_views"], "study_sessions"),
    activation.stream_enrollment_activation: (
        ["enrollments", "lesson_views"],
        "enrollment_activation",
    ),
}


def start(query, layer, data_dir, run):
    spark = layer.spark
    static_dfs = read_tables(
        spark, data_dir, "users", "courses", "lessons", "enrollments"
    )
    users_df, courses_df, lessons_df, _ = static_dfs
    enrollments_stream, views_stream = (
        stream_tables(spark, data_dir, name) for name in ("enrollments", "lesson_views")
    )
    match query:
        case loads.stream_fact_lesson_views:
            return loads.start_view_fact(views_stream, layer, run)
        case loads.stream_view_dedup:
            return loads.start_view_dedup(
                stream_tables(spark, data_dir, *STREAMS[query][0]), layer, run
            )
        case loads.stream_user_upsert:
            return loads.start_user_upsert(
                stream_tables(spark, data_dir, "user_updates"), layer, run
            )
        case marts.stream_lesson_popularity:
            return marts.start_lesson_popularity(
                views_stream, PopularityUpdater(layer, lessons_df, courses_df), run
            )
        case marts.stream_course_completion:
            return marts.start_course_completion(
                views_stream, CompletionUpdater(layer, *static_dfs), run
            )
        case marts.stream_inactive_users:
            updater = InactiveUsersUpdater(layer, users_df, lessons_df)
            return marts.start_inactive_users(
                enrollments_stream, views_stream, updater, run
            )
        case marts.stream_hourly_course_views:
            return marts.start_hourly_course_views(views_stream, lessons_df, layer, run)
        case sessions.stream_study_sessions:
            return sessions.start_study_sessions(views_stream, layer, run)
    tracker = activation.ActivationTracker(layer, lessons_df)
    return activation.start_enrollment_activation(
        enrollments_stream, views_stream, tracker, run
    )


def test_late_view_merges_sessions_across_month_boundary(spark, layer, tmp_path):
    timestamps = [
        at("2025-06-30 23:20"),
        at("2025-07-01 00:20"),
        at("2025-06-30 23:50"),
    ]
    run = StreamRun(str(tmp_path / "checkpoint"))
    session_counts = []
    for part, timestamp in enumerate(timestamps):
        data_dir = write_tables(tmp_path, {"lesson_views": [(1, 1, timestamp)]}, part)
        views_stream = stream_tables(spark, data_dir, "lesson_views")
        sessions.start_study_sessions(views_stream, layer, run).awaitTermination()
        session_counts.append(layer.read("study_sessions").count())
    assert session_counts == [1, 2, 1]
    assert_rows_equal(
        layer.read("study_sessions"), [(1, timestamps[0], timestamps[1], 3)]
    )


def test_backlog_is_split_into_bounded_batches_with_checkpoint_scoped_loads(
    spark, tmp_path
):
    for part in range(2):
        data_dir = write_tables(tmp_path, SMALL_TABLES, part)
    views_stream = stream_tables(spark, data_dir, "lesson_views", max_bytes_per_batch=1)
    processed_loads = []
    for checkpoint in ("first", "first", "second"):
        run = StreamRun(str(tmp_path / checkpoint))
        run.start(
            views_stream, lambda batch_df, load: processed_loads.append(load)
        ).awaitTermination()
    assert [load.sequence for load in processed_loads] == [0, 1, 0, 1]
    assert processed_loads[0].name == processed_loads[1].name != processed_loads[2].name


def test_running_stream_picks_up_new_files(spark, layer, tmp_path):
    views_stream = stream_tables(spark, write_tables(tmp_path, {}), "lesson_views")
    query = loads.start_view_dedup(
        views_stream, layer, StreamRun(str(tmp_path / "checkpoint"), every="1 second")
    )
    try:
        query.processAllAvailable()
        write_tables(tmp_path, SMALL_TABLES, part=1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(layer.read("distinct_lesson_views"), SMALL_TABLES["lesson_views"])
