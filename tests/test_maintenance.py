"""Tests for the stored results and idempotency of jobs that modify a loaded warehouse."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from edumart import schemas
from edumart.functions.casts import cast_to_schema
from edumart.jobs import accounts, mart_updates, view_loads
from edumart.jobs.core import load_star_schema, get_star_table
from edumart.jobs.erasure import erase_accounts
from edumart.jobs.marts import COURSE_COMPLETION
from edumart.jobs.snapshots import merge_snapshot
from edumart.plain_sql import plain_sql
from edumart.plans import marts as plans
from edumart.plans.star import VIEW_FACT, view_fact
from edumart.storage.changes import build_tombstones
from edumart.storage.versions import Load
from tests.support import (
    CrashingLayer,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    restart_until_done,
)

DELIVERIES = ("lesson_views", "lesson_views_next")


@pytest.fixture
def stopping(spark, layer):
    return CrashingLayer(spark, layer.folder.path)


def test_merge_user_updates_is_idempotent(awkward, awkward_dir, layer):
    load_star_schema(awkward, layer, ["dim_user"])
    for _ in range(2):
        accounts.merge_user_updates(
            get_star_table(layer, "dim_user"), awkward.read("user_updates")
        )
    assert_matches_sql(
        layer.read("dim_user"), plain_sql(accounts.dim_user_upsert), awkward_dir
    )


def test_merged_dimension_matches_snapshot(awkward, layer):
    load_star_schema(awkward, layer, ["dim_lesson"])
    table = get_star_table(layer, "dim_lesson")
    snapshot = awkward.read("lessons_next")
    merge_snapshot(table, snapshot, "lesson_id")
    assert_rows_equal(table.read(), cast_to_schema(snapshot, schemas.DIM_LESSON))
    rerun_result = merge_snapshot(table, snapshot, "lesson_id")
    assert_rows_equal(rerun_result.select("change_type").distinct(), [("unchanged",)])


@pytest.mark.parametrize("by_day", [False, True])
def test_incremental_view_load_after_full_load_is_idempotent(
    awkward, awkward_dir, layer, by_day
):
    load_star_schema(awkward, layer, ["dim_lesson", VIEW_FACT], by_day=by_day)
    for load_number in (2, 3):
        view_loads.load_view_batch(
            layer,
            awkward.read("lesson_views_next"),
            layer.read("dim_lesson"),
            load_number,
        )
    fact = layer.read(VIEW_FACT).fillna({"load_number": 1})
    assert_matches_sql(
        fact, plain_sql(view_loads.fact_views_incremental_load), awkward_dir
    )


def test_reload_days_clears_partitions_without_views(small, layer):
    load_star_schema(small, layer, ["dim_lesson", VIEW_FACT], by_day=True)
    original_fact = layer.read(VIEW_FACT)
    views = small.read("lesson_views")
    unmatched_lessons = small.read("lessons_next")
    start_date = date(2025, 6, 2)
    end_date = date(2025, 6, 4)
    view_loads.reload_days(layer, views, unmatched_lessons, start_date, end_date)
    assert_rows_equal(
        layer.read(VIEW_FACT).select(F.day("viewed_at")),
        [(1,), (5,), (7,), (8,), (9,), (None,)],
    )
    view_loads.reload_days(layer, views, small.read("lessons"), start_date, end_date)
    assert_rows_equal(layer.read(VIEW_FACT), original_fact)
    with pytest.raises(ValueError, match="is after the last"):
        view_loads.reload_days(layer, views, unmatched_lessons, end_date, start_date)


def test_pending_view_retry_recovers_after_crash(awkward, layer, stopping):
    views, lessons, new_lessons = map(
        awkward.read, ("lesson_views", "lessons", "lessons_next")
    )
    restart_until_done(
        lambda: view_loads.PendingViewLoader(stopping).load(
            views, lessons, Load("views")
        )
    )
    pending_views = layer.read("held_lesson_views")
    for _ in range(2):
        with pytest.raises(RuntimeError):
            view_loads.PendingViewLoader(stopping).retry(new_lessons)
    retry_result = view_loads.PendingViewLoader(layer).retry(new_lessons)

    assert not view_fact(pending_views, new_lessons).isEmpty()
    assert_rows_equal(retry_result.select("status").distinct(), [("waiting",)])
    assert_rows_equal(
        layer.read(VIEW_FACT),
        view_fact(views, lessons).union(view_fact(pending_views, new_lessons)),
    )
    still_pending = pending_views.join(new_lessons, "lesson_id", "left_anti").select(
        pending_views.columns
    )
    assert_rows_equal(layer.read("held_lesson_views"), still_pending)


def test_erased_accounts_are_removed_from_current_data_files(
    spark, small, layer, stopping
):
    load_star_schema(small, layer)
    closed_accounts = create_df(spark, [(1,), (None,)], "user_id bigint")
    layer.table("dim_user").upsert(build_tombstones(closed_accounts), ["user_id"])
    restart_until_done(lambda: erase_accounts(stopping, closed_accounts))

    for name in ("dim_user", "fact_enrollments", VIEW_FACT):
        assert (
            spark.read.parquet(*layer.read(name).inputFiles())
            .filter("user_id = 1")
            .isEmpty()
        )
    rerun_result = erase_accounts(layer, closed_accounts).select(
        "table_name", "rows_removed", "rows_after"
    )
    assert_rows_equal(
        rerun_result,
        [("dim_user", 0, 4), ("fact_enrollments", 0, 8), (VIEW_FACT, 0, 5)],
    )


def test_incremental_completion_mart_includes_both_batches(awkward, layer):
    static_tables = [
        awkward.read(name) for name in ("users", "courses", "lessons", "enrollments")
    ]
    first_batch, second_batch = map(awkward.read, DELIVERIES)
    updater = mart_updates.CompletionUpdater(layer, *static_tables)
    for name, views in {
        "first": first_batch,
        "second": second_batch,
        "resent": first_batch,
    }.items():
        updater.apply(views, Load(name))
    assert updater.advanced_by(Load("resent")).isEmpty()
    fact = view_fact(first_batch.union(second_batch), awkward.read("lessons"))
    assert_rows_equal(
        layer.read(COURSE_COMPLETION.name),
        plans.course_completion(*static_tables, fact),
    )
