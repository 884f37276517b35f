"""Tests for physical plan properties that matter at scale but would go unnoticed on small data."""

import re
from decimal import Decimal

import pytest

from edumart import schemas
from edumart.jobs.core import load_star_schema
from edumart.jobs.exports import sorted_page
from edumart.jobs.mart_runs import (
    course_completion_rate,
    inactive_users_summary,
    lesson_popularity_summary,
)
from edumart.jobs.marts import COURSE_COMPLETION, LESSON_POPULARITY
from edumart.jobs.tallies import ViewAggregateStore
from edumart.operators.sizes import estimate_size_bytes
from edumart.operators.skew import split_by_hot_keys
from edumart.plans.star import view_fact
from edumart.reports.learners import lapsed_learners, study_sessions
from edumart.reports.progress import completion_all_enrollments
from edumart.sources.parquet import read_tables
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer
from tests.samples import at, write_tables
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture
def tiny_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture
def verbose_spark(spark):
    """Return a session whose plans show untruncated scan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def cluster_spark(verbose_spark):
    """Return a session that simulates large-table planning: many shuffle partitions and no broadcast joins."""
    verbose_spark.conf.set("spark.sql.shuffle.partitions", "200")
    verbose_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return verbose_spark


def find_table_scans(table, plan):
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def test_view_fact_avoids_shuffle_when_lessons_table_is_small(spark, tiny_dir):
    plan = get_executed_plan(
        view_fact(*read_tables(spark, tiny_dir, "lesson_views", "lessons"))
    )
    assert "Exchange hashpartitioning" not in plan


def test_view_fact_respects_broadcast_threshold(adverse_spark, tiny_dir):
    plan = get_executed_plan(
        view_fact(*read_tables(adverse_spark, tiny_dir, "lesson_views", "lessons"))
    )
    assert "Broadcast" not in plan


def test_progress_scans_views_once_and_prunes_timestamp_column(verbose_spark, tiny_dir):
    (scan,) = find_table_scans(
        "lesson_views",
        get_executed_plan(completion_all_enrollments(verbose_spark, tiny_dir)),
    )
    assert "ReadSchema: struct<user_id:bigint,lesson_id:bigint>" in scan


def test_report_date_filter_is_pushed_down(verbose_spark, tiny_dir):
    (scan,) = find_table_scans(
        "lesson_views", get_executed_plan(lapsed_learners(verbose_spark, tiny_dir))
    )
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(viewed_at", scan)


def test_sessionization_without_skew_uses_one_shuffle(spark, tiny_dir):
    assert get_executed_plan(study_sessions(spark, tiny_dir)).count("Exchange") == 1


def test_hot_key_views_are_scanned_once_with_filter_pushdown(cluster_spark, tiny_dir):
    (views,) = read_tables(cluster_spark, tiny_dir, "lesson_views")
    _, hot_key_views = split_by_hot_keys(
        views.filter("user_id IS NOT NULL"), ["user_id"]
    )
    (scan,) = find_table_scans("lesson_views", get_executed_plan(hot_key_views))
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(user_id", scan)
    assert (
        len(
            find_table_scans(
                "lesson_views",
                get_executed_plan(study_sessions(cluster_spark, tiny_dir)),
            )
        )
        == 1
    )


def test_completion_mart_scans_each_table_once(cluster_spark, awkward, layer):
    load_star_schema(awkward, layer)
    plan = get_executed_plan(
        COURSE_COMPLETION.rows(Layer(cluster_spark, layer.folder.path))
    )
    assert [len(find_table_scans(name, plan)) for name in schemas.STAR_TABLES] == [
        1
    ] * 5
    assert plan.count("Exchange") <= 13


def test_small_page_offset_avoids_global_sort(spark, tiny_dir):
    plan = get_executed_plan(sorted_page(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_stored_visits_are_not_shuffled_for_new_batch(
    adverse_spark, tiny_dir, tmp_path
):
    first_batch, second_batch = read_tables(
        adverse_spark, tiny_dir, "lesson_views", "lesson_views_next"
    )
    store = ViewAggregateStore(
        Layer(adverse_spark, str(tmp_path)),
        "totals",
        schemas.columns(lesson_id=schemas.ID),
    )
    store.add(first_batch, Load("first"))
    join_to_scan = re.search(
        r"LeftSemi.*?Bucketed: true",
        get_executed_plan(store.visits_of(second_batch)),
        re.DOTALL,
    )
    assert "Exchange" not in join_to_scan[0]


def test_duplicate_rows_are_counted_without_join_explosion(spark, tmp_path):
    # A naive join of these tables would produce 10^16 rows.
    timestamp, copies = at("2025-01-01"), 10_000
    base_tables = {
        "users": [(1, "Ann", None, None, None), (2, "Bob", None, None, None)],
        "courses": [(10, "SQL", None)],
        "lessons": [(101, 10, "Join", Decimal(5))],
        "enrollments": [(1, 10, timestamp), (2, 10, timestamp)],
        "lesson_views": [(1, 101, timestamp)],
    }
    data_dir = write_tables(
        tmp_path, {name: rows * copies for name, rows in base_tables.items()}
    )
    expected_popularity = (101, "Join", 10, "SQL", copies**4, 1, timestamp, timestamp)
    assert_rows_equal(lesson_popularity_summary(spark, data_dir), [expected_popularity])
    assert_rows_equal(
        inactive_users_summary(spark, data_dir),
        [(2, "Bob", None, None, None, copies**2)],
    )
    progress = course_completion_rate(spark, data_dir).select(
        "user_id", "lessons_viewed"
    )
    assert_rows_equal(progress, [(1, 1), (2, 0)])


@pytest.mark.parametrize("mart", [COURSE_COMPLETION, LESSON_POPULARITY])
def test_mart_join_with_small_course_table_avoids_shuffle(
    verbose_spark, awkward, layer, mart
):
    load_star_schema(awkward, layer)
    core = Layer(verbose_spark, layer.folder.path)
    broadcast_threshold = estimate_size_bytes(
        core.read("dim_course").select("course_id", "title")
    )
    verbose_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    assert not re.search(
        r"hashpartitioning\(course_id#\d+L, _lane", get_executed_plan(mart.rows(core))
    )
