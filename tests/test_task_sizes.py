"""Tests that task count, rather than task size, scales with input size without changing query results."""

import random
import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from edumart.jobs.core import build_scratch_warehouse, remove_duplicates
from edumart.jobs.mart_runs import course_completion_rate, lesson_popularity_summary
from edumart.jobs.marts import COURSE_COMPLETION
from edumart.models.recommendations import course_recommendations
from edumart.operators import sizes
from edumart.plain_sql import plain_sql
from edumart.quality.audits import source_key_audit
from edumart.reports.audience import peak_concurrent_views
from edumart.reports.estimates import approx_view_gap_percentiles
from edumart.reports.learners import burst_viewers, learner_profile, study_sessions
from edumart.reports.lookups import enrollments_with_viewed_lessons
from edumart.reports.networks import lesson_transitions, rank_lessons, related_courses
from edumart.sources.parquet import read_table
from edumart.streaming.sessions import stream_study_sessions
from tests.samples import at, write_tables
from tests.support import assert_matches_sql, get_executed_plan, collect_tuples

NUM_TASKS = 20


def lesson_ranks(spark, data_dir):
    scores_df = rank_lessons(read_table(spark, data_dir, "lesson_views"), passes=1)
    return scores_df.selectExpr("lesson_id", "round(score, 9)")


def repaired_views(spark, data_dir):
    core = build_scratch_warehouse(
        spark, data_dir, "dim_lesson", "fact_lesson_views"
    ).core
    return remove_duplicates(core, ["fact_lesson_views"])


QUERIES = [
    lesson_transitions,
    related_courses,
    study_sessions,
    lesson_ranks,
    burst_viewers,
    repaired_views,
    peak_concurrent_views,
    learner_profile,
    approx_view_gap_percentiles,
    course_recommendations,
    lesson_popularity_summary,
    source_key_audit,
    stream_study_sessions,
    enrollments_with_viewed_lessons,
]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables with nulls, duplicates and hot user and lesson keys, and return their directory."""
    rng = random.Random(0)
    user_ids = [None, *range(80), *[7] * 40]
    lesson_ids = [None, *range(0, 270, 3), *[3] * 30]
    timestamps = [None] * 9 + [
        at("2025-01-31") + timedelta(hours=7 * (n % 6), seconds=n) for n in range(600)
    ]
    views = [
        (rng.choice(user_ids), rng.choice(lesson_ids), rng.choice(timestamps))
        for _ in range(1_500)
    ]
    course_ids = [None, *range(30)]
    tables = {
        "users": [(user_id, "Ann", None, None, None) for user_id in user_ids[:70]],
        "courses": [(course_id, "SQL", None) for course_id in course_ids],
        "lessons": [
            (lesson_id, rng.choice(course_ids), "Join", Decimal(2))
            for lesson_id in lesson_ids[:80] + lesson_ids[:5]
        ],
        "enrollments": [
            (rng.choice(user_ids), rng.choice(course_ids), rng.choice(timestamps))
            for _ in range(400)
        ],
        "lesson_views": views + views[:100] + views[:1] * 200,
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


def get_new_stage_id(spark):
    """Run a trivial job and return its stage ID, which is greater than all previous stage IDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.range(1, numPartitions=1).collect()
    jvm_context.listenerBus().waitUntilEmpty()
    return max(tracker.getJobInfo(tracker.getJobIdsForGroup()[0]).stageIds)


@pytest.mark.parametrize("query", QUERIES)
def test_task_count_scales_with_input_size_without_changing_results(
    spark, skewed_dir, monkeypatch, query
):
    expected = Counter(collect_tuples(query(spark, skewed_dir)))
    first_stage_id = get_new_stage_id(spark)
    monkeypatch.setattr(sizes, "STORED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(sizes, "MAX_TASKS", NUM_TASKS)
    assert expected and Counter(collect_tuples(query(spark, skewed_dir))) == expected
    stages = filter(
        None,
        map(
            spark.sparkContext.statusTracker().getStageInfo,
            range(first_stage_id, get_new_stage_id(spark)),
        ),
    )
    assert max(stage.numTasks for stage in stages) >= NUM_TASKS


def test_completion_mart_repartitions_large_facts_by_user_in_two_shuffles(
    adverse_spark, skewed_dir, monkeypatch
):
    core = build_scratch_warehouse(adverse_spark, skewed_dir).core
    monkeypatch.setattr(sizes, "STORED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(sizes, "MAX_TASKS", NUM_TASKS)
    completion_df = COURSE_COMPLETION.rows(core)
    assert (
        len(
            re.findall(
                rf"hashpartitioning\(user_id.*, {NUM_TASKS}\), REPARTITION_BY_NUM",
                get_executed_plan(completion_df),
            )
        )
        == 2
    )
    assert_matches_sql(completion_df, plain_sql(course_completion_rate), skewed_dir)
