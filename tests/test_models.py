"""Tests for model accuracy on held-out data and for deterministic output columns on edge-case data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from edumart import schemas
from edumart.catalog import discover_queries
from edumart.models import (
    categories,
    communities,
    completion,
    forecast,
    recommendations,
    segments,
)
from edumart.session import run_concurrently
from tests.samples import at
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    create_df,
    collect_tuples,
)

FIRST_ENROLLMENTS_SQL = """
    SELECT user_id, course_id, min(enrolled_at) AS t FROM enrollments
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module")
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def learned(spark, large_dir):
    """Return the output of every model on the largest sample dataset."""
    models = [
        query
        for query in discover_queries().values()
        if query.__module__.startswith("edumart.models")
    ]
    return run_concurrently(
        spark, lambda query: query(spark, large_dir).toArrow(), models
    )


def validate_and_group_recommendations(result, data_dir):
    """Validate the result and return each user's recommended, training-period and holdout-period courses."""
    train_courses = defaultdict(set)
    holdout_courses = defaultdict(set)
    ranked = defaultdict(list)
    for user, course, enrolled_at in collect_tuples(
        run_duckdb_query(FIRST_ENROLLMENTS_SQL, data_dir)
    ):
        (train_courses if enrolled_at < at("2025-07-01") else holdout_courses)[
            user
        ].add(course)
    for user, rank, course, score in sorted(collect_tuples(result)):
        ranked[user].append((-score, course))
        assert rank == len(ranked[user]) and np.isfinite(score)

    catalog = set().union(*train_courses.values())
    assert ranked.keys() == {
        user for user, enrolled in train_courses.items() if enrolled != catalog
    }
    recommended = {
        user: {course for _, course in ranked[user]} for user in train_courses
    }
    for user, enrolled in train_courses.items():
        assert ranked[user] == sorted(ranked[user])
        assert recommended[user] <= catalog and not recommended[user] & enrolled
        assert (
            len(recommended[user])
            == len(ranked[user])
            == min(5, len(catalog) - len(enrolled))
        )
    return recommended, train_courses, holdout_courses


def test_recommendations_beat_popularity_baseline(learned, large_dir):
    recommended, train_courses, holdout_courses = validate_and_group_recommendations(
        learned[recommendations.course_recommendations], large_dir
    )
    enrollment_counts = Counter(
        course for courses in train_courses.values() for course in courses
    )
    popular = sorted(
        enrollment_counts, key=lambda course: (-enrollment_counts[course], course)
    )
    returning_users = train_courses.keys() & holdout_courses.keys()
    baseline = {
        user: set(islice((c for c in popular if c not in train_courses[user]), 5))
        for user in returning_users
    }

    def count_hits(courses_by_user):
        return sum(
            bool(courses_by_user[user] & holdout_courses[user])
            for user in returning_users
        )

    assert count_hits(recommended) > count_hits(baseline)


def test_popular_course_outranks_weakly_related_course(spark):
    users_by_course = {1: range(100, 400), 2: range(50), 3: range(48, 100)}
    enrollments = [
        (user, course) for course, users in users_by_course.items() for user in users
    ]
    recommended = recommendations.recommend_courses(
        create_df(spark, enrollments, "user_id bigint, course_id bigint")
    )
    assert_rows_equal(
        recommended.where("user_id = 0").select("place", "course_id"), [(1, 1), (2, 3)]
    )


def test_recommendations_include_low_ranked_neighbours(spark):
    # Overlap with course 0 decreases as the course ID grows. User -1 is already enrolled in its top 20 neighbours.
    enrollments = [
        (100 * other + n, course)
        for other in range(1, 31)
        for n in range(40 - other)
        for course in (0, other)
    ]
    enrollments += [(-1, course) for course in range(21)]
    recommended = recommendations.recommend_courses(
        create_df(spark, enrollments, "user_id bigint, course_id bigint")
    )
    enrollment_count = sum(course == 0 for _, course in enrollments)
    expected = [
        (course - 20, course, (40 - course) / enrollment_count)
        for course in range(21, 26)
    ]
    assert_rows_equal(recommended.where("user_id = -1").drop("user_id"), expected)


def test_recommends_all_remaining_courses_when_few_are_left(adverse_spark, awkward_dir):
    validate_and_group_recommendations(
        recommendations.course_recommendations(adverse_spark, awkward_dir), awkward_dir
    )


def test_completion_prediction_beats_base_rate(learned):
    predictions = learned[completion.completion_prediction].to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline_mse = ((train.completed.mean() - test.completed) ** 2).mean()
    assert ((test.probability - test.completed) ** 2).mean() <= 0.8 * baseline_mse


def test_completion_prediction_covers_exactly_enrollments_with_known_outcomes(
    adverse_spark, awkward_dir
):
    expected_sql = f"""
        SELECT user_id, course_id, count(DISTINCT lesson_id) AS lesson_count,
               count(DISTINCT lesson_id) FILTER (viewed_at < t + INTERVAL 7 DAYS) AS early_viewed,
               count(DISTINCT lesson_id) FILTER (viewed_at < t + INTERVAL 90 DAYS)
                   = lesson_count AS completed,
               if(t < '2025-03-01', 'train', 'test') AS split
        FROM ({FIRST_ENROLLMENTS_SQL}) JOIN lessons USING (course_id)
        LEFT JOIN lesson_views USING (user_id, lesson_id)
        WHERE t < '2025-06-01' AND lesson_id IS NOT NULL GROUP BY user_id, course_id, t
    """
    predictions = completion.completion_prediction(adverse_spark, awkward_dir)
    assert_matches_sql(predictions.drop("probability"), expected_sql, awkward_dir)
    assert all(0 <= row.probability <= 1 for row in predictions.collect())


def test_segments_are_compact_and_match_nearest_centroid(learned):
    result = learned[segments.learner_segments].to_pandas()
    points = np.log1p(result[list(segments.FEATURE_COLUMNS)].to_numpy())
    labels = result.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_every_viewer_gets_a_segment(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = """
        SELECT user_id, count(*) AS views, count(DISTINCT lesson_id) AS lessons_viewed,
               count(DISTINCT viewed_at::DATE) AS active_days, true AS segment
        FROM lesson_views WHERE user_id IS NOT NULL GROUP BY user_id
    """
    result = segments.learner_segments(spark, data_dir)
    assert_matches_sql(
        result.withColumn("segment", F.col("segment").between(0, 4)),
        expected_sql,
        data_dir,
    )


def test_category_prediction_beats_majority_class_baseline(learned):
    predictions = learned[categories.course_category_prediction].to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert set(predictions.predicted_category) <= set(train.known_category)
    baseline_errors = (test.known_category != train.known_category.mode().min()).sum()
    assert (
        test.known_category != test.predicted_category
    ).sum() <= baseline_errors * 2 / 3


def test_categories_are_learned_from_training_split_only(spark):
    catalog = [
        (1, "Oil", " Art"),
        (2, "SQL", "data"),
        (3, None, "DATA"),
        (3, "", "zoo"),
        (5, "oil", "rigs"),
    ]
    courses = create_df(
        spark,
        [*catalog, (6, None, ""), (7, "x", None), (None, "oil", "data")],
        schemas.COURSES,
    )
    lessons = create_df(
        spark, [(1, 7, "Oil, again", None), (2, None, "SQL", None)], schemas.LESSONS
    )
    expected = [
        (1, "art", "train", "art"),
        (2, "data", "train", "data"),
        (3, "data", "train", "data"),
        (5, "rigs", "test", "art"),
        (6, None, "unlabeled", "data"),
        (7, None, "unlabeled", "art"),
    ]
    assert_rows_equal(categories.predict_categories(courses, lessons), expected)
    untrained_predictions = categories.predict_categories(
        courses.where("course_id = 5"), lessons
    )
    assert_rows_equal(untrained_predictions, [(5, "rigs", "test", None)])


def test_classifier_scores_every_class_without_bias_from_unseen_words(spark):
    labels = create_df(
        spark,
        enumerate(["rare", *["common"] * 30]),
        "course_id bigint, known_category string",
    )
    words = [(0, "intro"), (0, "oil"), (1, "sql"), (50, "intro")]
    words += [(51, word) for word in ["intro", "oil", *"abcdefgh"]]
    predictions = categories.classify_courses(
        create_df(spark, words, "course_id bigint, word string"), labels
    )
    assert_rows_equal(
        predictions.where("course_id >= 50"), [(50, "common"), (51, "common")]
    )


def test_forecast_beats_category_mean_baseline(learned, large_dir):
    daily_mean_sql = """
        SELECT category, count(*) / 351
        FROM (SELECT DISTINCT lesson_id, category FROM lessons JOIN courses USING (course_id))
        JOIN lesson_views USING (lesson_id)
        WHERE viewed_at::DATE BETWEEN '2024-09-01' AND '2025-08-17' AND category IS NOT NULL GROUP BY 1
    """
    means = dict(collect_tuples(run_duckdb_query(daily_mean_sql, large_dir)))
    predictions = learned[forecast.daily_views_forecast].to_pandas()
    assert Counter(predictions.category) == dict.fromkeys(means, 14)
    baseline_error = (
        (predictions.category.map(means) - predictions.actual_views).abs().sum()
    )
    assert (
        predictions.forecast_views - predictions.actual_views
    ).abs().sum() <= 0.8 * baseline_error


def test_forecast_uses_full_history_and_follows_trend(spark):
    start = date(2025, 8, 18)
    dates_by_lag = {lag: start - timedelta(days=lag) for lag in range(1, 351)}
    rows = [("faded", day, 1_000) for lag, day in dates_by_lag.items() if lag > 70]
    rows += [
        (name, day, 1_000 - 10 * ((lag + 6) // 7))
        for lag, day in dates_by_lag.items()
        for name in ("rising", "early")
    ]
    daily_views = create_df(
        spark,
        [*rows, ("early", dates_by_lag[350], 10**5)],
        "category string, view_date date, views bigint",
    )
    mean_forecasts = dict(
        collect_tuples(
            forecast.forecast_daily_views(daily_views, start, 7)
            .groupBy("category")
            .avg("forecast_views")
        )
    )
    assert 0 < mean_forecasts["faded"] < 100
    assert mean_forecasts["rising"] == pytest.approx(1_000) != mean_forecasts["early"]


def test_forecast_does_not_leak_future_data(awkward):
    daily_views = forecast.count_daily_category_views(
        *map(awkward.read, ("lesson_views", "lessons", "courses"))
    )
    start = date(2025, 8, 1)

    def predict(history):
        return {
            (category, day): views
            for category, day, views in collect_tuples(
                forecast.forecast_daily_views(history, start, 3)
            )
        }

    full_data_forecast = predict(daily_views)
    assert full_data_forecast == pytest.approx(
        predict(daily_views.where(F.col("view_date") < start))
    )
    assert min(full_data_forecast.values()) >= 0


def test_detects_planted_communities_despite_hub_course(spark):
    groups = {10: "art", 20: "data", 30: "math"}
    enrollments = [
        (100 * base_id + user, base_id + n)
        for base_id in groups
        for user in range(12)
        for n in range(4)
    ]
    enrollments += [(user, 1) for user, _ in enrollments] + [
        (None, 10),
        (None, 20),
        (1_000, None),
    ]
    catalog = [
        (base_id + n, "", "law" if n == 3 else name)
        for base_id, name in groups.items()
        for n in range(4)
    ]
    result = communities.detect_communities(
        create_df(spark, enrollments, "user_id bigint, course_id bigint"),
        create_df(
            spark,
            [*catalog, *catalog, (99, "", None), (None, "", "art")],
            schemas.COURSES,
        ),
    )
    expected = [
        (id_, id_ // 10 * 10, 4, category, groups[id_ // 10 * 10], 0.75)
        for id_, _, category in catalog
    ]
    assert_rows_equal(result, [*expected, (99, 99, 1, None, None, None)])


def test_sample_communities_mostly_match_categories(learned):
    result = learned[communities.course_communities].to_pandas()
    clustered_courses = result[(result.community_size >= 20) & result.category.notna()]
    assert len(clustered_courses) > 0.75 * len(result)
    assert result.community_size.max() < len(result) / 4
    assert (
        clustered_courses.category == clustered_courses.community_category
    ).mean() > 0.9
