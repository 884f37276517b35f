"""Tests that mart builds limit the number and width of shuffled rows."""

from edumart.jobs.marts import COURSE_COMPLETION, create_marts, publish_mart
from edumart.plans.marts import (
    inactive_users,
    inactive_users_from_activity,
    user_activity,
)
from edumart.storage.layout import ByHash
from tests.support import assert_rows_equal, get_shuffle_write_bytes, collect_tuples


def users(spark, count):
    attribute_exprs = (
        "'learner' AS name",
        "'address' AS email",
        "30 AS age",
        "DATE '2025-01-01' AS registration_date",
    )
    return spark.range(-count, count).selectExpr("id AS user_id", *attribute_exprs)


def test_viewers_repeated_across_partitions_are_not_shuffled_individually(spark):
    accounts = users(spark, 200)
    num_partitions = 8
    num_viewers = 50_000
    enrollments = spark.range(-400, 400).selectExpr("nullif(id DIV 2, 5) AS user_id")
    views = spark.range(0, num_partitions * num_viewers, 1, num_partitions).selectExpr(
        f"nullif(id % {num_viewers} * 2 - 101, 7) AS user_id"
    )
    expected = collect_tuples(
        inactive_users_from_activity(accounts, user_activity(enrollments, views))
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert_rows_equal(inactive_users(accounts, enrollments, views), expected)
    assert (
        expected
        and get_shuffle_write_bytes(spark) - bytes_before < num_partitions * num_viewers
    )


def test_completion_mart_is_bucketed_without_shuffling_titles(spark, warehouse):
    title_expr = "array_join(transform(sequence(0, 9), part -> md5(string(id * 10 + part))), '') AS title"
    courses = spark.range(500).selectExpr(
        "id AS course_id", "id AS lesson_id", title_expr
    )
    facts = spark.range(10_000).selectExpr(
        "id DIV 10 AS user_id", "id % 500 AS course_id", "id % 500 AS lesson_id"
    )
    for name, df in zip(
        COURSE_COMPLETION.inputs(), [users(spark, 990), courses, courses, facts, facts]
    ):
        warehouse.core.table(name).rebuild(df)

    bytes_before = get_shuffle_write_bytes(spark)
    expected = collect_tuples(
        publish_mart(
            warehouse.mart, COURSE_COMPLETION, COURSE_COMPLETION.rows(warehouse.core)
        ).read()
    )
    bytes_with_titles = get_shuffle_write_bytes(spark) - bytes_before
    create_marts(warehouse.core, warehouse.mart, [COURSE_COMPLETION])
    assert (
        get_shuffle_write_bytes(spark) - bytes_before - bytes_with_titles
        < bytes_with_titles / 2
    )

    table = warehouse.mart.table(COURSE_COMPLETION.name)
    assert_rows_equal(table.read(), expected)
    assert (
        table.version().layout == ByHash(["user_id"], 8)
        and len(table.read().inputFiles()) == 8
    )
