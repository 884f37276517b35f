"""Tests for the three marts against hand-computed results, and for the stored mart lifecycle."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import strategies as st

from edumart import schemas
from edumart.jobs import mart_runs
from edumart.jobs.core import append_views, load_star_schema
from edumart.jobs.marts import (
    INACTIVE_USERS,
    LESSON_POPULARITY,
    STANDARD_MARTS,
    Mart,
    find_changed_inputs,
    create_marts,
    default_buckets,
    refresh,
    read_mart_definition,
)
from edumart.storage.table import TableNotFoundError
from edumart.storage.warehouse import Warehouse
from tests.samples import at
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_tuples,
)

EXPECTED_POPULARITY = [
    (101, "Select", 10, "SQL", 4, 3, at("2025-06-01 10:00"), at("2025-06-07 06:00")),
    (102, "Join", 10, "SQL", 3, 2, at("2025-06-03 12:00"), at("2025-06-09 04:00")),
    (103, "Group", 10, "SQL", 1, 0, None, None),
    (201, "Frames", 20, "Spark", 2, 2, at("2025-06-05 08:00"), at("2025-06-05 08:00")),
    (901, "Stray", None, None, 1, 0, None, None),
]
EXPECTED_INACTIVE_USERS = [
    (3, "Chen", None, None, date(2025, 3, 5), 3),
    (5, "Eli", "eli@example.com", 22, date(2025, 4, 1), 1),
]
EXPECTED_COMPLETION = [
    (1, "Анна", 10, "SQL", 3, 2, Decimal("0.67")),
    (1, "Анна", 20, "Spark", 1, 1, Decimal("1.00")),
    (2, "Boris", 10, "SQL", 3, 1, Decimal("0.33")),
    (3, "Chen", 10, "SQL", 3, 0, Decimal("0.00")),
    (5, "Eli", 20, "Spark", 1, 0, Decimal("0.00")),
    (None, None, 10, "SQL", 3, 2, Decimal("0.67")),
]


@pytest.fixture
def loaded(small, warehouse):
    load_star_schema(small, warehouse.core)
    return warehouse


def make_inactive_user_view(spark):
    return create_df(spark, [(3, 103, at("2025-07-01"))], schemas.LESSON_VIEWS)


def test_marts_after_initial_load_and_duplicate_append(small, loaded):
    create_marts(loaded.core, loaded.mart)
    assert_rows_equal(
        loaded.read("mart.lesson_popularity_summary"), EXPECTED_POPULARITY
    )
    assert_rows_equal(
        loaded.read("mart.inactive_users_summary"), EXPECTED_INACTIVE_USERS
    )
    assert_rows_equal(loaded.read("mart.course_completion_rate"), EXPECTED_COMPLETION)

    load_star_schema(small, loaded.core)
    refresh(loaded.core, loaded.mart)
    assert [loaded.core.read(name).count() for name in schemas.STAR_TABLES] == [
        10,
        6,
        10,
        27,
        22,
    ]
    popularity, inactive, completion = (
        loaded.mart.read(mart.name) for mart in STANDARD_MARTS
    )
    expected_views = [(101, 48), (102, 36), (103, 4), (201, 24), (901, 2)]
    assert_rows_equal(popularity.select("lesson_id", "total_views"), expected_views)
    assert_rows_equal(
        inactive.select("user_id", "enrollments_count"), [(3, 12), (5, 4)]
    )
    expected_rates = ["0.33", "0.50", "0.17", "0.00", "0.00", "0.33"]
    assert_rows_equal(
        completion.select("completion_rate"),
        [(Decimal(rate),) for rate in expected_rates],
    )


ID_STRATEGY = st.sampled_from([None, -1, 0, 1, 63, 64])
TEXT_STRATEGY = st.sampled_from([None, "", "a"])
TIMESTAMP_STRATEGY = st.sampled_from([None, at("2025-01-01"), at("2025-01-02")])


def tables(*columns, size):
    return st.lists(st.tuples(*columns), min_size=size, max_size=2 * size)


def test_mart_is_stale_until_refreshed(spark, loaded):
    name = INACTIVE_USERS.name
    create_marts(loaded.core, loaded.mart, [INACTIVE_USERS])
    assert refresh(loaded.core, loaded.mart, only_stale=True) == []

    append_views(loaded.core, make_inactive_user_view(spark))
    assert find_changed_inputs(loaded.core, loaded.mart, name) == ["fact_lesson_views"]
    assert_rows_equal(loaded.mart.read(name), EXPECTED_INACTIVE_USERS)
    assert refresh(loaded.core, loaded.mart, only_stale=True) == [name]
    assert_rows_equal(loaded.mart.read(name), EXPECTED_INACTIVE_USERS[1:])


def test_refreshing_unknown_mart_fails_before_modifying_others(loaded):
    with pytest.raises(TableNotFoundError):
        refresh(loaded.core, loaded.mart)
    create_marts(loaded.core, loaded.mart, [INACTIVE_USERS])
    with pytest.raises(TableNotFoundError, match="no mart named sales"):
        refresh(loaded.core, loaded.mart, [INACTIVE_USERS.name, "sales"])
    assert loaded.mart.table(INACTIVE_USERS.name).version().number == 1


def test_no_mart_is_built_when_star_table_is_missing(small, warehouse):
    load_star_schema(small, warehouse.core, LESSON_POPULARITY.inputs())
    with pytest.raises(TableNotFoundError):
        create_marts(warehouse.core, warehouse.mart)
    assert warehouse.mart.names() == []


def test_new_definition_replaces_old_and_survives_failed_refresh(spark, loaded):
    name = INACTIVE_USERS.name
    sql = "SELECT DISTINCT 6 DIV (user_id - 3) AS n, '{x}' AS text FROM {fact_lesson_views} WHERE user_id < 4"
    create_marts(loaded.core, loaded.mart, [INACTIVE_USERS])
    create_marts(
        loaded.core,
        loaded.mart,
        [Mart(name, "n", sql=sql, buckets=2), LESSON_POPULARITY],
    )

    append_views(loaded.core, make_inactive_user_view(spark))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        refresh(loaded.core, loaded.mart)
    assert_rows_equal(loaded.mart.read(name), [(-3, "{x}"), (-6, "{x}")])
    assert read_mart_definition(loaded.mart, name) == Mart(
        name, "n", sql=sql, buckets=2
    )
    assert find_changed_inputs(loaded.core, loaded.mart, LESSON_POPULARITY.name) == []


@pytest.mark.parametrize(
    "definition", [{}, {"plan": "sales"}, {"plan": "inactive_users", "sql": "SELECT 1"}]
)
def test_mart_requires_exactly_one_valid_definition(definition):
    with pytest.raises(ValueError, match="either SQL or one of the plans"):
        Mart("name", "key", **definition)


def test_refresh_preserves_bucket_count(spark, loaded, tmp_path):
    create_marts(loaded.core, loaded.mart, [INACTIVE_USERS])
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    reopened_warehouse = Warehouse.at(session, str(tmp_path / "warehouse"))
    refresh(reopened_warehouse.core, reopened_warehouse.mart)
    assert (
        reopened_warehouse.mart.table(INACTIVE_USERS.name).version().layout.buckets == 8
    )


@pytest.mark.parametrize(("rows", "buckets"), [(10, 8), (10**9, 64), (10**13, 1_000)])
def test_default_bucket_count_scales_with_largest_input(spark, rows, buckets):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    assert (
        default_buckets(session.range(rows).join(session.range(1_000), "id")) == buckets
    )


def test_marts_with_same_bucket_key_join_without_shuffle(adverse_spark, small_dir):
    assert "Exchange" not in get_executed_plan(
        mart_runs.courses_of_inactive_users(adverse_spark, small_dir)
    )
