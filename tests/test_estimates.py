"""Test approximate queries against exact results on the largest sample and on edge-case data."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from edumart.catalog import discover_queries
from edumart.reports import estimates
from edumart.session import run_concurrently
from tests.support import run_duckdb_query, collect_tuples


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_dir):
    return str(sample_data / "sf0.1") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run every approximate query and return the result rows keyed by query."""
    queries = [
        query
        for query in discover_queries().values()
        if query.__module__ == estimates.__name__
    ]
    return run_concurrently(
        spark, lambda query: collect_tuples(query(spark, data_dir)), queries
    )


def index_by_key(rows, num_key_cols):
    rows_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_exact_results(sql, data_dir, num_key_cols):
    return index_by_key(collect_tuples(run_duckdb_query(sql, data_dir)), num_key_cols)


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key][-1] - exact[key][-1]), exact[key][-1]) for key in exact
    ]
    assert all(error <= max(2, 0.05 * count) for error, count in errors)
    assert all(error == 0 for error, count in errors if count == 0)


def test_approx_lesson_viewers_within_tolerance(results, data_dir):
    sql = """
        SELECT lesson_id, count(v.lesson_id), count(DISTINCT user_id)
        FROM (SELECT DISTINCT lesson_id FROM lessons WHERE lesson_id IS NOT NULL)
        LEFT JOIN lesson_views v USING (lesson_id) GROUP BY 1
    """
    exact = query_exact_results(sql, data_dir, 1)
    estimated = index_by_key(results[estimates.approx_lesson_viewers], 1)
    assert_close_counts(estimated, exact)
    assert all(estimated[key][0] == exact[key][0] for key in exact)


def test_approx_course_reach_within_tolerance(results, data_dir):
    sql = """
        SELECT course_id, if(month IS NULL, 'all', 'month'), month, count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('month', viewed_at)::DATE AS month FROM lesson_views)
        JOIN lessons USING (lesson_id)
        WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL AND course_id IS NOT NULL
        GROUP BY course_id, ROLLUP (month)
    """
    estimated = index_by_key(results[estimates.approx_course_reach], 3)
    assert_close_counts(estimated, query_exact_results(sql, data_dir, 3))


def test_approx_view_gap_percentiles_within_tolerance(results, data_dir):
    sql = """
        SELECT date_trunc('month', viewed_at)::DATE, list_sort(list(micros // 1000000))
        FROM (
            SELECT viewed_at, epoch_us(viewed_at) - epoch_us(lag(viewed_at) OVER own) AS micros
            FROM (SELECT DISTINCT user_id, viewed_at FROM lesson_views WHERE user_id IS NOT NULL)
            WINDOW own AS (PARTITION BY user_id ORDER BY viewed_at)
        )
        WHERE micros IS NOT NULL GROUP BY 1
    """
    exact = query_exact_results(sql, data_dir, 1)
    estimated = index_by_key(results[estimates.approx_view_gap_percentiles], 2)
    assert set(estimated) == {
        (month, percentile) for (month,) in exact for percentile in (25, 50, 75, 90, 99)
    }
    for (month, percentile), (count, gap) in estimated.items():
        (gaps,) = exact[month,]
        assert count == len(gaps) and gap in gaps
        assert 100 * bisect_left(gaps, gap) <= (percentile + 0.5) * count
        assert 100 * bisect_right(gaps, gap) >= (percentile - 0.5) * count


def test_approx_heavy_keys_within_tolerance(results, data_dir):
    sql = """
        SELECT name, value, count(*), (SELECT count(*) FROM lesson_views)
        FROM (UNPIVOT lesson_views ON user_id, lesson_id) GROUP BY 1, 2
    """
    exact = query_exact_results(sql, data_dir, 2)
    estimated = index_by_key(results[estimates.approx_heavy_keys], 2)
    assert {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    } <= set(estimated)
    for key, (estimate,) in estimated.items():
        count, total = exact[key]
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total


def test_approx_category_overlap_within_tolerance(results, data_dir):
    sql = """
        SELECT category, list(DISTINCT user_id)
        FROM lesson_views JOIN lessons USING (lesson_id) JOIN courses USING (course_id)
        WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY 1
    """
    audiences = {
        category: set(users)
        for category, users in collect_tuples(run_duckdb_query(sql, data_dir))
    }
    estimated = index_by_key(results[estimates.approx_category_overlap], 2)
    assert set(estimated) == set(combinations(sorted(audiences), 2))
    for (a, b), (approx_union, approx_overlap) in estimated.items():
        union = len(audiences[a] | audiences[b])
        assert 0 <= approx_overlap <= approx_union
        assert max(
            abs(approx_union - union),
            abs(approx_overlap - len(audiences[a] & audiences[b])),
        ) <= max(3, 0.08 * union)
