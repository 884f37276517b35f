"""End-to-end CLI tests that invoke commands as a scheduler would."""

import uuid
from pathlib import Path

import pytest
from edumart.cli import main
from edumart.jobs import accounts, view_loads
from edumart.jobs.core import load_star_schema
from edumart.plain_sql import plain_sql
from edumart.reports.learners import study_streaks
from edumart.storage.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows_equal, collect_tuples


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a helper that runs a command against the test warehouse and asserts its exit `status`."""

    def run_command(*args, status=0):
        assert (
            main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])
            == status
        )

    return run_command


def test_add_placeholders_is_idempotent_and_shows_in_refresh_preview(
    spark, run, warehouse, small, tmp_path
):
    load_star_schema(small, warehouse.core)
    run("define-mart", "completion", "--key", "user_id", "--plan", "course_completion")
    for _ in range(2):
        run("add-placeholders")
    assert_rows_equal(
        warehouse.read("core.dim_user").filter("name IS NULL").select("user_id"),
        [(7,), (8,)],
    )
    run("preview-refresh", "completion", "--output", tmp_path / "preview")
    changes_df = spark.read.parquet(str(tmp_path / "preview")).select(
        "user_id", "course_id", "current_copies"
    )
    assert_rows_equal(changes_df, [(None, 10, 0), (7, 10, 1), (8, 10, 1), (2, 99, 1)])


def test_applies_incremental_batches_to_loaded_warehouse(run, warehouse, awkward_dir):
    source_args = ["--source", awkward_dir]
    run("stage", *source_args)
    run("load-core", "--by-day")
    run("reload-days", "2025-08-01", "2025-08-31")
    run("load-new-views", "--load-number", 2, *source_args)
    fact_df = warehouse.read("core.fact_lesson_views").fillna({"load_number": 1})
    assert_matches_sql(
        fact_df, plain_sql(view_loads.fact_views_incremental_load), awkward_dir
    )
    run("merge-users", *source_args)
    run("compact", "core.dim_user")
    assert_matches_sql(
        warehouse.read("core.dim_user"),
        plain_sql(accounts.dim_user_upsert),
        awkward_dir,
    )


def test_load_retry_erase_and_deduplicate_commands_change_fact_row_count(
    run, warehouse, awkward_dir
):
    source_args = ["--source", awkward_dir]
    row_count_deltas = []
    append_args = [
        "append",
        "fact_lesson_views",
        "--table",
        "lesson_views_text",
        "--run-id",
        "text",
        *source_args,
    ]
    run("stage", *source_args)
    run("load-core")
    run(*append_args, status=1)
    for args in (
        [*append_args, "--quarantine"],
        ["load-or-hold-views", "--run-id", "next", *source_args],
        ["merge-copy", "dim_lesson", "--table", "lessons_next", *source_args],
        ["retry-held-views"],
        ["erase-closed", *source_args],
        ["remove-duplicates"],
    ):
        count_before = warehouse.read("core.fact_lesson_views").count()
        run(*args)
        row_count_deltas.append(
            warehouse.read("core.fact_lesson_views").count() - count_before
        )
    assert [(delta > 0) - (delta < 0) for delta in row_count_deltas] == [
        1,
        1,
        0,
        1,
        -1,
        -1,
    ]


def test_sql_mart_can_be_defined_queried_and_dropped(
    spark, run, warehouse, small_dir, tmp_path, capsys
):
    (tmp_path / "sizes.sql").write_text(
        "SELECT course_id, count(*) AS lessons FROM {dim_lesson} GROUP BY 1"
    )
    run("stage", "--source", small_dir)
    run("load-core")
    run("define-mart", "sizes", "--key", "course_id", "--sql", tmp_path / "sizes.sql")
    sql = "SELECT title, lessons FROM {mart.sizes} JOIN {core.dim_course} USING (course_id)"
    run("sql", sql, "--output", tmp_path / "result")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), [("SQL", 3), ("Spark", 1)]
    )
    run(
        "register",
        *(f"--database={layer}=sizes_{layer}" for layer in warehouse.layers()),
    )
    assert spark.table("sizes_mart.sizes").count() == 3
    run("drop", "mart.sizes")
    run("retired")
    assert "/mart/sizes/rows-" in capsys.readouterr().out
    assert warehouse.mart.names() == []


def test_export_round_trips_through_staging(
    spark, run, warehouse, awkward, awkward_dir, tmp_path
):
    run("stage", "--source", awkward_dir, "--map", "users=users")
    run("export", "staging.users", "--format", "csv", "--to", tmp_path / "text")
    run(
        "stage",
        "--source",
        tmp_path / "text",
        "--source-format",
        "csv",
        "--map",
        "users=again",
    )
    assert_rows_equal(warehouse.read("staging.again"), awkward.read("users"))
    run("export", "staging.users", "--to", tmp_path / "pages", "--page-rows", 50)
    run("export", "staging.users", "--to", tmp_path / "pages", status=1)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "pages")).drop("position", "page"),
        awkward.read("users"),
    )


# Maps each stream to its target table and the query that defines the expected contents.
STREAM_CASES = {
    "view-fact": ("core.fact_lesson_views", "stream_fact_lesson_views"),
    "distinct-views": ("staging.distinct_lesson_views", "stream_view_dedup"),
    "user-changes": ("core.dim_user", "stream_user_upsert"),
    "lesson-popularity": ("mart.lesson_popularity_summary", "stream_lesson_popularity"),
    "inactive-users": ("mart.inactive_users_summary", "stream_inactive_users"),
    "course-completion": ("mart.course_completion_rate", "stream_course_completion"),
    "hourly-views": ("mart.hourly_course_views", "stream_hourly_course_views"),
    "sessions": ("mart.study_sessions", "stream_study_sessions"),
    "activation": ("mart.enrollment_activation", "stream_enrollment_activation"),
}


@pytest.mark.parametrize(
    "name", ["lesson-popularity", "inactive-users", "course-completion"]
)
def test_stream_continues_from_full_load(
    side_by_side, spark, awkward_dir, tmp_path, name
):
    def check_stream(name):
        root = tmp_path / name
        path_args = ["--source", awkward_dir, "--warehouse", str(root)]
        warehouse = Warehouse.at(spark, str(root))
        assert main(["run", "--run-id", "first", *path_args]) == 0
        for stream in (name, "view-fact"):
            checkpoint_args = ["--checkpoint", str(root / stream)]
            assert (
                main(
                    [
                        "stream",
                        stream,
                        "--views",
                        "lesson_views_next",
                        *checkpoint_args,
                        *path_args,
                    ]
                )
                == 0
            )
        streamed_rows = collect_tuples(warehouse.read(STREAM_CASES[name][0]))
        assert main(["refresh-marts", *path_args[2:]]) == 0
        assert_rows_equal(warehouse.read(STREAM_CASES[name][0]), streamed_rows)

    side_by_side(check_stream)


def test_documented_query_list_is_up_to_date(capsys):
    assert main(["queries"]) == 0
    docs_path = Path(__file__).parent.parent / "docs" / "queries.md"
    assert capsys.readouterr().out == docs_path.read_text(encoding="utf-8")


def test_query_parses_parameters_from_strings(spark, small_dir, tmp_path):
    query_args = [
        "query",
        "lapsed_learners",
        "--source",
        small_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    assert main([*query_args, "--set", "day=2025-07-05"]) == 1
    assert main([*query_args, "--set", "today=2025-07-05"]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("user_id", "idle_days"),
        [(1, 32)],
    )


def test_runs_builtin_query_by_name(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "study_streaks",
                "--source",
                small_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        plain_sql(study_streaks),
        small_dir,
    )


def test_failures_are_logged_and_exit_nonzero(run, small_dir, tmp_path, caplog):
    run("check", "--source", tmp_path / "nowhere", status=1)
    run("refresh-marts", "sales", status=1)
    assert main(["query", "sales", "--source", small_dir]) == 1
    assert "there is no mart named sales" in caplog.text
    assert "there is no query named sales" in caplog.text
