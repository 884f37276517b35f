"""Warehouse lifecycle tests: catalog registration, rebuilds, erasure, replays, incremental loads and cleanup.

The malformed values and accounts are synthetic.
"""

import dataclasses
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edumart import schemas
from edumart.cli import main
from edumart.functions.spellings import normalize_to_iso
from edumart.jobs.cleanup import clean_warehouse, warehouse_cleanup
from edumart.jobs.core import load_star_schema
from edumart.jobs.erasure import erase_accounts
from edumart.jobs.exports import export_pages
from edumart.jobs.full_run import run_full_load, warehouse_full_run
from edumart.jobs.incremental_run import warehouse_incremental_run
from edumart.jobs.marts import INACTIVE_USERS, create_marts, refresh
from edumart.jobs.registration import register_warehouse
from edumart.jobs.text_loads import (
    append_strictly,
    append_with_quarantine,
    replay_quarantine,
)
from edumart.jobs.view_loads import PendingViewLoader, new_views
from edumart.plans.star import VIEW_FACT
from edumart.storage.changes import build_tombstones
from edumart.storage.sql_names import RETAINED_CATALOG_VERSIONS
from edumart.storage.versions import Load
from tests.samples import at
from tests.support import CrashingLayer, assert_rows_equal, create_df

USERS_TEXT_SCHEMA = schemas.INPUT_TABLES["users_text"]


def test_catalog_stays_in_sync_across_write_operations(spark, small, warehouse):
    core, marts = warehouse.core, warehouse.mart
    load_star_schema(small, core, by_day=True)
    create_marts(core, marts, [INACTIVE_USERS])
    catalog_names = register_warehouse(warehouse, {"core": "star", "mart": "reporting"})
    assert refresh(core, marts, only_stale=True) == []
    initial_df = spark.table("reporting.inactive_users_summary")

    core.table(VIEW_FACT).append(
        create_df(spark, [(3, 103, 10, at("2025-07-01"))], schemas.FACT_LESSON_VIEWS)
    )
    core.table("dim_user").upsert(
        build_tombstones(create_df(spark, [(1,), (2,)], "user_id bigint")), ["user_id"]
    )
    core.table("dim_user").upsert(
        create_df(spark, [(2, "Bo"), (None, "")], "user_id bigint, name string"),
        ["user_id"],
    )
    for _ in range(2):
        refresh(core, marts)
    for table, catalog_name in catalog_names.items():
        assert_rows_equal(
            spark.sql(f"SELECT * FROM {catalog_name}"), warehouse.read(table)
        )
    assert (
        initial_df.count(),
        spark.table("reporting.inactive_users_summary").count(),
    ) == (2, 1)
    assert len(spark.catalog.listTables("reporting")) == 1 + RETAINED_CATALOG_VERSIONS

    core.table(VIEW_FACT).replace(core.read(VIEW_FACT).limit(0))
    marts.table(INACTIVE_USERS.name).drop()
    assert (
        spark.table("star.fact_lesson_views").collect()
        == spark.catalog.listTables("reporting")
        == []
    )


def test_batch_can_be_reloaded_after_rebuild_but_not_after_compaction(small, layer):
    def load_batch():
        return append_strictly(layer, "dim_user", small.read("users"), Load("more"))

    assert load_batch() == 5
    layer.table("dim_user").compact()
    assert load_batch() == 0
    load_star_schema(small, layer, ["dim_user"], replace=True)
    assert (load_batch(), layer.read("dim_user").count()) == (5, 10)


def test_retry_and_replay_do_not_restore_erased_account(spark, small, layer):
    loader = PendingViewLoader(layer)
    loader.load(small.read("lesson_views"), small.read("lessons"), Load("views"))
    users_df = create_df(
        spark,
        [(raw_id, "Eli", "22", None, "01.04.2025") for raw_id in (" +05", "6")],
        USERS_TEXT_SCHEMA,
    )
    append_with_quarantine(layer, "dim_user", users_df, Load("text"))

    erase_accounts(layer, create_df(spark, [(5,)], "user_id bigint"))
    loader.retry(create_df(spark, [(555, 10, "Late", None)], schemas.LESSONS))
    replay_quarantine(layer, "dim_user", ["DD.MM.YYYY"])
    assert layer.read(VIEW_FACT).filter("user_id = 5").isEmpty()
    assert_rows_equal(layer.read("dim_user").select("user_id"), [(6,)])


def test_normalize_to_iso_requires_exact_format_and_valid_timestamp(spark):
    normalized = {
        " 13.09.2025 ": "2025-09-13 00:00:00",
        "01/02/2025 23:59": "2025-02-01 23:59:00",
        "12.31.0001": "0001-12-31 00:00:00",
    }
    unchanged = [None, "2025-09-13", "3.09.2025", "13x09x2025", "13.09.2025\n"]
    unchanged += ["30.02.2025", "01.01.0000", "01/02/2025 24:00"]
    df = create_df(
        spark, [(text,) for text in [*normalized, *unchanged]], "text string"
    )
    actual_df = df.select(
        "text",
        normalize_to_iso(
            F.col("text"), ["DD.MM.YYYY", "MM.DD.YYYY", "DD/MM/YYYY HH:MM"]
        ),
    )
    assert_rows_equal(actual_df, [*normalized.items(), *zip(unchanged, unchanged)])
    with pytest.raises(ValueError, match="must have YYYY"):
        normalize_to_iso(F.col("text"), ["DD.MM"])


def test_quarantine_replay_moves_rows_exactly_once_despite_crashes(
    spark, warehouse, tmp_path
):
    core = warehouse.core
    rows = [("1", "Ann", "20", None, "13.09.2025")] * 2 + [
        ("2", "Bob", "old", None, " 14.09.2025")
    ]
    append_with_quarantine(
        core, "dim_user", create_df(spark, rows, USERS_TEXT_SCHEMA), Load("text")
    )
    assert main(["replay", "dim_user", "--warehouse", str(tmp_path / "warehouse")]) == 0
    assert core.read("dim_user").isEmpty()

    for _ in range(3):
        with pytest.raises(RuntimeError, match="stop"):
            replay_quarantine(
                CrashingLayer(spark, core.folder.path), "dim_user", ["DD.MM.YYYY"]
            )
    assert_rows_equal(
        replay_quarantine(core, "dim_user", ["DD.MM.YYYY"]).select("status"),
        [("quarantined",)],
    )
    assert_rows_equal(
        core.read("dim_user"), [(1, "Ann", 20, None, date(2025, 9, 13))] * 2
    )
    assert_rows_equal(core.read("dim_user_quarantine"), [(*rows[2], "age")])


def test_incremental_batch_prunes_fact_partitions_after_full_load(
    spark, small, warehouse
):
    run_full_load(small, warehouse, "first")
    views = [(1, 102, at("2025-06-03 12:00")), (1, 102, at("2025-06-03 13:00"))]
    new_views_df = new_views(
        warehouse.core.table(VIEW_FACT), create_df(spark, views, schemas.LESSON_VIEWS)
    )
    assert {Path(file).parent.name for file in new_views_df.inputFiles()} == {
        "stored_period=20250603"
    }
    assert_rows_equal(new_views_df, views[1:])


def test_cleanup_deletes_only_expired_directories_written_by_current_process(
    small, warehouse
):
    table = warehouse.staging.table("users")
    table.replace(small.read("users"))
    (old_dir,) = Path(table.folder.path).glob("rows-*")
    other_process_dir = shutil.copytree(
        old_dir, old_dir.with_name("rows-of-another-process")
    )
    time_before_replace = datetime.now(UTC) - timedelta(milliseconds=20)
    table.replace(small.read("users"))
    assert table.retired_folders()[str(old_dir)] >= time_before_replace

    assert clean_warehouse(warehouse, timedelta(hours=1)) == {"staging.users": 0}
    assert clean_warehouse(warehouse, timedelta(0))["staging.users"] > 0
    assert clean_warehouse(warehouse, timedelta(0)) == {"staging.users": 0}
    assert list(table.retired_folders()) == [str(other_process_dir)]
    assert_rows_equal(table.read(), small.read("users"))


def test_export_leaves_no_temporary_files(spark, small, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    export_pages(small.read("users"), str(tmp_path / "pages"))
    assert set(checkpoint_dir.iterdir()) == paths_before
