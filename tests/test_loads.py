"""Tests for rerun and failure behavior of staging, star schema and full loads."""

import dataclasses
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from edumart import schemas
from edumart.jobs.core import load_star_schema, remove_duplicates
from edumart.jobs.full_run import run_full_load, warehouse_full_run
from edumart.jobs.text_loads import (
    LoadValidationError,
    append_strictly,
    append_with_quarantine,
)
from edumart.plans.star import view_fact
from edumart.quality.reconciliation import compare_checksums
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer
from tests.samples import SMALL_TABLES, at
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    create_df,
)

# Synthetic accounts, two of them intentionally malformed.
USERS_TEXT_ROWS = [
    (" +1", "Ann", "030", None, None),
    ("two", "Bob", "27.5", None, None),
    ("3", "Cy", None, None, "2025-02-30"),
]


def with_modified_table(source, table_name, transform):
    """Wrap `source` with `transform` applied to one table."""
    modified_df = transform(source.read(table_name))
    return SimpleNamespace(
        read=lambda name: modified_df if name == table_name else source.read(name)
    )


def get_table_versions(layer):
    return {name: layer.table(name).version().number for name in layer.names()}


@pytest.mark.parametrize(
    ("copy", "is_equal"),
    [
        ([(2, "b", "b"), (1, "a", None), (1, "a", None)], True),
        ([(2, "b", "b"), (1, None, "a"), (1, None, "a")], False),
        ([(2, "b", "b"), (2, "b", "b"), (2, "b", "b")], False),
    ],
    ids=["reordered", "value moved into a null", "pair of copies swapped"],
)
def test_checksums_ignore_row_order_and_detect_data_changes(spark, copy, is_equal):
    source_df = create_df(
        spark, [(1, "a", None), (1, "a", None), (2, "b", "b")], schemas.COURSES
    )
    assert_rows_equal(
        compare_checksums(create_df(spark, copy, schemas.COURSES), source_df),
        [(3, 3, is_equal)],
    )


def test_full_load_writes_nothing_if_source_or_layer_is_unreachable(
    spark, small, warehouse
):
    with pytest.raises(AnalysisException):
        run_full_load(
            small, warehouse, "first", {"users": "users", "payments": "payments"}
        )
    assert not Path(warehouse.staging.folder.path).parent.exists()
    with pytest.raises(OSError, match="cannot reach"):
        run_full_load(
            small,
            dataclasses.replace(warehouse, mart=Layer(spark, "nosuch://host/mart")),
            "first",
        )
    assert warehouse.staging.names() == []


def test_invalid_value_fails_table_load_and_skips_downstream_layers(small, warehouse):
    source = with_modified_table(
        small, "users", lambda df: df.withColumn("age", F.lit("old"))
    )
    with pytest.raises(Exception, match="age is not a valid int: old"):
        run_full_load(source, warehouse, "first")
    assert warehouse.core.names() == ["dim_course", "dim_lesson"]
    assert warehouse.mart.names() == []


def test_view_fact_ignores_invalid_values_in_unmatched_rows(spark, small):
    views = [("guest", 555, "never"), ("1", 101, "2025-06-01")]
    fact_df = view_fact(
        create_df(spark, views, schemas.INPUT_TABLES["lesson_views_text"]),
        small.read("lessons"),
    )
    assert_rows_equal(fact_df, [(1, 101, 10, at("2025-06-01"))])


def test_deduplication_and_overwrite_both_undo_duplicate_load(small, warehouse):
    core = warehouse.core
    load_star_schema(small, core)
    load_star_schema(small, core)
    deduplicated_counts = {
        row.table_name: row.rows_after for row in remove_duplicates(core).collect()
    }
    assert [deduplicated_counts[name] for name in schemas.STAR_TABLES] == [
        5,
        3,
        5,
        9,
        10,
    ]
    load_star_schema(small, core, replace=True)
    assert [core.read(name).count() for name in schemas.STAR_TABLES] == [5, 3, 5, 9, 11]


def test_strict_load_rejects_entire_batch_with_invalid_rows(spark, small, layer):
    append_strictly(layer, "dim_user", small.read("users"))
    with pytest.raises(LoadValidationError, match="2 of 3 rows"):
        append_strictly(
            layer,
            "dim_user",
            create_df(spark, USERS_TEXT_ROWS, schemas.INPUT_TABLES["users_text"]),
        )
    assert_rows_equal(layer.read("dim_user"), SMALL_TABLES["users"])


def test_quarantine_preserves_raw_values_and_is_idempotent(spark, layer):
    batch_df = create_df(spark, USERS_TEXT_ROWS, schemas.INPUT_TABLES["users_text"])
    for _ in range(2):
        append_with_quarantine(layer, "dim_user", batch_df, Load("monday"))
    assert_rows_equal(layer.read("dim_user"), [(1, "Ann", 30, None, None)])
    quarantined_rows = [
        (*USERS_TEXT_ROWS[1], "user_id,age"),
        (*USERS_TEXT_ROWS[2], "registration_date"),
    ]
    assert_rows_equal(layer.read("dim_user_quarantine"), quarantined_rows)
