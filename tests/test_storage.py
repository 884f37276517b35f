"""Tests for table storage: atomic writes, idempotent loads, partitioning and bucketing."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from edumart import schemas
from edumart.operators.frames import union_all
from edumart.storage.changes import build_tombstones
from edumart.storage.layout import ByHash, ByPeriod, Layout, get_file_bucket_id
from edumart.storage.scratch import Scratch, create_scratch_folder
from edumart.storage.table import MAX_CHANGE_SETS, TableNotFoundError
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer
from tests.samples import at
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    get_executed_plan,
    with_failing_row,
    create_df,
)

EVENTS_SCHEMA = schemas.columns(id=schemas.ID, time=schemas.TIMESTAMP)
JULY = at("2025-07-31 23:59:59.999999")
AUGUST_1 = at("2025-08-01")
AUGUST_2 = at("2025-08-02 12:00")
ROWS = [(1, JULY), (2, AUGUST_1), (2, AUGUST_1), (3, AUGUST_2), (None, None)]
LAYOUTS = [
    Layout(),
    ByPeriod("time", "day"),
    ByPeriod("time", "month"),
    ByHash(["id"], 4),
]


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, rows, EVENTS_SCHEMA)


@pytest.mark.parametrize("layout", LAYOUTS, ids=str)
def test_appends_and_overwrites_are_visible_to_other_readers(layer, events, layout):
    table = layer.table("events", EVENTS_SCHEMA, layout)
    assert_rows_equal(table.read(), [])
    table.append(events(*ROWS))
    table.append(events((4, JULY)).select("time", "id"))
    snapshot_df = layer.read("events")
    table.replace(events((5, AUGUST_2)))
    assert_rows_equal(snapshot_df, [*ROWS, (4, JULY)])
    assert_rows_equal(layer.read("events"), [(5, AUGUST_2)])
    assert layer.table("events").version().layout == layout


@pytest.mark.parametrize("layout", LAYOUTS, ids=str)
def test_failed_write_leaves_table_unchanged(layer, events, layout):
    table = layer.table("events", EVENTS_SCHEMA, layout)
    failing_df = with_failing_row(events((9, JULY)))
    load = Load("second")
    table.append(events(*ROWS))
    for write in (
        table.append,
        table.replace,
        lambda df, load: table.upsert(df, ["id"], load),
    ):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            write(failing_df, load)
    assert_rows_equal(layer.read("events"), ROWS)
    assert not table.has_taken(load)


def test_loads_are_idempotent_and_latest_load_is_readable(layer, events):
    for sequence, row in [(0, ROWS[0]), (1, ROWS[1]), (1, ROWS[3]), (0, ROWS[4])]:
        layer.table("events", EVENTS_SCHEMA).append(
            events(row), Load("stream", sequence)
        )
    table = layer.table("events")
    assert_rows_equal(table.read(), ROWS[:2])
    assert_rows_equal(table.written_by(Load("stream", 1)), [ROWS[1]])
    with pytest.raises(LookupError):
        table.written_by(Load("stream", 0))


def test_append_rejects_unknown_columns_and_fills_missing_columns_with_null(
    layer, events
):
    table = layer.table("events", EVENTS_SCHEMA)
    table.append(events((1, JULY)).select("id"))
    with pytest.raises(ValueError, match="no column place"):
        table.append(events((2, JULY)).withColumn("place", F.lit("here")))
    table.add_columns(place=schemas.TEXT)
    table.append(events((2, JULY)).withColumn("place", F.lit("here")))
    assert_rows_equal(table.read(), [(1, None, None), (2, JULY, "here")])


def test_replace_days_overwrites_only_partitions_in_range(layer, events):
    table = layer.table("events", EVENTS_SCHEMA, ByPeriod("time", "day"))
    table.append(events(*ROWS))
    original_files = set(table.read().inputFiles())
    table.replace_days(
        events((7, AUGUST_1), (8, JULY), (9, None)), date(2025, 8, 1), date(2025, 8, 2)
    )
    assert_rows_equal(table.read(), [(1, JULY), (7, AUGUST_1), (None, None)])
    assert len(original_files & set(table.read().inputFiles())) == 2
    assert [path[-8:] for path in table.retired_folders()] == ["20250801", "20250802"]


def test_replace_days_requires_daily_partitioning(layer, events):
    with pytest.raises(ValueError, match="not stored by day"):
        layer.table("events", EVENTS_SCHEMA, LAYOUTS[2]).replace_days(
            events(), date(2025, 8, 1), date(2025, 8, 1)
        )


def test_read_near_prunes_partitions(layer, events):
    table = layer.table("events", EVENTS_SCHEMA, ByPeriod("time", "day"))
    table.append(events(*ROWS))
    assert_rows_equal(
        table.read_near(events((0, AUGUST_2), (0, None)), "time"), ROWS[3:]
    )
    assert_rows_equal(
        table.read_near(events((0, AUGUST_1)), "time", onwards=True), ROWS[1:4]
    )
    assert_rows_equal(table.read_near(events(), "time", onwards=True), [])


def test_bucketed_table_aggregates_without_shuffle_after_multiple_appends(
    adverse_spark, tmp_path
):
    table = Layer(adverse_spark, str(tmp_path / "it's here")).table(
        "numbers", layout=ByHash(["id"], 8)
    )
    table.append(adverse_spark.range(100))
    table.append(adverse_spark.range(50, 150))
    assert "Exchange" not in get_executed_plan(table.read().groupBy("id").count())
    bucket_assignments_df = (
        table.read().select("id", get_file_bucket_id().alias("bucket")).distinct()
    )
    assert bucket_assignments_df.count() == 150
    assert {row.bucket for row in bucket_assignments_df.collect()} == set(range(8))
    assert adverse_spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "stored_rows", [5, 200_000], ids=["into the table", "into one change set"]
)
def test_repeated_upserts_match_reference_dict_and_compact_change_sets(
    spark, layer, stored_rows
):
    rng = random.Random(1)
    schema = "id bigint, turn bigint"
    table = layer.table("numbers")
    table.append(spark.range(stored_rows).withColumn("turn", F.lit(-1).cast("long")))
    expected = {key: [(key, -1)] for key in range(5)}
    for iteration in range(MAX_CHANGE_SETS + 2):
        deleted_key, *upserted_keys = rng.sample([None, -1, *range(5)], 3)
        rows = [(key, iteration) for key in [*upserted_keys, upserted_keys[0]]]
        tombstones_df = build_tombstones(
            create_df(spark, [(deleted_key,), (upserted_keys[1],)], "id bigint")
        )
        table.upsert(union_all([create_df(spark, rows, schema), tombstones_df]), ["id"])
        expected |= {
            key: [row for row in rows if row[0] == key]
            for key in (deleted_key, *upserted_keys)
        }
    affected_df = table.read().filter(F.col("id").isNull() | (F.col("id") < 5))
    assert_rows_equal(affected_df, [row for rows in expected.values() for row in rows])
    assert len(table.version().change_sets) == (2 if stored_rows == 5 else 3)


def test_rows_appended_after_delete_are_visible(layer, events):
    table = layer.table("events", EVENTS_SCHEMA)
    table.append(events((1, JULY), (2, JULY)))
    table.upsert(build_tombstones(events((1, None)).select("id")), ["id"])
    table.append(events((1, AUGUST_1)))
    assert_rows_equal(table.read(), [(1, AUGUST_1), (2, JULY)])


def test_drop_retires_folders_without_deleting_them(layer, events):
    table = layer.table("events", EVENTS_SCHEMA)
    table.append(events(*ROWS), Load("first"))
    table.compact()
    assert len(layer.retired_folders()) == 1
    table.drop()
    table.drop()
    assert layer.names() == []
    assert [Path(path).exists() for path in layer.retired_folders()] == [True, True]
    with pytest.raises(TableNotFoundError):
        layer.read("events")
    table.append(events((1, JULY)), Load("first"))
    assert_rows_equal(layer.read("events"), [(1, JULY)])


def test_publish_does_not_overwrite_existing_file(layer):
    layer.folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        layer.folder.publish_text("note", "second")
    assert layer.folder.read_text("note") == "first"


@pytest.mark.parametrize("name", ["../outside", "a/b", "_hidden", ""])
def test_rejects_unsafe_table_names(layer, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        layer.table(name)


def test_rejects_layer_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Layer(spark, str(tmp_path / "[old]"))


def test_concurrent_write_conflict_fails_second_commit(layer, events, monkeypatch):
    layer.table("events", EVENTS_SCHEMA).append(events(ROWS[0]))
    original_write = Layout.write

    def write_after_concurrent_commit(self, df, folder):
        monkeypatch.undo()
        layer.table("events").append(events(ROWS[1]))
        return original_write(self, df, folder)

    monkeypatch.setattr(Layout, "write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="another writer"):
        layer.table("events").append(events(ROWS[3]))
    assert_rows_equal(layer.read("events"), ROWS[:2])


def test_unreachable_layer_raises_os_error(spark, tmp_path):
    (tmp_path / "file").write_text("")
    for path in (str(tmp_path / "file" / "layer"), "nosuchscheme://host/layer"):
        with pytest.raises(OSError, match="cannot"):
            Layer(spark, path).check_reachable()


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_folder(spark, events):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert_rows_equal(scratch.keep(events(*ROWS)), ROWS)
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("codec", [None, "snappy"])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, layout, codec
):
    session = spark.newSession()
    if codec:
        session.conf.set("spark.sql.parquet.compression.codec", codec)
    table = Layer(session, str(tmp_path)).table("events", EVENTS_SCHEMA, layout)
    table.append(create_df(session, ROWS, EVENTS_SCHEMA))
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {
        f".{codec or 'zstd'}"
    }
    assert_rows_equal(table.read(), ROWS)
