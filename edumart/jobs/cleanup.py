"""Reclaim storage from superseded data once no reader can still be using it.

The library only deletes folders written by the current process, such as those a stream or long-running job
accumulates. Folders from earlier processes are listed by `find_expired_folders` for the storage retention job.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.jobs.full_run import build_inventory, run_full_load
from edumart.operators.frames import union_with_label
from edumart.sources.base import AliasedSource
from edumart.sources.parquet import ParquetFolder
from edumart.storage.table import Table
from edumart.storage.warehouse import Warehouse


def find_expired_folders(table: Table, retention: timedelta) -> dict[str, datetime]:
    """Return the table's paths that have been retired for at least `retention`, mapped to their retirement times."""
    cutoff = datetime.now(UTC) - retention
    return {
        path: retired_at
        for path, retired_at in table.retired_folders().items()
        if retired_at <= cutoff
    }


def clean_warehouse(warehouse: Warehouse, retention: timedelta) -> dict[str, int]:
    """Delete expired folders written by this process and return the bytes freed for each `layer.table`.

    Folders in a table's latest version are never deleted, so tables stay readable and the job is safe to
    interrupt. Set `retention` longer than the longest-running read.
    """
    if retention < timedelta(0):
        raise ValueError("a retention time cannot be negative")
    tables = warehouse.all_tables()
    return {
        name: table.free(find_expired_folders(table, retention))
        for name, table in tables.items()
    }


def warehouse_cleanup(
    spark: SparkSession, data_dir: str, retention_hours: float = 0.0
) -> DataFrame:
    """Load a warehouse twice, clean it up and report the number of rows remaining in each table's files."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_full_load(source, warehouse, "first")
    run_full_load(
        AliasedSource(source, {"lessons": "lessons_next"}),
        warehouse,
        "second",
        replace=True,
    )
    bytes_freed = clean_warehouse(warehouse, timedelta(hours=retention_hours))

    def get_storage_stats(name: str) -> DataFrame:
        table = warehouse.table(name)
        stored_rows = spark.read.schema(table.version().schema).parquet(
            table.folder.path, recursiveFileLookup=True
        )
        return stored_rows.agg(
            F.count("*").alias("stored_rows"),
            F.lit(bytes_freed[name]).cast("long").alias("bytes_freed"),
        )

    inventory = build_inventory(warehouse).withColumn(
        "name", F.concat_ws(".", "layer", "table_name")
    )
    return inventory.join(
        union_with_label(
            "name", {name: get_storage_stats(name) for name in bytes_freed}
        ),
        "name",
    ).drop("name")
