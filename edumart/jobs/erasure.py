"""Erase accounts from the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart import schemas
from edumart.functions.casts import try_cast
from edumart.functions.numbers import zero_if_null, sum_if
from edumart.jobs.accounts import get_closed_accounts
from edumart.jobs.core import build_scratch_warehouse
from edumart.operators.frames import counted, select_distinct_not_null, create_report_df
from edumart.operators.joins import salted_join
from edumart.plans.star import FACTS
from edumart.session import run_concurrently
from edumart.sources.parquet import read_table
from edumart.storage.scratch import Scratch
from edumart.storage.table import Table
from edumart.storage.warehouse import Layer

ERASURE_REPORT_SCHEMA = schemas.columns(
    table_name=schemas.TEXT,
    rows_before=schemas.COUNT,
    rows_removed=schemas.COUNT,
    rows_after=schemas.COUNT,
    users_removed=schemas.COUNT,
)


def erase_accounts(layer: Layer, accounts: DataFrame) -> DataFrame:
    """Delete the given accounts from every table in the layer with a `user_id` column, and report per-table counts.

    This includes held and quarantined rows, so a retry cannot restore an account. String IDs are cast
    to numbers the same way as during a load.

    Tables are rewritten, so no current file contains an erased row. The old files remain in retired
    folders, which the storage retention policy must expire. Tables are processed independently and skipped
    if they have nothing to erase, so a rerun completes an interrupted job.
    """
    tables = [
        name
        for name in layer.names()
        if "user_id" in layer.table(name).version().schema.names
    ]
    with Scratch(layer.spark) as scratch:
        user_ids = scratch.keep(select_distinct_not_null(accounts, "user_id"))
        report_rows = run_concurrently(
            layer.spark,
            lambda name: (name, *_erase_from_table(layer.table(name), user_ids)),
            tables,
        )
    return create_report_df(layer.spark, report_rows.values(), ERASURE_REPORT_SCHEMA)


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, erase accounts that have since been closed and return the erasure report."""
    core = build_scratch_warehouse(
        spark, data_dir, "dim_user", "dim_lesson", *FACTS
    ).core
    return erase_accounts(
        core, get_closed_accounts(read_table(spark, data_dir, "user_updates"))
    )


def _erase_from_table(table: Table, user_ids: DataFrame) -> tuple[int, int, int, int]:
    user_ids = user_ids.toDF("_account")
    stored_rows = table.read()
    keyed_rows = stored_rows.withColumn(
        "_account",
        try_cast(F.col("user_id"), stored_rows.schema["user_id"].dataType, schemas.ID),
    )
    counts_per_user = counted(keyed_rows, ["_account"], "rows").join(
        user_ids.withColumn("erased", F.lit(True)), "_account", "left"
    )
    totals = counts_per_user.agg(
        zero_if_null(F.sum("rows")), sum_if(F.col("erased"), "rows"), F.count("erased")
    )
    rows_before, rows_removed, users_removed = totals.first()
    # A pending change set may hide an account's rows while the underlying files still contain them.
    if rows_removed or table.version().change_sets:
        table.replace(
            salted_join(keyed_rows, user_ids, "_account", "left_anti").drop("_account")
        )
    return rows_before, rows_removed, table.read().count(), users_removed
