"""Commands for the standard load from sources through staging and the star schema to the marts."""

import dataclasses
import logging
from argparse import BooleanOptionalAction
from pathlib import Path

from edumart.cli.arguments import (
    RUN_ID_OPTION,
    SOURCE_OPTIONS,
    WAREHOUSE_OPTIONS,
    Call,
    command,
    option,
    key_value_option,
)
from edumart.jobs.core import load_star_schema
from edumart.jobs.full_run import run_full_load
from edumart.jobs.marts import PLANS, STANDARD_MARTS, Mart, create_marts, refresh
from edumart.jobs.staging import DEFAULT_MAPPING, stage_tables, verify_staging
from edumart.sources.database import Database

log = logging.getLogger(__name__)

MAPPING_OPTION = key_value_option(
    "--map", "SOURCE=STAGED", "a table to copy; by default the five operational tables"
)
CORE_MODE_OPTIONS = (
    option(
        "--replace",
        action="store_true",
        help="rebuild the star schema instead of appending to it",
    ),
    option(
        "--by-day",
        action=BooleanOptionalAction,
        default=True,
        help="store a new view fact by day",
    ),
)
BUCKETS = option(
    "--buckets",
    type=int,
    help="hash buckets per mart; by default they follow the data's size",
)


@command(*SOURCE_OPTIONS, *WAREHOUSE_OPTIONS, MAPPING_OPTION)
def check(call: Call) -> None:
    """Check that all source tables and warehouse layers are reachable, without reading any rows."""
    source = call.source
    for name in _get_table_mapping(call):
        schema = (
            source.schema(name)
            if isinstance(source, Database)
            else source.read(name).schema
        )
        log.info("reached %s, which has %s", name, ", ".join(schema.names))
    call.warehouse.check_reachable()


@command(
    *SOURCE_OPTIONS,
    *WAREHOUSE_OPTIONS,
    MAPPING_OPTION,
    option(
        "--run-id",
        required=True,
        help="names the run; repeat it to resume a run that stopped",
    ),
    *CORE_MODE_OPTIONS,
)
def run(call: Call) -> None:
    """Load staging, the star schema and the marts, in that order."""
    run_full_load(
        call.source,
        call.warehouse,
        call.run_id,
        _get_table_mapping(call),
        call.replace,
        call.by_day,
    )


@command(
    option(
        "--keep-definitions",
        action="store_true",
        help="refuse a column that the staging table lacks",
    ),
    *SOURCE_OPTIONS,
    *WAREHOUSE_OPTIONS,
    MAPPING_OPTION,
    RUN_ID_OPTION,
)
def stage(call: Call) -> None:
    """Overwrite the staging tables with full copies of their source tables."""
    stage_tables(
        call.source,
        call.warehouse.staging,
        _get_table_mapping(call),
        call.load,
        call.keep_definitions,
    )


@command(*SOURCE_OPTIONS, *WAREHOUSE_OPTIONS, MAPPING_OPTION)
def verify(call: Call) -> None:
    """Reconcile each staging table with its source and fail if any rows differ."""
    report_df = verify_staging(
        call.source, call.warehouse.staging, _get_table_mapping(call)
    )
    if mismatched_tables := [
        row.table_name for row in report_df.collect() if not row.is_equal
    ]:
        raise ValueError(
            f"{', '.join(mismatched_tables)} in staging and in the source differ"
        )


@command(*WAREHOUSE_OPTIONS, RUN_ID_OPTION, *CORE_MODE_OPTIONS)
def load_core(call: Call) -> None:
    """Cast the staging tables and load them into the star schema, dimensions before facts."""
    staging = call.warehouse.staging
    core = call.warehouse.core
    load_star_schema(
        staging, core, replace=call.replace, load=call.load, by_day=call.by_day
    )


@command(*WAREHOUSE_OPTIONS, RUN_ID_OPTION, BUCKETS)
def build_marts(call: Call) -> None:
    """Create the three standard marts, replacing any that exist."""
    definitions = [
        dataclasses.replace(mart, buckets=call.buckets) for mart in STANDARD_MARTS
    ]
    create_marts(call.warehouse.core, call.warehouse.mart, definitions, call.load)


@command(
    option(
        "names", nargs="*", metavar="MART", help="the marts to refresh; by default all"
    ),
    option(
        "--only-stale",
        action="store_true",
        help="skip marts whose star tables have not changed",
    ),
    *WAREHOUSE_OPTIONS,
)
def refresh_marts(call: Call) -> None:
    """Recompute marts from their stored definitions."""
    refresh(call.warehouse.core, call.warehouse.mart, call.names, call.only_stale)


@command(
    option("name", metavar="MART"),
    option("--key", required=True, help="the column by whose hash rows are spread"),
    option(
        "--sql",
        type=Path,
        metavar="FILE",
        help="Spark SQL that names star tables in braces",
    ),
    option("--plan", choices=PLANS, help="a built-in definition, instead of SQL"),
    BUCKETS,
    *WAREHOUSE_OPTIONS,
)
def define_mart(call: Call) -> None:
    """Create a mart, or replace an existing mart's definition and data."""
    sql = call.sql and call.sql.read_text(encoding="utf-8")
    definition = Mart(call.name, call.key, call.plan, sql, call.buckets)
    create_marts(call.warehouse.core, call.warehouse.mart, [definition])


def _get_table_mapping(call: Call) -> dict[str, str]:
    return dict(call.map) or DEFAULT_MAPPING
