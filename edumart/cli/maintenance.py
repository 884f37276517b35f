"""Commands for incremental loads and table maintenance on an existing star schema."""

from datetime import date, timedelta

from edumart import schemas
from edumart.cli.arguments import (
    OUTPUT_OPTIONS,
    RUN_ID_OPTION,
    SOURCE_OPTIONS,
    TABLE_ARGUMENT,
    WAREHOUSE_OPTIONS,
    Call,
    Option,
    command,
    option,
)
from edumart.functions.spellings import normalize_datetime_columns
from edumart.jobs import core, placeholders, view_loads
from edumart.jobs.accounts import get_closed_accounts, merge_user_updates
from edumart.jobs.cleanup import find_expired_folders
from edumart.jobs.erasure import erase_accounts
from edumart.jobs.incremental_run import INCREMENTAL_TABLES, run_incremental_load
from edumart.jobs.snapshots import merge_snapshot
from edumart.jobs.text_loads import (
    append_strictly,
    append_with_quarantine,
    replay_quarantine,
)
from edumart.operators.frames import counted, union_with_label
from edumart.plans.star import DIMENSIONS, VIEW_FACT, join_course_id

REQUIRED_RUN_ID_OPTION = option(
    "--run-id", required=True, help="names the delivery, so that it is loaded only once"
)
DATE_FORMATS_OPTION = option(
    "--spelling",
    dest="spellings",
    action="append",
    default=[],
    help="also accept, say, DD.MM.YYYY or DD/MM/YYYY HH:MM",
)


def delivery(default: str | None = None) -> Option:
    """Declare the `--table` option, which selects the source table to load."""
    description = "the source table to read" + (
        f"; by default {default}" if default else ""
    )
    return option("--table", default=default, required=not default, help=description)


@command(
    option(
        "--tables",
        nargs=3,
        default=INCREMENTAL_TABLES,
        metavar=("UPDATES", "LESSONS", "VIEWS"),
    ),
    REQUIRED_RUN_ID_OPTION,
    *SOURCE_OPTIONS,
    *WAREHOUSE_OPTIONS,
)
def advance(call: Call) -> None:
    """Incrementally load account changes, a lesson snapshot and new views into the star schema and marts."""
    run_incremental_load(call.source, call.warehouse, call.delivery, call.tables)


@command(
    option("target", choices=schemas.STAR_TABLES),
    DATE_FORMATS_OPTION,
    option(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of refusing the delivery",
    ),
    delivery(),
    REQUIRED_RUN_ID_OPTION,
    *SOURCE_OPTIONS,
    *WAREHOUSE_OPTIONS,
)
def append(call: Call) -> None:
    """Cast a batch, which may contain raw strings, and append it to a star schema table."""
    batch_df = call.source.read(call.table)
    layer = call.warehouse.core
    if call.target == VIEW_FACT:
        batch_df = join_course_id(batch_df, layer.read("dim_lesson"))
    if call.spellings:
        batch_df = batch_df.withColumns(
            normalize_datetime_columns(
                batch_df, schemas.STAR_TABLES[call.target], call.spellings
            )
        )
    append_batch = append_with_quarantine if call.quarantine else append_strictly
    append_batch(layer, call.target, batch_df, call.delivery)


@command(
    option("target", choices=schemas.STAR_TABLES),
    DATE_FORMATS_OPTION,
    *WAREHOUSE_OPTIONS,
    *OUTPUT_OPTIONS,
)
def replay(call: Call) -> None:
    """Reprocess a star schema table's quarantined rows with additional datetime formats and load the valid ones."""
    result_df = replay_quarantine(call.warehouse.core, call.target, call.spellings)
    call.deliver(counted(result_df, ["status"], "rows"))


@command(
    option("--load-number", type=int, required=True),
    delivery("lesson_views_next"),
    *SOURCE_OPTIONS,
    *WAREHOUSE_OPTIONS,
)
def load_new_views(call: Call) -> None:
    """Append a batch of lesson views, skipping those already in the fact table."""
    layer = call.warehouse.core
    view_loads.load_view_batch(
        layer, call.source.read(call.table), layer.read("dim_lesson"), call.load_number
    )


@command(
    delivery("lesson_views_next"),
    REQUIRED_RUN_ID_OPTION,
    *SOURCE_OPTIONS,
    *WAREHOUSE_OPTIONS,
)
def load_or_hold_views(call: Call) -> None:
    """Append a batch of views to the fact table, deferring those whose lesson is not yet in the dimension."""
    layer = call.warehouse.core
    view_loads.PendingViewLoader(layer).load(
        call.source.read(call.table), layer.read("dim_lesson"), call.delivery
    )


@command(*WAREHOUSE_OPTIONS, *OUTPUT_OPTIONS)
def retry_held_views(call: Call) -> None:
    """Load pending views whose lesson now exists in the lesson dimension."""
    layer = call.warehouse.core
    call.deliver(
        counted(
            view_loads.PendingViewLoader(layer).retry(layer.read("dim_lesson")),
            ["status"],
            "views",
        )
    )


@command(
    option("first", type=date.fromisoformat),
    option("last", type=date.fromisoformat),
    *WAREHOUSE_OPTIONS,
)
def reload_days(call: Call) -> None:
    """Reload a date range of the view fact table from staging. The table must be partitioned by day."""
    layer = call.warehouse.core
    views_df = call.warehouse.staging.read("lesson_views")
    view_loads.reload_days(
        layer, views_df, layer.read("dim_lesson"), call.first, call.last
    )


@command(delivery("user_updates"), RUN_ID_OPTION, *SOURCE_OPTIONS, *WAREHOUSE_OPTIONS)
def merge_users(call: Call) -> None:
    """Update, insert and delete accounts in the user dimension."""
    dim_user = core.get_star_table(call.warehouse.core, "dim_user")
    merge_user_updates(dim_user, call.source.read(call.table), call.delivery)


@command(
    option("dimension", choices=DIMENSIONS),
    delivery(),
    *SOURCE_OPTIONS,
    *WAREHOUSE_OPTIONS,
    *OUTPUT_OPTIONS,
)
def merge_copy(call: Call) -> None:
    """Merge a newer full snapshot of the source into a dimension, writing only the changes."""
    table = core.get_star_table(call.warehouse.core, call.dimension)
    key = schemas.STAR_TABLES[call.dimension].names[0]
    call.deliver(
        counted(
            merge_snapshot(table, call.source.read(call.table), key),
            ["change_type"],
            "ids",
        )
    )


@command(delivery("user_updates"), *SOURCE_OPTIONS, *WAREHOUSE_OPTIONS, *OUTPUT_OPTIONS)
def erase_closed(call: Call) -> None:
    """Delete closed accounts from all tables that reference users. Mart aggregates need a refresh afterwards."""
    closed_accounts_df = get_closed_accounts(call.source.read(call.table))
    layers = call.warehouse.layers()
    call.deliver(
        union_with_label(
            "layer",
            {
                label: erase_accounts(layer, closed_accounts_df)
                for label, layer in layers.items()
            },
        )
    )


@command(*WAREHOUSE_OPTIONS, *OUTPUT_OPTIONS)
def remove_duplicates(call: Call) -> None:
    """Remove exact duplicate rows from each star schema table."""
    call.deliver(core.remove_duplicates(call.warehouse.core))


@command(*WAREHOUSE_OPTIONS)
def add_placeholders(call: Call) -> None:
    """Insert ID-only placeholder rows for users and courses referenced by facts but missing from the dimensions."""
    placeholders.add_placeholders(call.warehouse.core)


@command(TABLE_ARGUMENT, *WAREHOUSE_OPTIONS)
def compact(call: Call) -> None:
    """Compact a table that small loads have fragmented across many directories."""
    call.warehouse.table(call.name).compact()


@command(TABLE_ARGUMENT, *WAREHOUSE_OPTIONS)
def drop(call: Call) -> None:
    """Drop a table or mart if it exists. Its files are retained until they are expired."""
    call.warehouse.table(call.name).drop()


@command(
    option(
        "--hours",
        type=float,
        default=0,
        help="list only what has been unused this long",
    ),
    *WAREHOUSE_OPTIONS,
)
def retired(call: Call) -> None:
    """List unreferenced directories and when they became unused, for a retention job to delete.

    Running jobs may still read or write them, so set --hours higher than the longest job duration.
    """
    for table in call.warehouse.all_tables().values():
        for path, unused_since in find_expired_folders(
            table, timedelta(hours=call.hours)
        ).items():
            print(unused_since.isoformat(timespec="seconds"), path, sep="\t")
