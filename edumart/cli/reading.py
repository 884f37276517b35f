"""Commands for inspecting and querying the warehouse and exporting its tables to other systems."""

import inspect
from itertools import groupby

from edumart.catalog import parameters, discover_queries, summary, bind_parameters
from edumart.cli.arguments import (
    PROPERTIES_OPTION,
    OUTPUT_OPTIONS,
    TABLE_ARGUMENT,
    WAREHOUSE_OPTIONS,
    Call,
    command,
    option,
    key_value_option,
)
from edumart.jobs.exports import DEFAULT_PAGE_SIZE, export_pages
from edumart.jobs.full_run import build_inventory
from edumart.jobs.marts import find_changed_inputs, list_marts, outdated_rows
from edumart.jobs.registration import register_warehouse
from edumart.sources.extracts import FORMATS, ExtractFolder
from edumart.sources.statements import run_sql


@command(*WAREHOUSE_OPTIONS, *OUTPUT_OPTIONS)
def status(call: Call) -> None:
    """Show the size of every warehouse table and report stale marts."""
    warehouse = call.warehouse
    call.deliver(build_inventory(warehouse))
    for name in list_marts(warehouse.mart):
        if changed_inputs := find_changed_inputs(warehouse.core, warehouse.mart, name):
            print(f"{name} was not built from the current {', '.join(changed_inputs)}")


@command(option("name", metavar="MART"), *WAREHOUSE_OPTIONS, *OUTPUT_OPTIONS)
def preview_refresh(call: Call) -> None:
    """Show the rows that a refresh would remove from a mart or add to it."""
    call.deliver(outdated_rows(call.warehouse.core, call.warehouse.mart, call.name))


@command(
    option("statement", help='such as "SELECT count(*) FROM {core.dim_user}"'),
    *WAREHOUSE_OPTIONS,
    *OUTPUT_OPTIONS,
)
def sql(call: Call) -> None:
    """Run Spark SQL against the warehouse, with table names enclosed in braces."""
    call.deliver(run_sql(call.warehouse, call.statement))


@command(
    key_value_option(
        "--database",
        "LAYER=NAME",
        "a layer's database in the catalog; by default its name",
    ),
    *WAREHOUSE_OPTIONS,
)
def register(call: Call) -> None:
    """Register all tables in the Spark catalog for other SQL clients. Entries stay in sync with later writes."""
    print(*register_warehouse(call.warehouse, dict(call.database)).values(), sep="\n")


@command(
    TABLE_ARGUMENT,
    option(
        "--to",
        required=True,
        metavar="PATH",
        help="the folder to write to; nothing is overwritten",
    ),
    option(
        "--format",
        choices=("pages", *FORMATS),
        default="pages",
        help="pages are sorted Parquet",
    ),
    option("--page-rows", type=int, default=DEFAULT_PAGE_SIZE),
    *WAREHOUSE_OPTIONS,
)
def export(call: Call) -> None:
    """Export a warehouse table as sorted, paginated Parquet, or as a CSV or JSON Lines extract."""
    df = call.warehouse.read(call.name)
    if call.format == "pages":
        export_pages(df, call.to, call.page_rows)
    else:
        ExtractFolder(call.spark, call.to, call.format).write(
            call.name.partition(".")[2], df
        )


@command(
    TABLE_ARGUMENT,
    option("--to", required=True, metavar="URL", help="the database's JDBC URL"),
    option(
        "--target",
        required=True,
        metavar="TABLE",
        help="an existing table in that database",
    ),
    PROPERTIES_OPTION,
    *WAREHOUSE_OPTIONS,
)
def publish(call: Call) -> None:
    """Clear a SQL database table and reload it from a warehouse table, matching columns by name."""
    row_count = call.database(call.to).reload(
        call.target, call.warehouse.read(call.name)
    )
    print(f"{call.target} now holds {row_count} rows")


@command()
def queries(call: Call) -> None:
    """List the built-in queries, with their parameters and defaults, as Markdown."""
    print("# Ready-made queries\n\nThis list is the output of `edumart queries`.")
    for module, query_funcs in groupby(
        discover_queries().values(), key=inspect.getmodule
    ):
        print(f"\n## `{module.__name__}`\n\n{summary(module)}\n")
        for query_func in query_funcs:
            defaults = "".join(
                f" `{name}={value}`" for name, value in parameters(query_func).items()
            )
            print(f"- **{query_func.__name__}**: {summary(query_func)}{defaults}")


@command(
    option("name", metavar="QUERY"),
    option(
        "--source",
        dest="folder",
        required=True,
        metavar="PATH",
        help="a folder of Parquet tables",
    ),
    key_value_option(
        "--set", "NAME=VALUE", "a parameter of the query, such as today=2025-10-01"
    ),
    *OUTPUT_OPTIONS,
)
def query(call: Call) -> None:
    """Run a built-in query against a data directory."""
    query_func = discover_queries().get(call.name)
    if query_func is None:
        raise ValueError(
            f"there is no query named {call.name}; `edumart queries` lists them"
        )
    call.deliver(bind_parameters(query_func, dict(call.set))(call.spark, call.folder))
