"""Name the warehouse's tables in Spark's catalog, so that any SQL client can read `core.dim_user`.

A table remembers its name and moves it with every write. With a metastore the names outlive the session. A
database in the catalog must serve one layer of one warehouse only.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from edumart.functions.casts import quoted
from edumart.jobs.core import append_views
from edumart.jobs.full_run import run_full_load
from edumart.jobs.marts import MEASURE_COLUMNS, list_marts, refresh
from edumart.jobs.staging import stage_tables
from edumart.operators.frames import union_with_label
from edumart.quality.profiles import compute_table_totals
from edumart.session import run_concurrently
from edumart.sources.parquet import ParquetFolder
from edumart.storage.scratch import materialize
from edumart.storage.warehouse import LAYERS, Warehouse


def register_warehouse(
    warehouse: Warehouse, databases: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Register every staging table, star table and mart, and return the SQL name of each `layer.table`.

    `databases` maps layers to database names, which default to the layer names. Call again to register
    tables created later.
    """
    spark, sql_names = warehouse.core.spark, {}
    databases = {layer_name: layer_name for layer_name in LAYERS} | dict(
        databases or {}
    )
    if len(set(databases.values())) != len(LAYERS) or len(databases) != len(LAYERS):
        raise ValueError(
            f"each of the layers {', '.join(LAYERS)} needs a database of its own"
        )
    for layer_name, layer in warehouse.layers().items():
        database, table_names = databases[layer_name], (
            list_marts(layer) if layer is warehouse.mart else layer.names()
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        run_concurrently(
            spark, lambda name: layer.table(name).show_as(database, name), table_names
        )
        sql_names |= {
            f"{layer_name}.{name}": f"{quoted(database)}.{name}" for name in table_names
        }
    return sql_names


def warehouse_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's totals using the same SQL queries before a load, after it and after a refresh."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_full_load(source, warehouse, "first")
    databases = {
        layer_name: f"{layer_name}_{uuid.uuid4().hex}" for layer_name in LAYERS
    }
    sql_names = register_warehouse(warehouse, databases)

    totals_by_phase = {"before": _query_table_totals(spark, sql_names)}
    stage_tables(source, warehouse.staging, {"lesson_views_next": "lesson_views"})
    append_views(warehouse.core, warehouse.staging.read("lesson_views"))
    totals_by_phase["loaded"] = _query_table_totals(spark, sql_names)
    refresh(warehouse.core, warehouse.mart)
    totals_by_phase["refreshed"] = _query_table_totals(spark, sql_names)
    for database in databases.values():
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return union_with_label("phase", totals_by_phase)


def _query_table_totals(spark: SparkSession, sql_names: Mapping[str, str]) -> DataFrame:
    tables_by_layer = {layer_name: {} for layer_name in LAYERS}
    for qualified_name, sql_name in sql_names.items():
        layer_name, _, table_name = qualified_name.partition(".")
        tables_by_layer[layer_name][table_name] = spark.sql(f"SELECT * FROM {sql_name}")
    return materialize(
        union_with_label(
            "layer",
            {
                layer_name: compute_table_totals(tables, MEASURE_COLUMNS)
                for layer_name, tables in tables_by_layer.items()
            },
        )
    )
