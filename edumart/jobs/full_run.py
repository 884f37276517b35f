"""Run a full warehouse load, from sources through staging and the star schema to the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from edumart.jobs.core import load_star_schema
from edumart.jobs.marts import MEASURE_COLUMNS, create_marts
from edumart.jobs.staging import DEFAULT_MAPPING, open_sources, write_staging
from edumart.operators.frames import union_with_label
from edumart.quality.profiles import compute_table_totals
from edumart.sources.base import Source
from edumart.sources.parquet import ParquetFolder
from edumart.storage.table import TableNotFoundError
from edumart.storage.versions import Load
from edumart.storage.warehouse import Warehouse


def run_full_load(
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    mapping: Mapping[str, str] = DEFAULT_MAPPING,
    replace: bool = False,
    by_day: bool = True,
) -> None:
    """Load each layer from the stored upstream layer. A failure stops downstream layers from loading.

    Nothing is written unless all sources and layers are reachable. `replace` and `by_day` are passed to
    `load_star_schema`; partitioning the fact table by day lets later batches read only the partitions they need.

    Each table commits `run_id` atomically with its rows, so the load is idempotent: rerunning with the same ID
    resumes an interrupted run without loading any table twice, and is a no-op for a completed run.
    """
    load = Load.of_run(run_id)
    sources = open_sources(source, warehouse.staging, mapping, load)
    warehouse.check_reachable()
    write_staging(sources, warehouse.staging, load)
    load_star_schema(
        warehouse.staging, warehouse.core, replace=replace, load=load, by_day=by_day
    )
    create_marts(warehouse.core, warehouse.mart, load=load)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored table with its layer, row count and, for a standard mart, the sum of its measure."""
    totals = {
        layer_name: compute_table_totals(
            {name: layer.read(name) for name in table_names}, MEASURE_COLUMNS
        )
        for layer_name, layer in warehouse.layers().items()
        if (table_names := layer.names())
    }
    if not totals:
        raise TableNotFoundError("the warehouse has no tables")
    return union_with_label("layer", totals)


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse and return its inventory. Skips daily partitioning, as no later batches are expected."""
    warehouse = Warehouse.scratch(spark)
    run_full_load(ParquetFolder(spark, data_dir), warehouse, "first", by_day=False)
    return build_inventory(warehouse)
