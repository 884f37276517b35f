"""Readers for data folders that store each table as a Parquet file or folder named `<table>.parquet`."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edumart import schemas
from edumart.session import get_shuffle_partitions

BATCH_BYTES_PER_PARTITION = 256 * 1024 * 1024


@dataclass(frozen=True)
class ParquetFolder:
    """A data folder whose table schemas are inferred from the Parquet files."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(_get_table_path(self.path, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        _get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read one or more input tables with the same declared schema as a single file stream.

    A backlog is processed in micro-batches of `max_bytes_per_batch`, whose default scales with shuffle partitions.
    """
    batch_bytes = (
        max_bytes_per_batch or BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    reader = spark.readStream.schema(schemas.INPUT_TABLES[names[0]]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source only accepts a single file if the path is a glob pattern.
    return reader.parquet(_get_table_path(data_dir, "{" + ",".join(names) + "}"))


def _get_table_path(data_dir: str, name: str) -> str:
    return posixpath.join(str(data_dir), f"{name}.parquet")
