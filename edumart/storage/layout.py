"""Parquet table layouts: unpartitioned, partitioned by day or month, or bucketed by key."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edumart.functions.casts import quoted
from edumart.operators.frames import create_empty_df
from edumart.operators.sizes import get_largest_input_bytes
from edumart.storage.files import Folder, NewFolder

SMALL_INPUT_BYTES = 16 * 1024 * 1024

_PARTITION_COLUMN = "stored_period"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """Unpartitioned layout: each task writes one file, with no shuffle."""

    def write(self, df: DataFrame, folder: NewFolder) -> list[str]:
        """Write `df` to `folder` and return the data folder paths, relative to its parent."""
        _create_writer(df).parquet(folder.path)
        return [folder.name]

    def read(
        self, root: Folder, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given subfolders of `root`."""
        if not folders:
            return create_empty_df(root.spark, schema)
        paths = [(root / name).path for name in folders]
        return root.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def declare(
        self, table_name: str, root: Folder, folders: Sequence[str], schema: StructType
    ) -> None:
        """Register the given subfolders of `root` as an external table in Spark's catalog."""
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        location = (root / pattern).path.replace("\\", "\\\\").replace("'", "\\'")
        root.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {self._clause()} LOCATION '{location}'"
        )

    def to_dict(self) -> dict:
        return {"kind": type(self).__name__, **asdict(self)}

    @staticmethod
    def from_dict(data: dict) -> "Layout":
        layout_classes = {cls.__name__: cls for cls in (Layout, ByPeriod, ByHash)}
        return layout_classes[data["kind"]](
            **{name: value for name, value in data.items() if name != "kind"}
        )

    def _clause(self) -> str:
        return "OPTIONS (recursiveFileLookup true)"


@dataclass(frozen=True)
class ByPeriod(Layout):
    """Layout partitioned by the day or month of the `time` column, with a separate partition for nulls.

    The partition value is the period's first day as a yyyyMMdd integer, such as 20250801.
    """

    time: str
    period: Literal["day", "month"]

    def write(self, df: DataFrame, folder: NewFolder) -> list[str]:
        output_df = df.withColumn(_PARTITION_COLUMN, self._period_of(self.time))
        if self.period == "day":
            output_df = _repartition_by_period(output_df)
        _create_writer(output_df).partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        return [f"{folder.name}/{name}" for name in folder.names()]

    def folders_near(
        self,
        folders: Sequence[str],
        df: DataFrame,
        time_cols: Sequence[Column | str],
        include_later: bool,
    ) -> list[str]:
        """Return the partition folders matching any `time_cols` value in `df`, plus later ones if `include_later`."""
        periods = df.select(
            F.explode(F.array([self._period_of(time_col) for time_col in time_cols]))
        ).distinct()
        selected = {period for (period,) in periods.collect()}
        if include_later and selected - {None}:
            earliest = min(selected - {None})
            selected |= {
                period
                for period in map(_folder_period, folders)
                if period and period > earliest
            }
        return [name for name in folders if _folder_period(name) in selected]

    def folders_outside(
        self, folders: Sequence[str], start_date: date, end_date: date
    ) -> list[str]:
        """Return the partition folders whose period is null or starts outside the inclusive date range."""
        low, high = (
            day.year * 10_000 + day.month * 100 + day.day
            for day in (start_date, end_date)
        )
        periods = {name: _folder_period(name) for name in folders}
        return [
            name
            for name, period in periods.items()
            if period is None or not low <= period <= high
        ]

    def _period_of(self, time_col: Column | str) -> Column:
        day = F.to_date(time_col)
        first_day = F.day(day) if self.period == "day" else 1
        return F.year(day).cast("long") * 10_000 + F.month(day) * 100 + first_day


@dataclass(frozen=True)
class ByHash(Layout):
    """Layout that uses Spark bucketing to avoid a shuffle when joining or grouping on `keys`.

    Skewed buckets are written by multiple tasks. If keys are `unique` within a write, no bucket is
    skewed, and data that was just grouped by those keys is written without another shuffle.
    """

    keys: Sequence[str]
    buckets: int
    unique: bool = False

    def write(self, df: DataFrame, folder: NewFolder) -> list[str]:
        writer = _create_writer(self.placed(df)).bucketBy(self.buckets, *self.keys)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder.path)
        return [folder.name]

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition or rebalance `df` by the bucket keys for writing."""
        partition_args = [self.buckets, *self.keys]
        return (
            df.repartition(*partition_args)
            if self.unique
            else df.hint("rebalance", *partition_args)
        )

    def read(
        self, root: Folder, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return create_empty_df(root.spark, schema)
        with _temporary_table_name(root.spark) as table_name:
            self.declare(table_name, root, folders, schema)
            return root.spark.table(table_name)

    def _clause(self) -> str:
        return f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {self.buckets} BUCKETS"


class PrebucketedLayout(ByHash):
    """Layout for a single write of data already partitioned by `placed`. Serializes as a regular `ByHash`."""

    def placed(self, df: DataFrame) -> DataFrame:
        return df

    def to_dict(self) -> dict:
        return ByHash(**asdict(self)).to_dict()


def get_file_bucket_id() -> Column:
    """Extract the bucket id from each row's input file name in a `ByHash` table."""
    return F.regexp_extract(F.input_file_name(), r"_([0-9]+)\.[^/]*$", 1).cast("int")


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with the session's codec, or zstd if unset, as Snappy compresses ids and timestamps poorly."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def _repartition_by_period(df: DataFrame) -> DataFrame:
    """Repartition by period to avoid writing one small file per task and period.

    Rebalancing also splits skewed partitions, but is skipped for small inputs, which it would coalesce into one task.
    """
    if get_largest_input_bytes(df) > SMALL_INPUT_BYTES:
        return df.hint("rebalance", _PARTITION_COLUMN)
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, _PARTITION_COLUMN
    )


def _folder_period(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else int(value)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only supports bucketing through its catalog.

    The table is dropped on exit, which does not affect its files or any DataFrame that reads them.
    """
    table_name = f"edumart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
