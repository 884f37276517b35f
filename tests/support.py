"""Test helpers for building DataFrames, comparing results and injecting write failures."""

import os
from collections import Counter
from collections.abc import Callable, Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edumart.storage.table import Table
from edumart.storage.warehouse import Layer

INJECTED_FAILURE_MESSAGE = "fault made for the test"
INJECTED_CRASH_MESSAGE = "stop made for the test"


def get_sample_data_dir() -> Path:
    """The folder that holds the sample data at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts but ignoring order."""
    expected = collect_tuples(expected) if isinstance(expected, DataFrame) else expected
    assert Counter(collect_tuples(actual)) == Counter(expected)


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that columns, types and rows match the DuckDB result. Only floating-point values have a tolerance."""
    actual = actual_df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_mask = [pa.types.is_floating(dtype) for dtype in expected.schema.types]

    def split_values(rows: list[tuple]) -> tuple[list, list]:
        parts = sorted(
            (
                repr(
                    [
                        _plain(value)
                        for value, is_float in zip(row, float_mask, strict=True)
                        if not is_float
                    ]
                ),
                [
                    _to_sortable_float(value)
                    for value, is_float in zip(row, float_mask, strict=True)
                    if is_float
                ],
            )
            for row in rows
        )
        return [exact for exact, _ in parts], [
            value for _, floats in parts for value in floats
        ]

    (actual_exact, actual_floats), (exact, floats) = split_values(
        collect_tuples(actual)
    ), split_values(collect_tuples(expected))
    assert (
        Counter(actual_exact) - Counter(exact)
        == Counter(exact) - Counter(actual_exact)
        == Counter()
    )
    assert actual_floats == pytest.approx(floats, rel=1e-9)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by all jobs so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def with_failing_row(df: DataFrame) -> DataFrame:
    """Append a row whose first column raises an error, so that a write fails after some tasks have finished."""
    field = df.schema[0]
    error_col = (
        F.when(F.col("id") == 0, F.raise_error(INJECTED_FAILURE_MESSAGE))
        .otherwise(F.col("id"))
        .cast(field.dataType)
    )
    failing_df = df.sparkSession.range(1, numPartitions=1).select(
        error_col.alias(field.name)
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


class CrashingLayer(Layer):
    """A layer that simulates a job crash immediately after every committed write."""

    def table(self, name, schema=None, layout=None) -> Table:
        return _CrashingTable(self.folder / name, schema, layout)


def restart_until_done(job: Callable[[], object], max_attempts: int = 30) -> int:
    """Retry a job on a `CrashingLayer` until it succeeds and return the number of crashes."""
    for crash_count in range(max_attempts):
        try:
            job()
        except Exception as error:
            if INJECTED_CRASH_MESSAGE not in str(error):
                raise
        else:
            return crash_count
    raise AssertionError("the job makes no progress")


class _CrashingTable(Table):
    def _publish(self, old, **fields) -> None:
        super()._publish(old, **fields)
        raise RuntimeError(INJECTED_CRASH_MESSAGE)


def _plain(value):
    return value.normalize() if isinstance(value, Decimal) else value


def _to_sortable_float(value) -> float:
    return float("-inf") if value is None else float(value)
