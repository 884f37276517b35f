"""Small helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).filter(F.lit(False)).select(null_cols)


def create_report_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small job report DataFrame from literals, so that no Python worker is needed."""
    structs = [
        F.struct(
            [
                F.lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(record, schema, strict=True)
            ]
        )
        for record in records
    ]
    if not structs:
        return create_empty_df(spark, schema)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's key in the mapping."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs_by_label.items()
    )


def filter_not_null(rows: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of `cols`, or in any column if none are given.

    Unlike `dropna`, these filters are pushed down to the scan.
    """
    return rows.filter(
        reduce(
            lambda a, b: a & b,
            (F.col(name).isNotNull() for name in cols or rows.columns),
        )
    )


def select_distinct_not_null(rows: DataFrame, *cols: str) -> DataFrame:
    """Return the distinct combinations of `cols` that contain no nulls."""
    return filter_not_null(rows.select(*cols)).distinct()


def counted(rows: DataFrame, keys: Sequence, name: str) -> DataFrame:
    """Group by `keys` and return the row count of each group in the column `name`."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))
