"""Distributed prefix sums per key, computed without sending all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from edumart.session import get_shuffle_partitions

RANGES_PER_PARTITION = 4


def with_offsets(
    df: DataFrame,
    key: str,
    range_id: Column,
    order_by: Sequence[Column | str],
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `size` for each non-null `key`, ordered by `order_by`.

    `range_id` must be non-decreasing in that order. Each range of a key is summed independently and then
    offset by the total of the preceding ranges, so the result does not depend on the number of ranges.
    """
    ranged_df = df.withColumns({"_stretch": range_id, "_size": size})
    totals_df = ranged_df.groupBy(key, "_stretch").agg(F.sum("_size").alias("_size"))
    range_offset = _exclusive_prefix_sum(Window.partitionBy(key).orderBy("_stretch"))
    joined_df = ranged_df.join(
        totals_df.select(key, "_stretch", range_offset.alias("_shift")),
        [key, "_stretch"],
    )
    local_offset = _exclusive_prefix_sum(
        Window.partitionBy(key, "_stretch").orderBy(*order_by)
    )
    return joined_df.select(
        *df.columns, (F.col("_shift") + local_offset).alias(output_col)
    )


def get_range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to distribute a single key evenly across the cluster."""
    return RANGES_PER_PARTITION * get_shuffle_partitions(spark)


def hash_range_id(spark: SparkSession, hash_col: Column) -> Column:
    """Return an order-preserving range id from the high bits of the 64-bit hash `hash_col`."""
    return F.shiftright(hash_col, 64 - get_range_count(spark).bit_length())


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    return F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_size")
