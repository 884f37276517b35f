"""Sorting, row numbering and pagination that never send a whole table or hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumart.functions.casts import column
from edumart.operators.joins import lookup_join
from edumart.operators.skew import split_by_hot_keys
from edumart.session import get_shuffle_partitions
from edumart.storage.scratch import Scratch

MAX_TOP_ROWS = 10_000
SEQUENCE_CHUNK_SIZE = 10_000


def get_default_sort_order(df: DataFrame) -> list[Column]:
    """Return sort expressions for all columns from left to right, ascending with nulls last."""
    return [column(name).asc_nulls_last() for name in df.columns]


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given sort order.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    The sorted rows are materialized first because range boundaries are sampled and could change on recomputation.
    That data is not cleaned up unless it is written to a `scratch` that the caller removes.
    """
    # Use the input partition id as a tiebreaker so that duplicate rows can span range partitions.
    partitioned = df.withColumn("_range", F.spark_partition_id()).repartitionByRange(
        *order_by, "_range"
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    materialized = (scratch or Scratch(df.sparkSession)).keep(
        partitioned.sortWithinPartitions(*order_by).withColumns(id_cols)
    )

    stats_df = materialized.groupBy("_range").agg(F.count("*"), F.min("_serial"))
    partition_stats = {
        partition_id: (row_count, min_id)
        for partition_id, row_count, min_id in stats_df.collect()
    }
    offsets, position = [], 1
    for partition_id in range(max(partition_stats, default=0) + 1):
        row_count, first_serial = partition_stats.get(partition_id, (0, 0))
        offsets.append(f"{position - first_serial}L")
        position += row_count
    offset = F.expr(f"array({', '.join(offsets)})")[F.col("_range")]
    return materialized.select(
        (F.col("_serial") + offset).alias(output_col), *map(column, df.columns)
    )


def add_row_number_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null `key` from 1, using a window or, for hot keys, a range-partitioned sort."""
    regular_df, hot_df = split_by_hot_keys(df, [key])
    window = Window.partitionBy(key).orderBy(*order_by)
    regular_numbered = regular_df.withColumn(
        output_col, F.row_number().over(window).cast("long")
    )
    if hot_df is None:
        return regular_numbered
    globally_numbered = add_global_row_number(hot_df, [key, *order_by], output_col)
    key_offsets = globally_numbered.groupBy(key).agg(
        (F.min(output_col) - 1).alias("_earlier")
    )
    hot_numbered = lookup_join(globally_numbered, key_offsets, key).withColumn(
        output_col, F.col(output_col) - F.col("_earlier")
    )
    return regular_numbered.unionByName(hot_numbered.drop("_earlier"))


def page(df: DataFrame, offset: int, page_size: int) -> DataFrame:
    """Return `page_size` rows after the first `offset` in the default sort order, each with its `position`.

    Early pages use a top-k query, which avoids a full sort. For deep pages that would send all preceding rows
    through one task, so they are filtered by global row number instead.
    """
    if offset < 0 or page_size < 0:
        raise ValueError("offset and size cannot be negative")
    order_by = get_default_sort_order(df)
    end = offset + page_size
    if end <= MAX_TOP_ROWS:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
        # Every task sends its top rows to a single final task, so coalesce to avoid having one task per file.
        top_rows = (
            df.coalesce(get_shuffle_partitions(df.sparkSession))
            .orderBy(*order_by)
            .limit(end)
        )
        numbered = top_rows.select(position.alias("position"), "*")
    else:
        numbered = add_global_row_number(df, order_by)
    return numbered.filter(F.col("position").between(offset + 1, end))


def get_top_k_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, ranked in `place`. Each task keeps only `k` per key before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Explode each row into one row per integer from 1 to `end`. Large ranges are chunked across many tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(1), end, F.lit(SEQUENCE_CHUNK_SIZE)))
    chunks = df.filter(end >= 1).withColumn(output_col, chunk_starts).hint("rebalance")
    chunk_end = F.least(F.col(output_col) + SEQUENCE_CHUNK_SIZE - 1, end)
    return chunks.withColumn(output_col, F.explode(F.sequence(output_col, chunk_end)))
