"""Detect hot keys, which have too many rows for a single task.

Detection uses a sample and only affects how work is distributed, never the rows in a result. A key's
`load` is its row count divided by that of an average shuffle partition. A key is hot at a load of 0.5 or
more, so there are at most twice as many hot keys as partitions.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from edumart.operators.sizes import (
    estimate_size_bytes,
    get_largest_input_bytes,
    estimate_task_count,
)
from edumart.session import get_shuffle_partitions

HOT_KEY_LOAD_THRESHOLD = 0.5
SAMPLE_BYTES_PER_PARTITION = 32 * 1024
# Applies when Spark has no size statistics for a DataFrame and falls back to a very large default.
MIN_SAMPLE_FRACTION = 1e-4
# Keys with fewer sampled rows than this cannot be reliably classified as hot.
MIN_SAMPLED_ROWS = 16

Keys = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


class HotKey(NamedTuple):
    """A hot key's `key_hash` and, if its first column is an integer, that column's value."""

    hash: int
    leading: int | None


def key_hash(keys: Keys) -> Column:
    """Return the hash that identifies a hot key, so null and composite keys need no special handling."""
    return F.xxhash64(*keys)


def detect_hot_keys(df: DataFrame, keys: Keys) -> dict[HotKey, float]:
    """Map each hot key to its load, in descending order of load."""
    return detect_nested_hot_keys(df, keys)[0]


def detect_nested_hot_keys(
    df: DataFrame, *levels: Keys, tasks: int | None = None
) -> list[dict[HotKey, float]]:
    """Detect hot keys at several levels in one pass. A nested key's load is measured within one parent key.

    Pass `tasks` if the data may use more partitions than the session's shuffle partition count.
    """
    num_partitions = max(get_shuffle_partitions(df.sparkSession), tasks or 0)
    outer_keys_df = df.select(*levels[0])
    hashes = {f"level_{index}": key_hash(keys) for index, keys in enumerate(levels)}
    leading = (
        levels[0][0]
        if isinstance(outer_keys_df.schema[0].dataType, IntegralType)
        else F.lit(None).cast("long")
    )
    # The rollup's grand total sorts first and gives the sample size.
    top_counts = (
        _sample_by_size(df, outer_keys_df, SAMPLE_BYTES_PER_PARTITION * num_partitions)
        .withColumns(hashes)
        .rollup(*hashes)
        .agg(F.min(leading), F.count("*").alias("rows"))
        .filter(F.col("rows") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("rows"), F.asc_nulls_first("level_0"))
        .take(len(levels) * int(num_partitions / HOT_KEY_LOAD_THRESHOLD) + 1)
    )
    hot_keys_by_level = [{} for _ in levels]
    for *level_hashes, leading_value, row_count in top_counts[1:]:
        path = [key for key in level_hashes if key is not None]
        load = num_partitions * row_count / top_counts[0].rows
        if load >= HOT_KEY_LOAD_THRESHOLD:
            hot_keys_by_level[len(path) - 1].setdefault(
                HotKey(path[-1], leading_value if len(path) == 1 else None), load
            )
    return hot_keys_by_level


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: Collection[HotKey] | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of hot keys if there are any. Pass `hot` if they are known.

    Integer keys are also tested by value, since unlike their hash that reaches the scan.
    """
    hot_keys = detect_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df, None
    hashes, values = zip(*hot_keys, strict=True)
    is_hot = key_hash(keys).isin(*hashes)
    if None not in values:
        matches_value = F.col(keys[0]).isNotNull() & F.col(keys[0]).isin(*values)
        is_hot = matches_value if len(keys) == 1 else matches_value & is_hot
    return df.filter(~is_hot), df.filter(is_hot)


def aggregate_in_small_partitions(
    df: DataFrame,
    keys: Sequence[str],
    group: Transform,
    prepare: Transform = lambda df: df,
) -> DataFrame:
    """Apply the high-cardinality, per-key aggregation `group` without building a large hash table in any task.

    Map-side aggregation would hold most of a file's rows in memory, so it is used only for hot keys.
    `df` is scanned up to three times, so any join needed before aggregating belongs in `prepare`.
    """
    if not (tasks := estimate_task_count(df)):
        return group(prepare(df))
    regular_df, hot_df = split_by_hot_keys(
        df, keys, detect_nested_hot_keys(df, keys, tasks=tasks)[0]
    )
    result = group(prepare(regular_df).repartition(tasks, *keys))
    return result if hot_df is None else result.unionByName(group(prepare(hot_df)))


def _sample_by_size(
    df: DataFrame, projected_df: DataFrame, target_bytes: int
) -> DataFrame:
    """Sample `df` so that the columns in `projected_df` total about `target_bytes`."""
    size_bytes = min(
        estimate_size_bytes(projected_df), get_largest_input_bytes(projected_df)
    )
    fraction = max(target_bytes / max(size_bytes, target_bytes), MIN_SAMPLE_FRACTION)
    # PySpark ignores the seed unless the fraction is also passed by keyword.
    return df.sample(fraction=fraction, seed=0)
