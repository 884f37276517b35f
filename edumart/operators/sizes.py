"""DataFrame size estimates from Spark's plan statistics, as shown by `explain("cost")`.

The estimates only affect how work is distributed, never the rows in a result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from edumart.session import get_shuffle_partitions

# Narrow Parquet rows expand to about 30x their on-disk size in a task that groups and sorts them.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024
MAX_TASKS = 50_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`."""
    return _get_plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def get_largest_input_bytes(rows: DataFrame) -> int:
    """Return the size of the largest input table of `rows`. Joins do not inflate this estimate."""
    inputs = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        _get_plan_size_bytes(inputs.apply(index)) for index in range(inputs.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether an average shuffle partition of `rows` is small enough for a hash join."""
    return estimate_size_bytes(rows) <= STORED_BYTES_PER_TASK * get_shuffle_partitions(
        rows.sparkSession
    )


def estimate_task_count(rows: DataFrame, growth: float = 1) -> int | None:
    """Estimate the tasks needed to keep partitions small, given that each row expands to `growth` rows.

    Return None if Spark would already use that many tasks or the input size is unknown.
    """
    spark = rows.sparkSession
    input_bytes = get_largest_input_bytes(rows)
    if input_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return None
    tasks = math.ceil(input_bytes * growth / STORED_BYTES_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    return (
        min(tasks, MAX_TASKS)
        if tasks > min(cores, get_shuffle_partitions(spark))
        else None
    )


def spread(rows: DataFrame, keys: Sequence[str], growth: float = 1) -> DataFrame:
    """Repartition large inputs by `keys` into `estimate_task_count` partitions, which AQE does not coalesce."""
    tasks = estimate_task_count(rows, growth)
    return rows.repartition(tasks, *keys) if tasks else rows


def _get_plan_size_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())
