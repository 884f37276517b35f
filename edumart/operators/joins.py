"""Equi-joins that handle skewed join keys on the left side.

None of these force a broadcast: Spark broadcasts a side only when it determines that it is small enough.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumart.operators.sizes import fits_broadcast, fits_hash_join
from edumart.operators.skew import detect_hot_keys, key_hash
from edumart.storage.scratch import materialize

SALT_BUCKETS_PER_PARTITION = 8

_SALT_COLUMN = "_lane"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a hot key of `rows` across many tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on
    its partitioning. A lookup that was just grouped by the join key breaks the first condition, and a later
    grouping by that key breaks the second. Adding one bit of the key's hash to the join key restores both. The
    full hash would add eight incompressible bytes to every shuffled row.
    """
    join_keys = _as_list(on)
    hash_bit = key_hash(_normalize_join_keys(rows, lookup, join_keys)).bitwiseAND(1)
    return (
        rows.withColumn(_SALT_COLUMN, hash_bit)
        .join(
            lookup.withColumn(_SALT_COLUMN, hash_bit), [*join_keys, _SALT_COLUMN], how
        )
        .drop(_SALT_COLUMN)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large stored table to a lookup, salting the table's hot keys if a shuffle is needed.

    Hot keys are detected by sampling `rows`. Each gets a number of salt buckets based on its share of the rows,
    and only hot keys have their lookup rows replicated. The salt is a hash of the row, so partitioning stays
    deterministic when a task is recomputed. AQE handles any remaining skew, such as duplicate rows. Sampling
    scans `rows` an extra time, so prefer `lookup_join` when it is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    join_keys = _as_list(on)
    if fits_broadcast(lookup):
        return rows.join(lookup, join_keys, how)
    key_cols = _normalize_join_keys(rows, lookup, join_keys)
    # Round bucket counts up to powers of two so each row needs only a few set lookups, however many keys are hot.
    hashes_by_bucket_count = defaultdict(list)
    for key, load in detect_hot_keys(rows, key_cols).items():
        hashes_by_bucket_count[
            2 ** math.ceil(math.log2(load * SALT_BUCKETS_PER_PARTITION))
        ].append(key.hash)
    if not hashes_by_bucket_count:
        return lookup_join(rows, lookup, join_keys, how)
    num_buckets = F.coalesce(
        *(
            F.when(key_hash(key_cols).isin(hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        ),
        F.lit(1),
    )
    salted = rows.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(*rows.columns), num_buckets)
    )
    replicated = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*join_keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def reusable_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a `salted_join`, materializing the result if it needs a shuffle so that it is cheap to reuse.

    If each lookup partition fits in a task's memory, a shuffle hash join is used to avoid sorting `rows`.
    """
    if fits_broadcast(lookup):
        return salted_join(rows, lookup, on)
    return materialize(
        salted_join(
            rows, lookup.hint("shuffle_hash") if fits_hash_join(lookup) else lookup, on
        )
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality. As with `lookup_join`, AQE can split skewed partitions."""
    aliases = {key: f"_other_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows that have no match in `existing`, using null-safe equality.

    A plain anti-join would shuffle the whole existing table for every small batch. Semi-joining it to the
    incoming keys first lets Spark broadcast them, when they are few, and only scan the table.
    """
    matched_keys = null_safe_join(
        existing.select(*on), incoming.select(*on), on, "left_semi"
    ).distinct()
    return null_safe_join(incoming, matched_keys, on, "left_anti")


def _normalize_join_keys(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Return join key expressions that hash identically on both sides, even when joining an int to a bigint."""
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    return [
        (
            F.col(key)
            if left_types[key] == right_types[key]
            else F.col(key).try_cast("long")
        )
        for key in join_keys
    ]


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
