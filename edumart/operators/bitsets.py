"""Exact sets of integer ids, stored as bitsets with one row per 64-bit word.

Id n maps to bit `n % 64` of `bits` in the row whose `word` is `n // 64`. A course's lesson ids are mostly
consecutive, so a learner's views of a course aggregate to one or two rows before the shuffle. Sparse ids cost
the same as a plain `distinct`. Unlike with `collect_set`, a large set is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumart.functions.numbers import zero_if_null
from edumart.operators.frames import filter_not_null, union_all
from edumart.operators.joins import lookup_join


def get_word_index(member_id: Column) -> Column:
    """Return the index of the 64-bit word that contains `member_id`."""
    return F.shiftright(member_id, 6)


def get_bit_mask(member_id: Column) -> Column:
    """Return the bit mask for `member_id` within its word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), member_id.bitwiseAND(63).cast("int")
    )


def count_set_bits(bits: Column | str = "bits") -> Column:
    """Return an aggregate expression for the cardinality of a bitset across its rows."""
    return zero_if_null(F.sum(F.bit_count(bits)))


def build_bitsets(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Build a bitset of `id_col` values per combination of `keys`, dropping rows with a null key or id."""
    ids = F.col(id_col).cast("long")
    by_word = filter_not_null(df, *keys, id_col).groupBy(
        *keys, get_word_index(ids).alias("word")
    )
    return by_word.agg(F.bit_or(get_bit_mask(ids)).alias("bits"))


def union_bitsets(bitsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union all bitsets that have the same `keys`."""
    return bitsets.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def subtract_bitsets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the set difference `left` minus `right`, matching on `keys` with null-safe equality."""
    by_word = union_all([left, right.withColumnRenamed("bits", "taken")]).groupBy(
        *keys, "word"
    )
    remaining_bits = F.bit_or("bits").bitwiseAND(
        F.bitwise_not(zero_if_null(F.bit_or("taken")))
    )
    return by_word.agg(remaining_bits.alias("bits")).filter(F.col("bits") != 0)


def explode_bitsets(bitsets: DataFrame, output_col: str) -> DataFrame:
    """Explode `bitsets` into one row per id, with the id in `output_col`."""
    bit_positions = bitsets.withColumn(
        output_col, F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    return bit_positions.filter(F.getbit("bits", output_col) == 1).withColumn(
        output_col, F.shiftleft("word", 6) + F.col(output_col)
    )


def intersect_bitsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the non-empty pairwise intersections of the `left` and `right` bitsets, with the keys of both.

    The right side's original bits are kept as `other_bits`.
    """
    joined = lookup_join(left, right.withColumnRenamed("bits", "other_bits"), "word")
    intersections = joined.withColumn(
        "bits", F.col("bits").bitwiseAND(F.col("other_bits"))
    )
    return intersections.filter(F.col("bits") != 0)


def add_shared_prefix_length(
    intersections: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column whose maximum per `keys` is the length of the shared prefix of the right set's sorted ids.

    `intersections` must come from `intersect_bitsets` with a right side that has an `earlier` column, the count
    of its ids in lower words. The prefix extends into a word only if it includes all of those ids.
    """
    missing_bits = F.col("other_bits").bitwiseXOR(F.col("bits"))
    # Subtracting 1 sets all bits below the lowest set bit. It overflows only if that is the sign bit.
    prefix_mask = F.coalesce(F.try_subtract(missing_bits, F.lit(1)), F.lit(-1))
    word_prefix_length = F.bit_count(F.col("bits").bitwiseAND(prefix_mask))
    running_total = F.sum(word_prefix_length).over(
        Window.partitionBy(*keys).orderBy("word")
    )
    prefix_length = F.when(
        F.col(output_col) == F.col("earlier") + word_prefix_length, F.col(output_col)
    ).otherwise(0)
    return intersections.withColumn(output_col, running_total).withColumn(
        output_col, prefix_length
    )
