"""Numeric column expressions for counts, ratios and deterministic aggregates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts up to this limit can be multiplied by 200 without overflowing a long.
_MAX_SAFE_COUNT = 10**16


def to_decimal(count_col: str) -> Column:
    """Cast a count to a decimal wide enough for any 64-bit value."""
    return F.col(count_col).cast("decimal(19,0)")


def null_if_zero(count_col: str) -> Column:
    """Replace zero with null to avoid division by zero."""
    return F.nullif(F.col(count_col), F.lit(0))


def decimal_ratio(numerator: str, denominator: str) -> Column:
    """Compute `numerator / denominator` in decimal arithmetic, returning null if the denominator is zero."""
    return to_decimal(numerator) / null_if_zero(denominator).cast("decimal(19,0)")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Compute `numerator / denominator`, rounded half up to two decimal places.

    For example, 29/200 gives 0.15, whereas a double would give 0.14. Counts within the safe range use
    integer division, which is just as exact and many times faster than decimal arithmetic.
    """
    in_safe_range = F.col(numerator).between(0, _MAX_SAFE_COUNT) & F.col(
        denominator
    ).between(1, _MAX_SAFE_COUNT)
    dividend = F.col(numerator).cast("long")
    divisor = F.col(denominator).cast("long")
    hundredths = F.call_function("div", 200 * dividend + divisor, 2 * divisor)
    ratio = F.when(in_safe_range, hundredths * Decimal("0.01")).otherwise(
        F.round(decimal_ratio(numerator, denominator), 2)
    )
    return ratio.cast("decimal(22,2)")


def zero_if_null(count_col: str | Column) -> Column:
    """Replace a null count, such as from an outer join or an empty sum, with 0."""
    return F.coalesce(count_col, F.lit(0))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows matching `condition`, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, F.col(value_col))))


def deterministic_max_by(value_col: str, order_col: str) -> Column:
    """Aggregate to the non-null `value_col` with the highest `order_col`, breaking ties by the smallest value.

    `max_by` breaks ties by row order, so a recomputed task could return a different result.
    """
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(order_col), value_col))
    )[value_col]
