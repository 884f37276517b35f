"""Row and null counts that jobs use to report on the tables they write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.functions.casts import column
from edumart.functions.numbers import zero_if_null
from edumart.operators.frames import union_with_label


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `ordinal`, `row_count` and `null_count` per table and column, scanning each table once."""
    return union_with_label(
        "table_name", {name: _profile_table(df) for name, df in tables.items()}
    )


def compute_table_totals(
    tables: Mapping[str, DataFrame], amount_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per table with its `row_count` and the `amount_sum` of its column in `amount_cols`."""

    def aggregate_table(name: str) -> DataFrame:
        amount_sum = (
            zero_if_null(F.sum(amount_cols[name]))
            if name in (amount_cols or {})
            else F.lit(None).cast("long")
        )
        return tables[name].agg(
            F.count("*").alias("row_count"), amount_sum.alias("amount_sum")
        )

    return union_with_label(
        "table_name", {name: aggregate_table(name) for name in tables}
    )


def _profile_table(df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column(name))).alias("null_count"),
        )
        for ordinal, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(column_stats).alias("lines")).select(F.inline("lines"))
