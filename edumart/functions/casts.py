"""Strict casts that prevent silent data loss, regardless of the session's ANSI setting.

Spark's built-in casts are too lenient for a warehouse load: they parse `2025` as a date, accept invalid trailing
characters and truncate fractions. These casts require strings to match an exact format and round fractions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An ISO date from year 1 onward, with an optional time, up to six fractional digits and a UTC offset.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"Z|[+-][0-9]{2}(?::[0-9]{2})?"
TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}(?:\z|{_TIME_PATTERN}))(?:{_TIMEZONE_PATTERN})?\z"
)


def try_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` from `source_type` to `target_type`, returning null for invalid values.

    Decimals are rounded half away from zero and floats half to even, as in SQL databases.
    Time zone offsets in strings are ignored, preserving the wall-clock time.
    """
    if source_type == target_type:
        return value
    if isinstance(target_type, IntegralType):
        if isinstance(source_type, StringType):
            value = F.when(F.trim(value).rlike(INTEGER_PATTERN), F.trim(value))
        elif isinstance(source_type, DecimalType):
            value = F.round(value)
        elif isinstance(source_type, FractionalType):
            value = F.bround(value)
    elif isinstance(source_type, StringType) and isinstance(
        target_type, (DateType, TimestampNTZType)
    ):
        value = F.nullif(
            F.regexp_extract(F.trim(value), TIMESTAMP_PATTERN, 1), F.lit("")
        )
    return value.try_cast(target_type)


def strict_cast(
    value: Column, source_type: DataType, target_type: DataType, name: str
) -> Column:
    """Cast like `try_cast`, but fail the query on an invalid value, reporting column `name` in the error."""
    if source_type == target_type:
        return value
    message = F.concat(
        F.lit(f"{name} is not a valid {target_type.simpleString()}: "),
        value.cast("string"),
    )
    error_expr = F.when(value.isNotNull(), F.raise_error(message).cast(target_type))
    return F.coalesce(try_cast(value, source_type, target_type), error_expr)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema` by name and cast them. An invalid value fails the query."""
    return df.select(
        [
            strict_cast(*_get_cast_args(df, field), field.name).alias(field.name)
            for field in schema
        ]
    )


def try_cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in `schema`, replacing invalid values with null. Other columns are unchanged."""
    return df.withColumns(
        {field.name: try_cast(*_get_cast_args(df, field)) for field in schema}
    )


def invalid_columns(df: DataFrame, schema: StructType) -> Column:
    """Return the comma-separated names of each row's columns that fail to cast to `schema`, or null if none do."""
    invalid_names = [
        F.when(
            column(field.name).isNotNull()
            & try_cast(*_get_cast_args(df, field)).isNull(),
            field.name,
        )
        for field in schema
        if _get_cast_args(df, field)[1] != field.dataType
    ]
    return F.nullif(F.concat_ws(",", *invalid_names), F.lit(""))


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema` by column name, filling missing columns with null and rejecting unknown ones."""
    unknown_cols = [name for name in df.columns if name not in schema.names]
    if unknown_cols:
        raise ValueError(
            f"the table has no column {', '.join(unknown_cols)}; it has {', '.join(schema.names)}"
        )
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return cast_to_schema(df.withColumns(missing_cols) if missing_cols else df, schema)


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def _get_cast_args(
    df: DataFrame, field: StructField
) -> tuple[Column, DataType, DataType]:
    if field.name not in df.columns:
        raise ValueError(
            f"column {field.name} is missing; the rows have {', '.join(df.columns)}"
        )
    return column(field.name), df.schema[field.name].dataType, field.dataType
