"""Preview how source values would be cast before loading them. Values that would be rejected appear as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from edumart import schemas
from edumart.functions.casts import column, try_cast
from edumart.operators.frames import counted
from edumart.sources.parquet import read_table


def preview_cast(df: DataFrame, column_name: str, target_type: DataType) -> DataFrame:
    """Return each distinct source value (`delivered`) with its `row_count` and cast result (`loaded`)."""
    cast_value = try_cast(
        F.col("delivered"), df.schema[column_name].dataType, target_type
    )
    return counted(
        df, [column(column_name).alias("delivered")], "row_count"
    ).withColumn("loaded", cast_value)


def preview_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casting ages from strings to 32-bit integers."""
    return preview_cast(
        read_table(spark, data_dir, "users_text"), "age", schemas.INTEGER
    )


def preview_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casting registration dates from strings to dates, dropping the time of day."""
    return preview_cast(
        read_table(spark, data_dir, "users_text"), "registration_date", schemas.DATE
    )


def preview_view_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casting view times from strings to wall-clock timestamps, dropping the time zone."""
    return preview_cast(
        read_table(spark, data_dir, "lesson_views_text"), "viewed_at", schemas.TIMESTAMP
    )


def preview_lengths_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casting lesson durations to strings."""
    return preview_cast(
        read_table(spark, data_dir, "lessons"), "duration_min", schemas.TEXT
    )
