"""Load monitoring: daily volume anomalies, late-arriving views and inflated counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart import schemas
from edumart.functions.numbers import zero_if_null
from edumart.operators.frames import counted, filter_not_null
from edumart.operators.joins import lookup_join, null_safe_join, filter_new_rows
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.scratch import materialize

BASELINE_WEEKS = 4
MIN_BASELINE_VIEWS = 10


def check_daily_volume(
    views: DataFrame,
    last_day: date,
    weeks: int = BASELINE_WEEKS,
    threshold_ratio: float = 1.5,
) -> DataFrame:
    """Return `views`, the `usual_views` baseline and a `verdict` for every day from the first view onward.

    The date range extends at least to `last_day`, the last day that should have been delivered, so a missing
    latest batch is detected. The baseline is the median for the same weekday over the preceding `weeks`.
    A day is `low` or `high` if it differs from the baseline by a factor of at least `threshold_ratio`; the
    default is halfway between normal and doubled volume. The verdict is `unknown` if there is too little history
    or the baseline is too small.
    """
    daily_counts = counted(
        filter_not_null(views, "viewed_at"),
        [F.to_date("viewed_at").alias("view_date")],
        "views",
    )
    daily_df = materialize(daily_counts)
    end_date = F.greatest(F.max("view_date"), F.lit(last_day))
    calendar = daily_df.agg(F.sequence(F.min("view_date"), end_date).alias("days"))
    all_days = calendar.select(F.explode("days").alias("view_date")).join(
        daily_df, "view_date", "left"
    )

    weekday_window = Window.partitionBy(F.weekday("view_date")).orderBy("view_date")
    history = F.sort_array(
        F.array(
            [F.lag("views", week).over(weekday_window) for week in range(1, weeks + 1)]
        )
    )
    median = F.when(
        history[0].isNotNull(), (history[(weeks - 1) // 2] + history[weeks // 2]) / 2
    )
    view_count = F.col("views")
    baseline = F.col("usual_views")
    verdict = (
        F.when(zero_if_null(baseline) < MIN_BASELINE_VIEWS, "unknown")
        .when(view_count * threshold_ratio <= baseline, "low")
        .when(view_count >= baseline * threshold_ratio, "high")
        .otherwise("usual")
    )
    filled_df = all_days.withColumn("views", zero_if_null("views"))
    return filled_df.withColumn("usual_views", median).withColumn("verdict", verdict)


def daily_volume_check(
    spark: SparkSession, data_dir: str, last_day: date = date(2025, 8, 31)
) -> DataFrame:
    """Flag days with unusually low or high view counts, which may indicate a missing or duplicated batch."""
    return check_daily_volume(read_table(spark, data_dir, "lesson_views"), last_day)


def measure_lateness(loaded_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Count a batch's `delivered_rows` and distinct `new_views`, grouped by `days_late`.

    `days_late` is the number of days from the view date to the last loaded date. It is 0 for more recent views
    and null for views without a timestamp.
    """
    view_cols = schemas.LESSON_VIEWS.names
    last_day = loaded_df.agg(F.to_date(F.max("viewed_at"))).scalar()
    days_late = F.greatest(F.datediff(last_day, "day"), F.lit(0))
    day = F.to_date("viewed_at").alias("day")
    new_counts = counted(
        filter_new_rows(batch_df.select(view_cols).distinct(), loaded_df, view_cols),
        [day],
        "new_views",
    )
    return (
        null_safe_join(
            counted(batch_df, [day], "delivered_rows"), new_counts, ["day"], "left"
        )
        .withColumn("days_late", F.when(F.col("day").isNotNull(), days_late))
        .groupBy("days_late")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("delivered_rows", "new_views")
            )
        )
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late the next batch's views arrive, to help size the lookback window for reloads."""
    return measure_lateness(
        *read_tables(spark, data_dir, "lesson_views", "lesson_views_next")
    )


def explain_inflation(
    lessons: DataFrame, courses: DataFrame, views: DataFrame
) -> DataFrame:
    """Return the lessons whose `mart_views` exceed their `true_views`, with the `cause`.

    The cause is the first match among `unviewed`, `repeated_lesson` and `repeated_course`.
    """
    totals = counted(views, ["lesson_id"], "views")
    lesson_courses = lookup_join(
        filter_not_null(lessons, "lesson_id"),
        counted(courses, ["course_id"], "copies"),
        "course_id",
        "left",
    )
    fanout_df = lesson_courses.groupBy("lesson_id").agg(
        F.count("*").alias("listings"),
        F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
    )
    mart_views = F.col("copies") * F.coalesce(
        F.col("views") * F.col("listings"), F.lit(1)
    )
    cause = (
        F.when(F.col("views").isNull(), "unviewed")
        .when(F.col("listings") > 1, "repeated_lesson")
        .otherwise("repeated_course")
    )
    comparison_df = fanout_df.join(totals, "lesson_id", "left").select(
        "lesson_id",
        mart_views.alias("mart_views"),
        zero_if_null("views").alias("true_views"),
        cause.alias("cause"),
    )
    return comparison_df.filter(F.col("mart_views") > F.col("true_views"))


def popularity_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lessons whose views the popularity mart overstates, by how much and why."""
    return explain_inflation(
        *read_tables(spark, data_dir, "lessons", "courses", "lesson_views")
    )
