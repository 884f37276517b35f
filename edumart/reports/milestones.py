"""Enrollment progress milestones and course completion probabilities."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.operators.frames import counted
from edumart.operators.joins import lookup_join
from edumart.plans import basics
from edumart.plans.basics import ENROLLMENT_KEY
from edumart.sources.parquet import read_tables

HORIZON_DAYS = (7, 30, 90)


def compute_milestones(
    enrollments: DataFrame, lessons: DataFrame, views: DataFrame
) -> DataFrame:
    """Return the first enrollment date and three milestone dates per user and course, for courses with lessons.

    The milestones are the dates by which one, half and all of the lessons were viewed, or null if not reached.
    """
    first_views = lookup_join(
        basics.get_first_views(views), basics.get_course_lessons(lessons), "lesson_id"
    )
    daily_counts = counted(
        first_views, [*ENROLLMENT_KEY, F.to_date("first_view").alias("day")], "viewed"
    )
    first_enrollments = lookup_join(
        basics.get_first_enrollments(enrollments),
        basics.count_course_lessons(lessons),
        "course_id",
    )

    def get_milestone_date(min_share: float) -> Column:
        return F.min(
            F.when(F.col("viewed") >= min_share * F.col("lesson_count"), F.col("day"))
        )

    # Window partitions stay small because each enrollment has at most one row per day.
    return (
        first_enrollments.join(daily_counts, ENROLLMENT_KEY, "left")
        .withColumn(
            "viewed",
            F.sum("viewed").over(Window.partitionBy(ENROLLMENT_KEY).orderBy("day")),
        )
        .groupBy(*ENROLLMENT_KEY, F.to_date("enrolled_at").alias("enrolled_on"))
        .agg(
            F.min("day").alias("started_on"),
            get_milestone_date(0.5).alias("halfway_on"),
            get_milestone_date(1).alias("finished_on"),
        )
    )


def enrollment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start, halfway and completion dates for each enrollment."""
    return compute_milestones(
        *read_tables(spark, data_dir, "enrollments", "lessons", "lesson_views")
    )


def estimate_completion_probabilities(
    milestones: DataFrame, as_of_date: date, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Return each course's `learners` and probability of completion within n days of enrolling (`finished_<n>d`).

    Uses the Kaplan-Meier estimator (1958). Learners who have not finished before `as_of_date` are right-censored:
    they are at risk while observed, and count as neither completions nor dropouts afterwards.
    """
    is_completed = (F.col("finished_on") < as_of_date).eqNullSafe(True)
    last_observed_date = F.when(is_completed, F.col("finished_on")).otherwise(
        F.date_sub(F.lit(as_of_date), 1)
    )
    counts_by_duration = (
        milestones.filter(F.col("enrolled_on") < as_of_date)
        .groupBy(
            "course_id",
            F.greatest(F.datediff(last_observed_date, "enrolled_on"), F.lit(0)).alias(
                "days"
            ),
        )
        .agg(
            F.count("*").alias("learners"), F.count_if(is_completed).alias("finishers")
        )
    )
    at_risk_count = F.sum("learners").over(
        Window.partitionBy("course_id").orderBy(F.desc("days"))
    )

    def get_completion_probability(horizon: int) -> Column:
        survival_probability = F.product(
            F.when(F.col("days") <= horizon, 1 - F.col("rate")).otherwise(1.0)
        )
        return (1 - survival_probability).alias(f"finished_{horizon}d")

    hazard_rates = counts_by_duration.withColumn(
        "rate", F.col("finishers") / at_risk_count
    )
    return hazard_rates.groupBy("course_id").agg(
        F.sum("learners").alias("learners"), *map(get_completion_probability, horizons)
    )


def course_finishing_chances(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 9, 1)
) -> DataFrame:
    """Estimate 7-, 30- and 90-day completion probabilities per course, accounting for censored recent enrollments."""
    return estimate_completion_probabilities(
        enrollment_milestones(spark, data_dir), as_of_date
    )
