"""Activation, retention and active user reports.

Views are first deduplicated per user and day, week or month, so window partitions hold at most one row per period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.functions.numbers import zero_if_null, sum_if
from edumart.functions.times import start_of_month, start_of_week
from edumart.operators.frames import counted, filter_not_null, union_all
from edumart.operators.joins import lookup_join, salted_join
from edumart.plans import basics
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.scratch import materialize

FUNNEL_STAGES = ("registered", "enrolled", "started", "returned")


def compute_funnel(
    users: DataFrame, enrollments: DataFrame, views: DataFrame
) -> DataFrame:
    """Count users per monthly cohort who registered, enrolled, viewed a lesson and returned on a later day."""
    registered_users = _assign_cohorts(users)
    enrolled_users = materialize(
        lookup_join(
            filter_not_null(enrollments, "course_id"), registered_users, "user_id"
        )
        .filter(F.to_date("enrolled_at") >= F.col("registration_date"))
        .groupBy("user_id", "cohort_month")
        .agg(F.min("enrolled_at").alias("enrolled_at"))
    )
    has_returned = F.to_date(F.max("viewed_at")) > F.to_date(F.min("viewed_at"))
    started_users = (
        salted_join(filter_not_null(views, "lesson_id"), enrolled_users, "user_id")
        .filter(F.col("viewed_at") >= F.col("enrolled_at"))
        .groupBy("user_id", "cohort_month")
        .agg(has_returned.cast("int").alias("returned"))
    )
    users_by_stage = zip(
        FUNNEL_STAGES, (registered_users, enrolled_users, started_users)
    )
    stage_flags = union_all(
        stage_users.withColumn(stage, F.lit(1)) for stage, stage_users in users_by_stage
    )
    return stage_flags.groupBy("cohort_month").agg(
        *(zero_if_null(F.sum(stage)).alias(stage) for stage in FUNNEL_STAGES)
    )


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the activation funnel per monthly cohort: registration, enrollment, first view and return visit."""
    return compute_funnel(
        *read_tables(spark, data_dir, "users", "enrollments", "lesson_views")
    )


def compute_cohort_retention(users: DataFrame, views: DataFrame) -> DataFrame:
    """Compute active users and retention rate by registration month and months since registration."""
    user_cohorts = _assign_cohorts(users)
    months_since_registration = F.months_between("month", "cohort_month").cast("int")
    active_counts = (
        basics.get_active_periods(views, start_of_month("viewed_at").alias("month"))
        .join(user_cohorts, "user_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .transform(counted, ["cohort_month", "month"], "active_users")
    )
    return active_counts.join(
        counted(user_cohorts, ["cohort_month"], "cohort_users"), "cohort_month"
    ).select(
        "cohort_month",
        months_since_registration.alias("month_number"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly registration cohort that views lessons in each month."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "users", "lesson_views")
    )


def count_rolling_active_users(
    views: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users per trailing window, as `active_<n>d` columns, for each day with a view.

    Each active day covers its user only until their next active day, so no user is counted twice and sums
    replace distinct counts. Rows are pre-aggregated by day and coverage length before being exploded.
    """
    days_until_next = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    active_user_exprs = [
        sum_if(F.col("age") < days, "users").alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        basics.get_active_periods(views, F.to_date("viewed_at").alias("day"))
        .withColumn("stands", F.least(days_until_next, F.lit(max(window_days))))
        .transform(counted, ["day", "stands"], "users")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1)))
        .groupBy(F.date_add("day", "age").alias("view_date"))
        .agg(F.min("age").alias("age"), *active_user_exprs)
        .filter(F.col("age") == 0)
        .drop("age")
    )


def rolling_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, weekly and monthly active learners (DAU, WAU, MAU) for each day with a view."""
    return count_rolling_active_users(read_table(spark, data_dir, "lesson_views"))


def compute_weekly_flows(views: DataFrame) -> DataFrame:
    """Count new, retained and returning users per week (starting Monday), and those who churn the next week."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    active_weeks = basics.get_active_periods(
        views, start_of_week("viewed_at").alias("week_start")
    ).withColumns(
        {
            "since": F.datediff("week_start", F.lag("week_start").over(user_window)),
            "until": F.datediff(F.lead("week_start").over(user_window), "week_start"),
        }
    )
    return active_weeks.groupBy("week_start").agg(
        F.count_if(F.col("since").isNull()).alias("new_users"),
        F.count_if(F.col("since") == 7).alias("retained_users"),
        F.count_if(F.col("since") > 7).alias("returning_users"),
        F.count_if(~F.col("until").eqNullSafe(7)).alias("lost_next_week"),
    )


def weekly_learner_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly counts of new, retained and returning learners, and next-week churn."""
    return compute_weekly_flows(read_table(spark, data_dir, "lesson_views"))


def _assign_cohorts(users: DataFrame) -> DataFrame:
    return basics.get_first_registrations(users).withColumn(
        "cohort_month", start_of_month("registration_date")
    )
