"""Simple, common queries against the star schema.

Each query reads the result of a single load of a data directory, so duplicate dimension rows propagate to the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.numbers import (
    to_decimal,
    decimal_ratio,
    zero_if_null,
    rounded_ratio,
    null_if_zero,
)
from edumart.operators.frames import counted, select_distinct_not_null, filter_not_null
from edumart.operators.joins import lookup_join, salted_join
from edumart.operators.ordering import (
    get_default_sort_order,
    add_global_row_number,
    page,
)
from edumart.operators.sizes import estimate_task_count
from edumart.operators.skew import aggregate_in_small_partitions
from edumart.plans.basics import ENROLLMENT_KEY
from edumart.plans.star import VirtualStarSchema, view_fact
from edumart.sources.parquet import ParquetFolder, read_table


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's email address and display name."""
    users = _get_star_schema(spark, data_dir).read("dim_user")
    return users.select("email", F.col("name").alias("user_name"), "user_id")


def anonymous_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views with no signed-in user."""
    return (
        _get_star_schema(spark, data_dir)
        .read("fact_lesson_views")
        .filter(F.col("user_id").isNull())
        .drop("user_id")
    )


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the user dimension, recording each row's occurrence count in `copies`."""
    users = _get_star_schema(spark, data_dir).read("dim_user")
    return counted(users, users.columns, "copies")


def users_without_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no rows in the view fact table, regardless of enrollment."""
    star = _get_star_schema(spark, data_dir)
    viewers = select_distinct_not_null(star.read("fact_lesson_views"), "user_id")
    return lookup_join(star.read("dim_user"), viewers, "user_id", "left_anti")


def signup_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since registration for each enrollment of a known user."""
    star = _get_star_schema(spark, data_dir)
    users = star.read("dim_user").select("user_id", "registration_date")
    delay_days = F.datediff("enrolled_at", "registration_date").alias(
        "days_since_registration"
    )
    return salted_join(star.read("fact_enrollments"), users, "user_id").select(
        *ENROLLMENT_KEY, delay_days
    )


def enrollments_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all enrollments with the user's name, which is null for unknown users."""
    star = _get_star_schema(spark, data_dir)
    user_names = star.read("dim_user").select(
        "user_id", F.col("name").alias("user_name")
    )
    return salted_join(star.read("fact_enrollments"), user_names, "user_id", "left")


def enrollments_with_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments in known courses with the course title and category."""
    star = _get_star_schema(spark, data_dir)
    return salted_join(
        star.read("fact_enrollments"), star.read("dim_course"), "course_id"
    )


def enrollments_with_course_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with the course's lesson count, excluding courses without lessons."""
    enrollments = _get_star_schema(spark, data_dir).read("fact_enrollments")
    return salted_join(enrollments, lessons_per_course(spark, data_dir), "course_id")


def enrollments_with_viewed_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts per enrolled user, course and lesson. Enrollments without views get one row with nulls."""
    star = _get_star_schema(spark, data_dir)
    view_counts = aggregate_in_small_partitions(
        read_table(spark, data_dir, "lesson_views"),
        ["user_id"],
        group=lambda fact: counted(fact, [*ENROLLMENT_KEY, "lesson_id"], "views"),
        prepare=lambda views: view_fact(views, star.read("dim_lesson")),
    )
    enrollments = star.read("fact_enrollments").select(ENROLLMENT_KEY).distinct()
    if num_partitions := estimate_task_count(view_counts):
        enrollments, view_counts = (
            df.repartition(num_partitions, *ENROLLMENT_KEY)
            for df in (enrollments, view_counts)
        )
    return enrollments.join(view_counts, ENROLLMENT_KEY, "left")


def lesson_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lesson with its course title and view fact row count, even if it has no course or views."""
    star = _get_star_schema(spark, data_dir)
    course_titles = star.read("dim_course").select(
        "course_id", F.col("title").alias("course_title")
    )
    view_counts = counted(star.read("fact_lesson_views"), ["lesson_id"], "views")
    lessons_with_course = lookup_join(
        star.read("dim_lesson"), course_titles, "course_id", "left"
    )
    return lookup_join(
        lessons_with_course, view_counts, "lesson_id", "left"
    ).withColumn("views", zero_if_null("views"))


def lessons_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lesson rows per course ID, including the null ID."""
    return counted(
        _get_star_schema(spark, data_dir).read("dim_lesson"),
        ["course_id"],
        "lessons_in_course",
    )


def course_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count course IDs by their number of lesson rows."""
    return counted(
        lessons_per_course(spark, data_dir), ["lessons_in_course"], "courses"
    )


def viewers_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct signed-in viewers per course."""
    views = _get_star_schema(spark, data_dir).read("fact_lesson_views")
    return views.groupBy("course_id").agg(
        F.count_distinct("user_id").alias("unique_users")
    )


def first_view_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each user's first view of a known lesson."""
    views = _get_star_schema(spark, data_dir).read("fact_lesson_views")
    return views.groupBy("user_id").agg(F.min("viewed_at").alias("first_view"))


def last_view_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest view timestamp for each course."""
    views = _get_star_schema(spark, data_dir).read("fact_lesson_views")
    return views.groupBy("course_id").agg(F.max("viewed_at").alias("last_view"))


def course_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's total duration as a decimal to avoid floating-point errors in later division."""
    return _aggregate_course_durations(spark, data_dir).select(
        "course_id", to_decimal("minutes").alias("minutes")
    )


def mean_lesson_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's mean lesson duration as a decimal, or null if no lesson has a duration."""
    mean_minutes = decimal_ratio("minutes", "timed_lessons")
    return _aggregate_course_durations(spark, data_dir).select(
        "course_id", mean_minutes.alias("mean_minutes")
    )


def timed_lesson_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each course's lessons with a non-null duration, rounded half up to two decimal places."""
    share = rounded_ratio("timed_lessons", "lessons")
    return _aggregate_course_durations(spark, data_dir).select(
        "course_id", share.alias("timed_share")
    )


def lessons_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 60 divided by each lesson's duration in minutes. A zero duration yields null instead of an error."""
    lessons = _get_star_schema(spark, data_dir).read("dim_lesson")
    return lessons.select(
        "lesson_id",
        "duration_min",
        (60 / null_if_zero("duration_min")).alias("per_hour"),
    )


def sorted_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with a `position` row number, ordered by all columns from left to right, nulls last."""
    enrollments = _get_star_schema(spark, data_dir).read("fact_enrollments")
    return add_global_row_number(enrollments, get_default_sort_order(enrollments))


def enrollments_page(
    spark: SparkSession, data_dir: str, offset: int = 1_000, size: int = 1_000
) -> DataFrame:
    """Return one page of `sorted_enrollments`."""
    return page(
        _get_star_schema(spark, data_dir).read("fact_enrollments"), offset, size
    )


def _get_star_schema(spark: SparkSession, data_dir: str) -> VirtualStarSchema:
    return VirtualStarSchema(ParquetFolder(spark, data_dir))


def _aggregate_course_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    lessons = _get_star_schema(spark, data_dir).read("dim_lesson")
    return lessons.groupBy("course_id").agg(
        F.count("*").alias("lessons"),
        F.count("duration_min").alias("timed_lessons"),
        zero_if_null(F.sum("duration_min")).alias("minutes"),
    )
