"""Shared report transformations that filter out nulls and, unless noted otherwise, remove duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumart.operators.bitsets import build_bitsets, intersect_bitsets, count_set_bits
from edumart.operators.frames import (
    counted,
    select_distinct_not_null,
    filter_not_null,
    union_all,
)
from edumart.operators.joins import lookup_join

ENROLLMENT_KEY = ["user_id", "course_id"]


def get_course_lessons(lessons: DataFrame) -> DataFrame:
    """Return the distinct (`course_id`, `lesson_id`) pairs."""
    return select_distinct_not_null(lessons, "course_id", "lesson_id")


def count_course_lessons(lessons: DataFrame) -> DataFrame:
    """Return the `lesson_count` of every course that has lessons."""
    return counted(get_course_lessons(lessons), ["course_id"], "lesson_count")


def get_lesson_categories(lessons: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the distinct (`lesson_id`, `category`) pairs by joining lessons to their courses."""
    categories = select_distinct_not_null(courses, "course_id", "category")
    joined_df = lookup_join(
        lessons.select("lesson_id", "course_id"), categories, "course_id"
    )
    return select_distinct_not_null(joined_df, "lesson_id", "category")


def get_first_registrations(users: DataFrame) -> DataFrame:
    """Return the earliest `registration_date` per `user_id`."""
    valid_users = filter_not_null(users, "user_id", "registration_date")
    return valid_users.groupBy("user_id").agg(
        F.min("registration_date").alias("registration_date")
    )


def get_first_enrollments(enrollments: DataFrame) -> DataFrame:
    """Return the earliest `enrolled_at` per `user_id` and `course_id`."""
    valid_enrollments = filter_not_null(enrollments, *ENROLLMENT_KEY, "enrolled_at")
    return valid_enrollments.groupBy(ENROLLMENT_KEY).agg(
        F.min("enrolled_at").alias("enrolled_at")
    )


def count_courses_per_user(enrollments: DataFrame) -> DataFrame:
    """Count distinct courses per enrolled `user_id` as `courses_enrolled`, which may be 0."""
    valid_enrollments = filter_not_null(enrollments, "user_id")
    return valid_enrollments.groupBy("user_id").agg(
        F.count_distinct("course_id").alias("courses_enrolled")
    )


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Return views with a non-null user, lesson and timestamp. Duplicates are kept."""
    return filter_not_null(views.select("user_id", "lesson_id", "viewed_at"))


def get_active_periods(views: DataFrame, period: Column) -> DataFrame:
    """Return one row per `user_id` and `period` (such as the date of `viewed_at`) with at least one view."""
    return (
        filter_not_null(views, "user_id", "viewed_at")
        .select("user_id", period)
        .distinct()
    )


def get_first_views(views: DataFrame) -> DataFrame:
    """Return the `first_view` timestamp per `user_id` and `lesson_id`."""
    return (
        filter_valid_views(views)
        .groupBy("user_id", "lesson_id")
        .agg(F.min("viewed_at").alias("first_view"))
    )


def count_lesson_viewers(views: DataFrame) -> DataFrame:
    """Count `unique_users` for each `lesson_id` viewed by a signed-in user."""
    return counted(
        select_distinct_not_null(views, "user_id", "lesson_id"),
        ["lesson_id"],
        "unique_users",
    )


def build_viewed_bitsets(views: DataFrame, lessons: DataFrame) -> DataFrame:
    """Build a bitset of viewed lessons per `user_id` and `course_id`.

    Views are aggregated to one bitset per user before the join to lessons, so raw views are never joined.
    """
    user_bitsets = build_bitsets(views, ["user_id"], "lesson_id")
    course_bitsets = build_bitsets(lessons, ["course_id"], "lesson_id")
    return intersect_bitsets(user_bitsets, course_bitsets).drop("other_bits")


def compute_enrollment_progress(
    enrollments: DataFrame, viewed_bitsets: DataFrame
) -> DataFrame:
    """Count `lessons_viewed` per enrolled `user_id` and `course_id`, including unknown users and courses."""
    valid_enrollments = filter_not_null(enrollments.select(ENROLLMENT_KEY)).withColumn(
        "enrolled", F.lit(True)
    )
    return (
        union_all([valid_enrollments, viewed_bitsets])
        .groupBy(ENROLLMENT_KEY)
        .agg(
            F.bool_or("enrolled").alias("enrolled"),
            count_set_bits().alias("lessons_viewed"),
        )
        .filter("enrolled")
        .drop("enrolled")
    )
