"""The lesson popularity, inactive users and course completion marts.

Each is defined as a join of star schema tables followed by an aggregation, so duplicate dimension rows multiply
its counts. These plans return the same rows, but pre-aggregate the facts and apply duplicates as multipliers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumart.functions.numbers import zero_if_null, rounded_ratio
from edumart.operators.bitsets import (
    get_bit_mask,
    build_bitsets,
    count_set_bits,
    union_bitsets,
    get_word_index,
)
from edumart.operators.frames import counted, filter_not_null, union_all
from edumart.operators.joins import lookup_join
from edumart.operators.sizes import fits_broadcast, spread
from edumart.operators.skew import Transform, aggregate_in_small_partitions
from edumart.plans.basics import ENROLLMENT_KEY


def lesson_popularity(
    dim_lesson: DataFrame,
    dim_course: DataFrame,
    fact_lesson_views: DataFrame,
    pad_unviewed: bool = True,
) -> DataFrame:
    """Return the view count, distinct viewer count and first and last view time of every lesson.

    `total_views` counts the rows of an outer join, so it is 1 for an unviewed lesson unless
    `pad_unviewed` is False. Both course columns are null if the lesson's course is unknown.
    """
    totals = lesson_totals(fact_lesson_views)
    return lesson_popularity_from_totals(
        dim_lesson, dim_course, totals, int(pad_unviewed)
    )


def scale_totals_to_fact_grain(totals: DataFrame, dim_lesson: DataFrame) -> DataFrame:
    """Scale the `lesson_totals` of raw views to the view fact, which repeats a view per matching lesson row."""
    joined_df = totals.join(counted(dim_lesson, ["lesson_id"], "listings"), "lesson_id")
    return joined_df.withColumn("views", F.col("views") * F.col("listings"))


def lesson_totals(views: DataFrame) -> DataFrame:
    """Compute `views`, `unique_users`, `first_view` and `last_view` per `lesson_id`.

    Few views share both user and lesson, so shuffling raw views is cheaper than shuffling partial aggregates.
    """

    def aggregate_views(df: DataFrame) -> DataFrame:
        return df.groupBy("lesson_id").agg(
            F.count("*").alias("views"),
            F.count_distinct("user_id").alias("unique_users"),
            F.min("viewed_at").alias("first_view"),
            F.max("viewed_at").alias("last_view"),
        )

    return aggregate_in_small_partitions(views, ["lesson_id"], aggregate_views)


def inactive_users(
    dim_user: DataFrame, fact_enrollments: DataFrame, fact_lesson_views: DataFrame
) -> DataFrame:
    """Return enrolled users who have no rows in the view fact, with their enrollment row counts.

    Each task sees few views per user, so partial counts would barely reduce the shuffle. Bitsets of users do.
    """
    user_id = F.col("user_id").cast("long")
    viewer_bitsets = build_bitsets(fact_lesson_views, [], "user_id")
    enrollment_counts = counted(
        filter_not_null(fact_enrollments, "user_id"), ["user_id"], "enrollments"
    )
    joined_df = lookup_join(
        enrollment_counts.withColumn("word", get_word_index(user_id)),
        viewer_bitsets,
        "word",
        "left",
    )
    has_views = F.bit_count(zero_if_null("bits").bitwiseAND(get_bit_mask(user_id)))
    return inactive_users_from_activity(
        dim_user, joined_df.select("user_id", "enrollments", has_views.alias("views"))
    )


def user_activity(enrollments: DataFrame, views: DataFrame) -> DataFrame:
    """Count `enrollments` and `views` for each `user_id` in either table."""
    activity_dfs = [
        enrollments.withColumn("enrollments", F.lit(1)),
        views.withColumn("views", F.lit(1)),
    ]
    return sum_user_activity(filter_not_null(union_all(activity_dfs), "user_id"))


def sum_user_activity(activity: DataFrame) -> DataFrame:
    """Sum `user_activity` rows into one row per user."""
    totals = [
        zero_if_null(F.sum(name)).alias(name) for name in ("enrollments", "views")
    ]
    return activity.groupBy("user_id").agg(*totals)


def inactive_users_from_activity(dim_user: DataFrame, activity: DataFrame) -> DataFrame:
    """Build `inactive_users` from the `user_activity` of the two fact tables."""
    return (
        lookup_join(dim_user, activity.filter(F.col("views") == 0), "user_id")
        .groupBy(
            "user_id",
            F.col("name").alias("user_name"),
            "email",
            "age",
            "registration_date",
        )
        .agg(F.sum("enrollments").alias("enrollments_count"))
    )


def course_completion(
    dim_user: DataFrame,
    dim_course: DataFrame,
    dim_lesson: DataFrame,
    fact_enrollments: DataFrame,
    fact_lesson_views: DataFrame,
    place: Transform = lambda df: df,
) -> DataFrame:
    """Compute the fraction of a course's lesson rows that each enrolled user has ever viewed.

    Courses that are unknown or have no lessons are excluded. All unknown users of a course share one row
    with a null `user_id`, in which their views are pooled.

    Large facts are shuffled once, by user, so bitsets, enrollments and names are all matched in the same task.
    `place` repartitions the rows for writing, if possible before the course titles widen them.
    """
    lesson_id = F.col("lesson_id").cast("long")
    views = filter_not_null(fact_lesson_views.select(*ENROLLMENT_KEY, "lesson_id"))
    activity = union_all(
        [views, filter_not_null(fact_enrollments, "course_id").select(ENROLLMENT_KEY)]
    )
    is_enrollment = F.col("word").isNull()
    window = Window.partitionBy(ENROLLMENT_KEY)
    # The enrollment row itself is needed only when the enrollment has no views.
    should_keep = F.when(is_enrollment, F.count("word").over(window) == 0).otherwise(
        F.max(is_enrollment).over(window)
    )

    def build_enrollment_bitsets(df: DataFrame) -> DataFrame:
        bitsets = union_bitsets(
            df.withColumns(
                {"word": get_word_index(lesson_id), "bits": get_bit_mask(lesson_id)}
            ),
            ENROLLMENT_KEY,
        )
        return (
            bitsets.withColumn("counts", should_keep)
            .filter("counts")
            .join(_owners(dim_user), "user_id", "left")
        )

    progress = _aggregate_progress(
        aggregate_in_small_partitions(activity, ["user_id"], build_enrollment_bitsets)
    )
    if _can_broadcast_courses(dim_course):
        return build_completion_rows(
            dim_course, dim_lesson, place(progress.drop("pool"))
        )
    return place(build_completion_rows(dim_course, dim_lesson, progress))


def course_completion_from_bitsets(
    dim_user: DataFrame,
    dim_course: DataFrame,
    dim_lesson: DataFrame,
    fact_enrollments: DataFrame,
    viewed_bitsets: DataFrame,
) -> DataFrame:
    """Build `course_completion` from the bitsets of viewed lessons per user and course."""
    enrollments = (
        filter_not_null(fact_enrollments, "course_id").select(ENROLLMENT_KEY).distinct()
    )
    bitsets = lookup_join(
        enrollments.join(viewed_bitsets, ENROLLMENT_KEY, "left"),
        _owners(dim_user),
        "user_id",
        "left",
    )
    return build_completion_rows(dim_course, dim_lesson, _aggregate_progress(bitsets))


def _owners(dim_user: DataFrame) -> DataFrame:
    return get_user_names(dim_user).withColumn("owner_id", F.col("user_id"))


def _aggregate_progress(enrollment_bitsets: DataFrame) -> DataFrame:
    """Compute `lessons_viewed` per mart row from bitsets whose `owner_id` is null for unknown users.

    A known user's bitsets are disjoint, so only their bit counts are shuffled. Each user's rows stay in one
    partition, so the name compresses well.
    """
    is_unknown_user = F.col("owner_id").isNull()
    group_keys = ["user_id", "pool", "user_name", "course_id"]
    bitsets = enrollment_bitsets.select(
        F.col("owner_id").alias("user_id"),
        "user_name",
        F.when(is_unknown_user, F.col("course_id")).alias("pool"),
        *(
            F.when(is_unknown_user, F.col(name)).alias(name)
            for name in ("word", "bits")
        ),
        "course_id",
        F.when(~is_unknown_user, F.bit_count("bits")).alias("size"),
    )
    grouped_by_word = spread(
        bitsets.repartition(*group_keys[:2]), group_keys[:2]
    ).groupBy(*group_keys, "word")
    bit_counts = grouped_by_word.agg(
        F.coalesce(F.sum("size"), F.bit_count(F.bit_or("bits"))).alias("size")
    )
    return bit_counts.groupBy(group_keys).agg(
        zero_if_null(F.sum("size")).alias("lessons_viewed")
    )


def _can_broadcast_courses(dim_course: DataFrame) -> bool:
    return fits_broadcast(dim_course.select("course_id", "title"))


def _join_courses(
    df: DataFrame, courses: DataFrame, dim_course: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `courses`, broadcasting it if `dim_course` is small enough.

    `courses` has no more rows than `dim_course`, which Spark would only discover after a shuffle.
    """
    if _can_broadcast_courses(dim_course):
        return df.join(F.broadcast(courses), "course_id", how)
    return lookup_join(df, courses, "course_id", how)


def get_user_names(dim_user: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `user_name`) pairs."""
    return (
        filter_not_null(dim_user, "user_id")
        .select("user_id", F.col("name").alias("user_name"))
        .distinct()
    )


def build_completion_rows(
    dim_course: DataFrame, dim_lesson: DataFrame, progress: DataFrame
) -> DataFrame:
    """Build the completion mart's rows from `lessons_viewed` per `user_id`, `user_name` and `course_id`."""
    titles = dim_course.select(
        "course_id", F.col("title").alias("course_title")
    ).distinct()
    courses = titles.join(
        counted(dim_lesson, ["course_id"], "lessons_in_course"), "course_id"
    )
    return _join_courses(progress, courses, dim_course).select(
        "user_id",
        "user_name",
        "course_id",
        "course_title",
        "lessons_in_course",
        "lessons_viewed",
        completion_rate().alias("completion_rate"),
    )


def completion_rate(viewed_col: str = "lessons_viewed") -> Column:
    """Return the ratio of `viewed_col` to `lessons_in_course`, rounded to two decimal places."""
    return rounded_ratio(viewed_col, "lessons_in_course")


def lesson_popularity_from_totals(
    dim_lesson: DataFrame,
    dim_course: DataFrame,
    totals: DataFrame,
    default_views: int = 1,
) -> DataFrame:
    """Build `lesson_popularity` from the view fact's `lesson_totals`, using `default_views` for unviewed lessons."""
    courses = counted(
        dim_course, ["course_id", F.col("title").alias("course_title")], "copies"
    )
    lessons = (
        _join_courses(dim_lesson, courses, dim_course, "left")
        .groupBy(
            "lesson_id",
            F.col("title").alias("lesson_title"),
            F.when(F.col("copies").isNotNull(), F.col("course_id")).alias("course_id"),
            "course_title",
        )
        .agg(F.sum(F.coalesce("copies", F.lit(1))).alias("copies"))
    )
    return lessons.join(totals, "lesson_id", "left").select(
        "lesson_id",
        "lesson_title",
        "course_id",
        "course_title",
        (F.col("copies") * F.coalesce("views", F.lit(default_views))).alias(
            "total_views"
        ),
        zero_if_null("unique_users").alias("unique_users"),
        "first_view",
        "last_view",
    )
