"""Reports with one row per learner or study session."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.functions.numbers import deterministic_max_by, zero_if_null
from edumart.functions.times import interval_literal, start_of_day
from edumart.operators.bitsets import get_bit_mask, count_set_bits, get_word_index
from edumart.operators.frames import counted, select_distinct_not_null, filter_not_null
from edumart.operators.joins import salted_join
from edumart.operators.sequences import Timeline, apply_per_timeline
from edumart.operators.skew import aggregate_in_small_partitions
from edumart.plans import basics
from edumart.plans.star import filter_known_lesson_views
from edumart.sources.parquet import read_table, read_tables

SESSION_GAP = timedelta(minutes=30)
BURST_WINDOW = timedelta(minutes=5)
MIN_BURST_VIEWS = 20


def viewing_habits(views: DataFrame) -> DataFrame:
    """Compute `views`, distinct `lessons_viewed` and `active_days`, `last_view` and `top_course_id` per user.

    Each input row has a `course_id` and represents `copies` views. A single pass builds each user's lesson
    bitset, day bitset and view counts per course. Unlike grouping sets, this avoids another shuffle when
    the input is already partitioned by user.
    """
    lesson_id = F.col("lesson_id")
    epoch_day = F.unix_date(F.to_date("viewed_at"))
    views_with_day_bits = filter_not_null(views, "user_id").withColumns(
        {"day_word": get_word_index(epoch_day), "day_bit": get_bit_mask(epoch_day)}
    )
    is_lesson_facet, is_day_facet, is_course_facet = (
        F.col("facet") == facet for facet in range(3)
    )
    word_index = F.when(is_lesson_facet, get_word_index(lesson_id)).when(
        is_day_facet, F.col("day_word")
    )
    facet_keys = {
        "word": word_index,
        "course_id": F.when(is_course_facet, F.col("course_id")),
    }
    exploded_views = views_with_day_bits.withColumn(
        "facet", F.explode(F.lit([0, 1, 2]))
    ).withColumns(facet_keys)
    partial_aggregates = exploded_views.groupBy("user_id", "facet", *facet_keys).agg(
        F.when(is_lesson_facet, F.bit_or(get_bit_mask(lesson_id))).alias("lessons"),
        F.when(is_day_facet, F.bit_or("day_bit")).alias("days"),
        F.when(is_course_facet, F.sum("copies")).alias("views"),
        F.max("viewed_at").alias("last_view"),
    )
    return partial_aggregates.groupBy("user_id").agg(
        F.sum("views").alias("views"),
        count_set_bits("lessons").alias("lessons_viewed"),
        count_set_bits("days").alias("active_days"),
        F.max("last_view").alias("last_view"),
        deterministic_max_by("course_id", "views").alias("top_course_id"),
    )


def profile_learners(
    users: DataFrame, enrollments: DataFrame, lessons: DataFrame, views: DataFrame
) -> DataFrame:
    """Return each user's enrolled course count and viewing metrics, counting views as the fact table does."""
    lesson_row_counts = counted(
        filter_not_null(lessons, "lesson_id"), ["lesson_id", "course_id"], "copies"
    )
    view_metrics = aggregate_in_small_partitions(
        views,
        ["user_id"],
        viewing_habits,
        lambda df: salted_join(df, lesson_row_counts, "lesson_id"),
    )
    count_columns = ("courses_enrolled", "views", "lessons_viewed", "active_days")
    return (
        select_distinct_not_null(users, "user_id")
        .join(basics.count_courses_per_user(enrollments), "user_id", "left")
        .join(view_metrics, "user_id", "left")
        .select(
            "user_id",
            *(zero_if_null(name).alias(name) for name in count_columns),
            "last_view",
            "top_course_id"
        )
    )


def learner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each learner's enrolled course count, viewing metrics and most viewed course."""
    return profile_learners(
        *read_tables(spark, data_dir, "users", "enrollments", "lessons", "lesson_views")
    )


def find_lapsed_users(
    users: DataFrame,
    lessons: DataFrame,
    enrollments: DataFrame,
    views: DataFrame,
    as_of_date: date,
    max_idle_days: int = 30,
) -> DataFrame:
    """Find known, enrolled users who last viewed a known lesson more than `max_idle_days` before `as_of_date`."""
    prior_views = filter_not_null(views, "user_id").filter(
        F.col("viewed_at") < start_of_day(as_of_date)
    )
    return (
        filter_known_lesson_views(prior_views, lessons)
        .groupBy("user_id")
        .agg(F.max("viewed_at").alias("last_view"))
        .withColumn("idle_days", F.datediff(F.lit(as_of_date), F.to_date("last_view")))
        .filter(F.col("idle_days") > max_idle_days)
        .join(select_distinct_not_null(users, "user_id"), "user_id")
        .join(basics.count_courses_per_user(enrollments), "user_id")
    )


def lapsed_learners(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 9, 1)
) -> DataFrame:
    """Report enrolled users whose last view is over 30 days old. The inactive mart does not cover these users."""
    tables = read_tables(
        spark, data_dir, "users", "lessons", "enrollments", "lesson_views"
    )
    return find_lapsed_users(*tables, as_of_date)


def sessionize(views: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. A view more than `gap` after the user's previous view starts a new session."""

    def aggregate_sessions(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.runs(df, gap, "session_number")
            .groupBy("user_id", "session_number")
            .agg(
                F.min("viewed_at").alias("session_start"),
                F.max("viewed_at").alias("session_end"),
                F.count("*").alias("views"),
                F.count_distinct("lesson_id").alias("lessons_viewed"),
            )
        )

    return apply_per_timeline(
        filter_not_null(views, "user_id", "viewed_at"),
        ["user_id"],
        "viewed_at",
        aggregate_sessions,
    )


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each learner's views into study sessions using a 30-minute inactivity timeout."""
    return sessionize(read_table(spark, data_dir, "lesson_views"))


def find_longest_streaks(views: DataFrame) -> DataFrame:
    """Return each user's active day count, streak count and longest streak, breaking ties by earliest start."""
    # Gaps and islands: date minus row number is constant within a streak. Each window partition has at most one row per day.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    streaks = (
        basics.get_active_periods(views, F.to_date("viewed_at").alias("day"))
        .withColumn("anchor", streak_key)
        .groupBy("user_id", "anchor")
        .agg(F.count("*").alias("days"), F.min("day").alias("start"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        deterministic_max_by("start", "days").alias("longest_start"),
    )


def study_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each learner's longest streak of consecutive study days."""
    return find_longest_streaks(read_table(spark, data_dir, "lesson_views"))


def find_bursts(
    views: DataFrame, window: timedelta = BURST_WINDOW, min_views: int = MIN_BURST_VIEWS
) -> DataFrame:
    """Return peak and burst view counts for users with at least `min_views` distinct views in a sliding `window`."""

    def aggregate_bursts(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.open_spans(
                timeline.distinct(df), interval_literal(window), "recent"
            )
            .filter(F.col("recent") >= min_views)
            .groupBy("user_id")
            .agg(
                F.max("recent").alias("peak_views"),
                deterministic_max_by("viewed_at", "recent").alias("peak_at"),
                F.count("*").alias("burst_views"),
            )
        )

    return apply_per_timeline(
        basics.filter_valid_views(views), ["user_id"], "viewed_at", aggregate_bursts
    )


def burst_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with implausibly high view rates, which inflate the mart metrics."""
    return find_bursts(read_table(spark, data_dir, "lesson_views"))
