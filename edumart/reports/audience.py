"""Audience reports by category, course and lesson."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.functions.numbers import deterministic_max_by, zero_if_null
from edumart.functions.times import start_of_month
from edumart.operators.bitsets import get_bit_mask, count_set_bits, get_word_index
from edumart.operators.frames import counted, filter_not_null
from edumart.operators.joins import lookup_join, reusable_join, salted_join
from edumart.operators.ordering import get_top_k_per_key
from edumart.operators.sequences import Timeline, apply_per_timeline
from edumart.plans import basics
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.scratch import materialize

# Grouping columns for each grain, ordered by Spark grouping ID.
GRAINS = {
    "category_month": ["category", "view_month"],
    "category": ["category"],
    "month": ["view_month"],
    "total": [],
}


def aggregate_views_by_category_and_month(
    views: DataFrame, lessons: DataFrame, courses: DataFrame
) -> DataFrame:
    """Aggregate views, viewers and lesson minutes at four grains. Duplicate lesson and course rows fan out views."""
    course_categories = counted(courses, ["course_id", "category"], "copies")
    weighted_minutes = F.round("duration_min").cast("long") * F.col("copies")
    lesson_weights = materialize(
        lookup_join(
            filter_not_null(lessons, "lesson_id"), course_categories, "course_id"
        )
        .groupBy("lesson_id", "category")
        .agg(
            F.sum("copies").alias("views"),
            zero_if_null(F.sum(weighted_minutes)).alias("minutes"),
        )
    )
    user_id = F.col("user_id")
    total_views = F.sum("views").alias("views")
    total_minutes = F.sum("minutes")
    grain = F.lit(list(GRAINS))[F.grouping_id().cast("int")]
    # Grouping sets replicate their input once per grain, so pre-aggregate the views into viewer bitsets.
    return (
        salted_join(views, lesson_weights, "lesson_id")
        .groupBy(
            get_word_index(user_id).alias("word"),
            "category",
            start_of_month("viewed_at").alias("view_month"),
        )
        .agg(
            total_views,
            F.bit_or(get_bit_mask(user_id)).alias("bits"),
            total_minutes.alias("minutes"),
        )
        .groupingSets(
            [["word", *columns] for columns in GRAINS.values()],
            "word",
            "category",
            "view_month",
        )
        .agg(
            grain.alias("grain"),
            total_views,
            F.bit_or("bits").alias("bits"),
            total_minutes.alias("minutes"),
        )
        .groupBy("grain", "category", "view_month")
        .agg(
            total_views,
            count_set_bits().alias("unique_users"),
            total_minutes.alias("lesson_minutes"),
        )
    )


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, viewers and lesson minutes by category and month, with subtotals and a grand total."""
    return aggregate_views_by_category_and_month(
        *read_tables(spark, data_dir, "lesson_views", "lessons", "courses")
    )


def get_top_lessons(
    views: DataFrame, lessons: DataFrame, courses: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` lessons per category by distinct viewers, breaking ties by lowest lesson ID."""
    lesson_categories = basics.get_lesson_categories(lessons, courses)
    viewer_counts = lookup_join(
        lesson_categories, basics.count_lesson_viewers(views), "lesson_id"
    )
    top_lessons = get_top_k_per_key(
        viewer_counts, "category", [F.desc("unique_users"), "lesson_id"], k
    )
    return top_lessons.select("category", "place", "lesson_id", "unique_users")


def top_lessons_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten lessons with the most viewers in each category."""
    return get_top_lessons(
        *read_tables(spark, data_dir, "lesson_views", "lessons", "courses")
    )


def compute_enrollment_growth(enrollments: DataFrame) -> DataFrame:
    """Compute new learners, their running total and the month-over-month change per course and month."""
    month = start_of_month("enrolled_at").alias("enrollment_month")
    monthly_counts = counted(
        basics.get_first_enrollments(enrollments), ["course_id", month], "new_users"
    )
    course_window = Window.partitionBy("course_id").orderBy("enrollment_month")
    is_consecutive_month = F.lag("enrollment_month").over(
        course_window
    ) == F.add_months("enrollment_month", -1)
    prev_month_users = F.when(
        is_consecutive_month, F.lag("new_users").over(course_window)
    ).otherwise(0)
    running_total = F.sum("new_users").over(course_window)
    return monthly_counts.withColumns(
        {
            "total_users": running_total,
            "monthly_change": F.col("new_users") - prev_month_users,
        }
    )


def course_enrollment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and cumulative learners per course and month."""
    return compute_enrollment_growth(read_table(spark, data_dir, "enrollments"))


def compute_peak_concurrency(views: DataFrame, lessons: DataFrame) -> DataFrame:
    """Compute each course's peak concurrent distinct views and peak time, assuming lessons are played in full."""
    lesson_durations = materialize(
        filter_not_null(lessons, "course_id", "lesson_id")
        .filter(F.col("duration_min") > 0)
        .groupBy("course_id", "lesson_id")
        .agg(F.make_dt_interval(secs=F.max("duration_min") * 60).alias("length"))
    )
    timestamped_views = filter_not_null(views, "viewed_at").select(
        "user_id", "lesson_id", "viewed_at"
    )

    def aggregate_peaks(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.open_spans(timeline.distinct(df), F.col("length"), "open")
            .groupBy("course_id")
            .agg(
                F.max("open").alias("peak_views"),
                deterministic_max_by("viewed_at", "open").alias("peak_at"),
            )
        )

    return apply_per_timeline(
        reusable_join(timestamped_views, lesson_durations, "lesson_id"),
        ["course_id"],
        "viewed_at",
        aggregate_peaks,
    )


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent views per course and when it was first reached."""
    return compute_peak_concurrency(
        *read_tables(spark, data_dir, "lesson_views", "lessons")
    )
