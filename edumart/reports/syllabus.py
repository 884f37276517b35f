"""Reports on progress in syllabus order: lesson drop-off and remaining lessons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.numbers import zero_if_null
from edumart.operators.bitsets import (
    get_bit_mask,
    build_bitsets,
    intersect_bitsets,
    count_set_bits,
    add_shared_prefix_length,
    get_word_index,
)
from edumart.operators.frames import counted, select_distinct_not_null, filter_not_null
from edumart.operators.joins import lookup_join
from edumart.operators.ordering import explode_range, add_row_number_per_key
from edumart.plans.basics import (
    ENROLLMENT_KEY,
    get_course_lessons,
    count_lesson_viewers,
)
from edumart.sources.parquet import read_tables
from edumart.storage.scratch import materialize


def compute_dropoff(lessons: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each course lesson's viewers, those who also viewed all earlier lessons, and the retention rate."""
    syllabus = _add_lesson_position(get_course_lessons(lessons))
    viewed = add_shared_prefix_length(
        _build_viewed_bitsets(views, syllabus), ENROLLMENT_KEY, "run"
    )
    prefix_lengths = viewed.groupBy(ENROLLMENT_KEY).agg(F.max("run").alias("run"))
    reached_positions = explode_range(
        counted(prefix_lengths, ["course_id", "run"], "users"), F.col("run"), "position"
    )
    funnel = materialize(
        reached_positions.groupBy("course_id", "position").agg(
            F.sum("users").alias("unbroken")
        )
    )
    starters = funnel.filter(F.col("position") == 1).select(
        "course_id", F.col("unbroken").alias("starters")
    )
    return (
        lookup_join(syllabus, count_lesson_viewers(views), "lesson_id", "left")
        .join(funnel, ["course_id", "position"], "left")
        .transform(lookup_join, starters, "course_id", "left")
        .select(
            "course_id",
            "lesson_id",
            F.col("position").cast("int"),
            zero_if_null("unique_users").alias("viewers"),
            zero_if_null("unbroken").alias("unbroken_viewers"),
            (zero_if_null("unbroken") / F.col("starters")).alias("retention"),
        )
    )


def lesson_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewer drop-off by lesson for each course."""
    return compute_dropoff(*read_tables(spark, data_dir, "lessons", "lesson_views"))


def compute_remaining_lessons(
    enrollments: DataFrame, lessons: DataFrame, views: DataFrame
) -> DataFrame:
    """Return the first unviewed lesson and the remaining lessons and minutes for each incomplete enrollment.

    Viewed totals are subtracted from course totals to avoid fanning out enrollments to one row per lesson.
    """
    minutes = F.greatest(F.round(F.max("duration_min")).cast("long"), F.lit(0))
    per_lesson = filter_not_null(lessons, "course_id", "lesson_id").groupBy(
        "course_id", "lesson_id"
    )
    syllabus = _add_lesson_position(per_lesson.agg(minutes.alias("minutes")))
    totals = syllabus.groupBy("course_id").agg(
        F.count("*").alias("lessons"), F.sum("minutes").alias("length")
    )

    progress = select_distinct_not_null(enrollments, *ENROLLMENT_KEY).join(
        _aggregate_viewed_lessons(views, syllabus), ENROLLMENT_KEY, "left"
    )
    remaining = lookup_join(progress, totals, "course_id").select(
        *ENROLLMENT_KEY,
        (zero_if_null("run") + 1).alias("position"),
        (F.col("lessons") - zero_if_null("lessons_done")).alias("lessons_left"),
        (F.col("length") - zero_if_null("minutes_done")).alias("minutes_left"),
    )
    return lookup_join(remaining, syllabus, ["course_id", "position"]).select(
        *ENROLLMENT_KEY,
        F.col("lesson_id").alias("next_lesson_id"),
        "lessons_left",
        "minutes_left",
    )


def remaining_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each enrolled learner's next lesson and how much of the course remains."""
    return compute_remaining_lessons(
        *read_tables(spark, data_dir, "enrollments", "lessons", "lesson_views")
    )


def _add_lesson_position(course_lessons: DataFrame) -> DataFrame:
    """Add `position` to distinct (course, lesson) pairs. Lessons are taught in ascending id order."""
    return materialize(
        add_row_number_per_key(course_lessons, "course_id", ["lesson_id"], "position")
    )


def _build_viewed_bitsets(
    views: DataFrame, syllabus: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build viewed-lesson bitsets per user and course, computing `extra_aggs` over each bitset word's lessons."""
    lesson_id = F.col("lesson_id")
    course_bitsets = syllabus.groupBy(
        "course_id", get_word_index(lesson_id).alias("word")
    ).agg(
        F.bit_or(get_bit_mask(lesson_id)).alias("bits"),
        (F.min("position") - 1).alias("earlier"),
        *extra_aggs,
    )
    return intersect_bitsets(
        build_bitsets(views, ["user_id"], "lesson_id"), course_bitsets
    )


def _aggregate_viewed_lessons(views: DataFrame, syllabus: DataFrame) -> DataFrame:
    """Compute the viewed prefix length (`run`), `lessons_done` and `minutes_done` per user and viewed course."""
    # A bitset word holds at most 64 lessons, so the collected list is bounded.
    durations = F.collect_list(
        F.struct(get_bit_mask(F.col("lesson_id")).alias("bit"), "minutes")
    ).alias("lengths")

    def add_if_viewed(total: Column, lesson: Column) -> Column:
        is_viewed = F.col("bits").bitwiseAND(lesson["bit"]) != 0
        return F.when(is_viewed, total + lesson["minutes"]).otherwise(total)

    viewed_minutes = F.aggregate("lengths", F.lit(0).cast("long"), add_if_viewed)
    viewed = _build_viewed_bitsets(views, syllabus, durations).withColumn(
        "minutes", viewed_minutes
    )
    per_enrollment = add_shared_prefix_length(viewed, ENROLLMENT_KEY, "run").groupBy(
        ENROLLMENT_KEY
    )
    return per_enrollment.agg(
        F.max("run").alias("run"),
        count_set_bits().alias("lessons_done"),
        F.sum("minutes").alias("minutes_done"),
    )
