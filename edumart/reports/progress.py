"""Course progress reports. A single view completes a lesson, regardless of when it occurred."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart import schemas
from edumart.functions.numbers import zero_if_null, rounded_ratio, sum_if
from edumart.operators.frames import counted, select_distinct_not_null, filter_not_null
from edumart.operators.joins import lookup_join, reusable_join
from edumart.operators.sequences import as_of_join
from edumart.plans import basics
from edumart.plans.basics import ENROLLMENT_KEY
from edumart.sources.parquet import read_tables

VALID_AGE_RANGE = (0, 119)
MIN_DATE_SQL = "DATE '-200000-01-01'"


def compute_enrollment_completion(
    enrollments: DataFrame, lessons: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute completion per enrollment over distinct lessons. The rate is null for courses with no lessons."""
    progress = basics.compute_enrollment_progress(
        enrollments, basics.build_viewed_bitsets(views, lessons)
    )
    return (
        lookup_join(progress, basics.count_course_lessons(lessons), "course_id", "left")
        .select(
            *ENROLLMENT_KEY,
            zero_if_null("lesson_count").alias("lessons_in_course"),
            "lessons_viewed"
        )
        .withColumn(
            "completion_rate", rounded_ratio("lessons_viewed", "lessons_in_course")
        )
    )


def completion_all_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completion per enrollment. Unlike the mart, this keeps unknown users separate and drops no courses."""
    return compute_enrollment_completion(
        *read_tables(spark, data_dir, "enrollments", "lessons", "lesson_views")
    )


def summarize_courses(
    courses: DataFrame, lessons: DataFrame, enrollments: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute each catalog course's lesson count, enrolled, started and completed users, and mean progress."""
    progress = basics.compute_enrollment_progress(
        enrollments, basics.build_viewed_bitsets(views, lessons)
    )
    histogram = counted(progress, ["course_id", "lessons_viewed"], "users")
    viewed = F.col("lessons_viewed")
    lesson_count = F.col("lesson_count")
    return (
        select_distinct_not_null(courses, "course_id")
        .join(basics.count_course_lessons(lessons), "course_id", "left")
        .join(histogram, "course_id", "left")
        .groupBy("course_id")
        .agg(
            zero_if_null(F.max(lesson_count)).alias("lesson_count"),
            zero_if_null(F.sum("users")).alias("enrolled_users"),
            sum_if(viewed > 0, "users").alias("started_users"),
            sum_if(viewed == lesson_count, "users").alias("completed_users"),
            (
                F.sum(viewed * F.col("users")) / F.sum("users") / F.max(lesson_count)
            ).alias("mean_progress"),
        )
    )


def course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users enrolled in, started and completed each course, and their mean progress."""
    tables = read_tables(
        spark, data_dir, "courses", "lessons", "enrollments", "lesson_views"
    )
    return summarize_courses(*tables)


def aggregate_completion_by_group(
    users: DataFrame,
    courses: DataFrame,
    lessons: DataFrame,
    enrollments: DataFrame,
    views: DataFrame,
) -> DataFrame:
    """Aggregate completion for known users and courses by category (the minimum per course) and age decade.

    As in the mart, the rate's denominator is the course's lesson row count. Out-of-range ages are treated as null.
    """
    age = F.max("age")
    decade = F.when(age.between(*VALID_AGE_RANGE), age - age % 10)
    user_decades = users.groupBy("user_id").agg(decade.alias("age_decade"))
    categories = courses.groupBy("course_id").agg(F.min("category").alias("category"))
    catalog = categories.join(
        counted(lessons, ["course_id"], "lesson_rows"), "course_id"
    )

    progress = basics.compute_enrollment_progress(
        enrollments, basics.build_viewed_bitsets(views, lessons)
    )
    viewed = F.col("lessons_viewed")
    lesson_row_count = F.col("lesson_rows")
    return (
        lookup_join(
            lookup_join(progress, user_decades, "user_id"), catalog, "course_id"
        )
        .groupBy("category", "age_decade")
        .agg(
            F.count("*").alias("enrolled"),
            F.count_if(viewed == 0).alias("not_started"),
            F.count_if(viewed == lesson_row_count).alias("completed"),
            F.avg(viewed / lesson_row_count).alias("mean_rate"),
        )
    )


def completion_by_category_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare course completion across course categories and learner ages."""
    return aggregate_completion_by_group(
        *read_tables(spark, data_dir, *schemas.OPERATIONAL_TABLES)
    )


def compute_completion_times(
    enrollments: DataFrame, lessons: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute each course's completion count and the median and p90 days from enrollment to completion.

    The percentiles are exact. They come from a histogram of days, whose size is bounded by the date range.
    """
    progress = (
        lookup_join(
            basics.get_first_views(views),
            basics.get_course_lessons(lessons),
            "lesson_id",
        )
        .groupBy(ENROLLMENT_KEY)
        .agg(
            F.count("*").alias("lesson_count"), F.max("first_view").alias("finished_at")
        )
        .join(basics.get_first_enrollments(enrollments), ENROLLMENT_KEY)
    )
    days = F.datediff(F.to_date("finished_at"), F.to_date("enrolled_at"))
    histogram = lookup_join(
        counted(progress, ["course_id", "lesson_count", days.alias("days")], "users"),
        basics.count_course_lessons(lessons),
        ["course_id", "lesson_count"],
    )
    window = Window.partitionBy("course_id")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("users").over(window.orderBy("days")),
            "finishers": F.sum("users").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("finishers") * percent, F.col("days")
            )
        )

    per_course = cumulative_counts.groupBy("course_id", "finishers")
    return per_course.agg(
        percentile(50).alias("median_days"), percentile(90).alias("p90_days")
    )


def time_to_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days learners took to complete each course."""
    return compute_completion_times(
        *read_tables(spark, data_dir, "enrollments", "lessons", "lesson_views")
    )


def attribute_views(
    views: DataFrame, lessons: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Return each valid view fact with its `enrolled_on` date as of the view date and an enrollment `status`."""
    course_lessons = lessons.select("lesson_id", "course_id")
    fact_views = reusable_join(
        basics.filter_valid_views(views), course_lessons, "lesson_id"
    )
    dated_views = fact_views.withColumn(
        "day", F.to_date("viewed_at").cast("timestamp_ntz")
    )

    # Add a sentinel row (null `enrolled_on`) at the minimum date so views before enrollment still match.
    enrollment_dates = F.explode(F.array(F.to_date("enrolled_at"), F.lit(None)))
    signups = (
        filter_not_null(enrollments, "enrolled_at")
        .withColumn("enrolled_on", enrollment_dates)
        .withColumn(
            "day", F.coalesce("enrolled_on", F.expr(MIN_DATE_SQL)).cast("timestamp_ntz")
        )
        .withColumn("signup", F.struct("enrolled_on"))
    )
    status = (
        F.when(F.col("signup").isNull(), "not_enrolled")
        .when(F.col("signup.enrolled_on").isNull(), "before_enrollment")
        .otherwise("enrolled")
    )
    attributed = as_of_join(dated_views, signups, ENROLLMENT_KEY, "day", "signup")
    return attributed.select(
        *schemas.FACT_LESSON_VIEWS.names, "signup.enrolled_on", status.alias("status")
    )


def view_enrollment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each view to the enrollment active on that date, flagging views before or without enrollment."""
    return attribute_views(
        *read_tables(spark, data_dir, "lesson_views", "lessons", "enrollments")
    )
