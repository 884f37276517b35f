"""Low-cost approximate reports using sketches: bounded-size summaries that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.numbers import zero_if_null
from edumart.functions.times import start_of_month, interval_to_seconds
from edumart.operators.frames import select_distinct_not_null, filter_not_null
from edumart.operators.joins import salted_join
from edumart.operators.ordering import explode_range, add_global_row_number
from edumart.operators.sequences import Timeline, apply_per_timeline
from edumart.plans import basics
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.scratch import materialize
from edumart.storage.warehouse import Layer

# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION_BITS = 14
PERCENTILE_ACCURACY = 2_000
# Tracking this many keys keeps a sketch's count error below 0.05% of the total row count.
MAX_TRACKED_KEYS = 6_000
MERGE_GROUPS = 256


def estimate_lesson_viewers(views: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct viewer count for each lesson in `lessons`."""
    approx_users = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", HLL_PRECISION_BITS)
    )
    totals = views.groupBy("lesson_id").agg(
        F.count("*").alias("views"), approx_users.alias("approx_users")
    )
    lesson_stats = select_distinct_not_null(lessons, "lesson_id").join(
        totals, "lesson_id", "left"
    )
    return lesson_stats.select(
        "lesson_id",
        *(zero_if_null(name).alias(name) for name in ("views", "approx_users")),
    )


def approx_lesson_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per lesson, for a cheaper popularity report."""
    return estimate_lesson_viewers(
        *read_tables(spark, data_dir, "lesson_views", "lessons")
    )


def build_daily_viewer_sketches(views: DataFrame, lessons: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of viewers per course and day. Sketches from later batches can be appended."""
    valid_views = filter_not_null(views, "user_id", "viewed_at")
    return (
        salted_join(valid_views, basics.get_course_lessons(lessons), "lesson_id")
        .groupBy("course_id", F.to_date("viewed_at").alias("view_date"))
        .agg(F.hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate monthly (`month`) and all-time (`all`) distinct viewers per course."""
    sketches_with_month = sketches.withColumn("view_month", start_of_month("view_date"))
    reach = sketches_with_month.groupingSets(
        [["course_id", "view_month"], ["course_id"]], "course_id", "view_month"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    grain = F.when(F.col("view_month").isNull(), "all").otherwise("month")
    return reach.select("course_id", grain.alias("grain"), "view_month", "approx_users")


def approx_course_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily viewer sketches per course and merge them to estimate monthly and total reach."""
    sketch_table = Layer.scratch(spark).table("course_viewer_sketches")
    sketch_table.append(
        build_daily_viewer_sketches(
            *read_tables(spark, data_dir, "lesson_views", "lessons")
        )
    )
    return estimate_reach(sketch_table.read())


def estimate_gap_percentiles(
    views: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of the whole seconds between a user's consecutive distinct view timestamps."""

    def pair_with_previous_view(df: DataFrame, timeline: Timeline) -> DataFrame:
        return filter_not_null(
            timeline.previous(timeline.distinct(df), "viewed_at", "earlier"), "earlier"
        )

    gap_seconds = interval_to_seconds(F.col("viewed_at") - F.col("earlier"))
    percentile_values = F.percentile_approx(
        gap_seconds, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        apply_per_timeline(
            filter_not_null(views.select("user_id", "viewed_at")),
            ["user_id"],
            "viewed_at",
            pair_with_previous_view,
        )
        .groupBy(start_of_month("viewed_at").alias("view_month"))
        .agg(F.count("*").alias("gaps"), percentile_values.alias("values"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "values")).alias(
                "pct", "gap_seconds"
            ),
        )
        .select("view_month", "pct", "gaps", "gap_seconds")
    )


def approx_view_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between a learner's views, for tuning session and inactivity thresholds."""
    return estimate_gap_percentiles(read_table(spark, data_dir, "lesson_views"))


def estimate_heavy_hitters(
    df: DataFrame, key_columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values of each key column estimated to occur in at least `min_share` of all rows.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so that no single task
    receives all of them.
    """
    max_tracked = F.lit(MAX_TRACKED_KEYS)
    partial_sketch = F.call_function("approx_top_k_accumulate", "value", max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "summary", max_tracked)
    top_items = F.call_function(
        "approx_top_k_estimate",
        "summary",
        F.lit(min(MAX_TRACKED_KEYS, int(2 / min_share))),
    )
    return (
        df.unpivot([], list(key_columns), "column_name", "value")
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "group")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("summary"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("summary"))
        .select(
            "column_name", "rows", F.inline(top_items).alias("key_value", "approx_rows")
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= F.col("rows") * min_share)
        )
        .drop("rows")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find hot lesson and user keys: by default, all with at least 0.5% of the views and none below 0.4%."""
    views = read_table(spark, data_dir, "lesson_views")
    return estimate_heavy_hitters(views, ["user_id", "lesson_id"], min_share)


def estimate_category_overlap(
    views: DataFrame, lessons: DataFrame, courses: DataFrame
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of categories with viewers."""
    lesson_categories = materialize(basics.get_lesson_categories(lessons, courses))
    category_sketches = (
        salted_join(filter_not_null(views, "user_id"), lesson_categories, "lesson_id")
        .groupBy("category")
        .agg(F.hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("sketch"))
    )
    # The output has one row per category pair, but the self-join uses only sketches, not individual viewers.
    numbered_sketches = add_global_row_number(category_sketches, ["category"])
    exploded_sketches = explode_range(
        numbered_sketches.toDF("position_b", "category_b", "b"),
        F.col("position_b") - 1,
        "position_a",
    )
    pairs = exploded_sketches.join(
        numbered_sketches.toDF("position_a", "category_a", "a"), "position_a"
    )

    size_a, size_b, raw_union_size = map(
        F.hll_sketch_estimate, ("a", "b", F.hll_union("a", "b"))
    )
    union_size = F.least(F.greatest(raw_union_size, size_a, size_b), size_a + size_b)
    intersection_size = size_a + size_b - union_size
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        intersection_size.alias("approx_both"),
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many viewers each pair of course categories has in common."""
    return estimate_category_overlap(
        *read_tables(spark, data_dir, "lesson_views", "lessons", "courses")
    )
