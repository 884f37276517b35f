"""Maintain the view fact incrementally: batch loads, date range reloads and late-arriving lesson backfills."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart import schemas
from edumart.functions.times import start_of_day
from edumart.jobs.core import get_star_table
from edumart.operators.frames import select_distinct_not_null, union_with_label
from edumart.operators.joins import salted_join, filter_new_rows
from edumart.plans.star import VIEW_FACT, view_fact
from edumart.session import run_concurrently
from edumart.sources.parquet import read_tables
from edumart.storage.layout import ByPeriod
from edumart.storage.table import Table
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer

PENDING_VIEWS_SCHEMA = schemas.extend_schema(
    schemas.FACT_LESSON_VIEWS, status=schemas.TEXT
)


def load_view_batch(
    core: Layer, views: DataFrame, lessons: DataFrame, load_number: int
) -> None:
    """Append a batch to the view fact. The first is loaded in full; later ones are deduplicated against the fact.

    Batches overlap and may contain views of any age, so new views are found by comparison rather than by
    a high-water mark, which also makes reruns idempotent. A resent view keeps its original timestamp, so
    only the days that the batch covers are scanned. Appended rows are tagged with `load_number`.
    """
    fact_schema = schemas.extend_schema(
        schemas.FACT_LESSON_VIEWS, load_number=schemas.INTEGER
    )
    fact = core.table(VIEW_FACT, fact_schema, ByPeriod("viewed_at", "day"))
    if fact.exists():
        fact.add_columns(load_number=schemas.INTEGER)
        views = new_views(fact, views)
    fact.append(view_fact(views, lessons).withColumn("load_number", F.lit(load_number)))


def new_views(fact: Table, views: DataFrame) -> DataFrame:
    """Return the distinct `views` missing from the fact. A day-partitioned fact is pruned to their days."""
    view_columns = schemas.LESSON_VIEWS.names
    return filter_new_rows(
        views.select(view_columns).distinct(),
        fact.read_near(views, "viewed_at"),
        view_columns,
    )


def reload_days(
    core: Layer, views: DataFrame, lessons: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite an inclusive date range of a day-partitioned fact, leaving other partitions' files untouched."""
    if start_date > end_date:
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    viewed_at = F.col("viewed_at")
    in_range_df = views.filter(
        (viewed_at >= start_of_day(start_date))
        & (viewed_at < start_of_day(end_date + timedelta(days=1)))
    )
    get_star_table(core, VIEW_FACT, by_day=True).replace_days(
        view_fact(in_range_df, lessons), start_date, end_date
    )


class PendingViewLoader:
    """Loads views into the fact, keeping unmatched views in a pending table until their lesson arrives."""

    def __init__(self, core: Layer):
        self.fact = get_star_table(core, VIEW_FACT)
        self.held = core.table("held_lesson_views", PENDING_VIEWS_SCHEMA)

    def load(self, views: DataFrame, lessons: DataFrame, load: Load) -> None:
        """Load a batch. After a failure, a retry with the same `load` performs only the missing write."""
        self._release()
        unmatched_df = _find_unmatched_views(views, lessons).withColumn(
            "status", F.lit("waiting")
        )
        rows_by_table = {self.fact: view_fact(views, lessons), self.held: unmatched_df}
        run_concurrently(
            self.fact.spark,
            lambda table: table.append(rows_by_table[table], load),
            rows_by_table,
        )

    def retry(self, lessons: DataFrame) -> DataFrame:
        """Match all pending views against `lessons`, and return them as `recovered` or still `waiting`.

        The statuses are persisted before any row is moved, so an interrupted retry is completed by the
        next call, even one with different lessons, and no view is lost or loaded twice.
        """
        self._release()
        views = self.held.read()
        views_by_status = {
            "recovered": view_fact(views, lessons),
            "waiting": _find_unmatched_views(views, lessons),
        }
        self.held.replace(
            union_with_label("status", views_by_status),
            properties={"releasing": self.held.version().number + 1},
        )
        outcome_df = self.held.read()
        self._release()
        return outcome_df

    def _release(self) -> None:
        """Move any views marked as recovered from the pending table to the fact."""
        if version_number := self.held.version().properties.get("releasing"):
            pending_df = self.held.read()
            is_recovered = F.col("status") == "recovered"
            self.fact.append(
                pending_df.filter(is_recovered).drop("status"),
                Load("held views", version_number),
            )
            self.held.replace(pending_df.filter(~is_recovered), properties={})


def fact_views_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both batches of views, deduplicating the second, and return the stored fact."""
    lessons, *batches = read_tables(
        spark, data_dir, "lessons", "lesson_views", "lesson_views_next"
    )
    core = Layer.scratch(spark)
    for load_number, views in enumerate(batches, start=1):
        load_view_batch(core, views, lessons, load_number)
    return core.read(VIEW_FACT)


def fact_views_day_reload(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 8, 1),
    end_date: date = date(2025, 8, 31),
) -> DataFrame:
    """Reload a date range with the updated lessons and return the stored fact aggregated by day and course."""
    views, lessons, updated_lessons = read_tables(
        spark, data_dir, "lesson_views", "lessons", "lessons_next"
    )
    core = Layer.scratch(spark)
    get_star_table(core, VIEW_FACT, by_day=True).append(view_fact(views, lessons))
    reload_days(core, views, updated_lessons, start_date, end_date)
    by_day_and_course = core.read(VIEW_FACT).groupBy(
        F.to_date("viewed_at").alias("view_date"), "course_id"
    )
    return by_day_and_course.agg(
        F.count("*").alias("views"), F.count_distinct("user_id").alias("unique_users")
    )


def late_lesson_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defer views of unknown lessons, retry them against the updated lessons and return their statuses."""
    views, lessons, updated_lessons = read_tables(
        spark, data_dir, "lesson_views", "lessons", "lessons_next"
    )
    loader = PendingViewLoader(Layer.scratch(spark))
    loader.load(views, lessons, Load("lesson_views"))
    return loader.retry(updated_lessons)


def _find_unmatched_views(views: DataFrame, lessons: DataFrame) -> DataFrame:
    lesson_ids_df = select_distinct_not_null(lessons, "lesson_id")
    return salted_join(
        views.select(schemas.LESSON_VIEWS.names),
        lesson_ids_df,
        "lesson_id",
        "left_anti",
    )
