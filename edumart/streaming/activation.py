"""Join enrollments to views to find the users who start a course within a day of enrolling.

A stream-stream outer join requires watermarks and drops late data. Here either side may be arbitrarily
late: views are partitioned by month, and each micro-batch reprocesses only the enrollments it can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edumart import schemas
from edumart.functions.casts import align_by_name
from edumart.functions.times import interval_literal
from edumart.operators.frames import select_distinct_not_null, union_all
from edumart.operators.joins import lookup_join, salted_join, filter_new_rows
from edumart.operators.sequences import as_of_join
from edumart.plans.basics import ENROLLMENT_KEY, filter_valid_views, get_course_lessons
from edumart.sources.parquet import read_table, stream_tables
from edumart.storage.layout import ByPeriod
from edumart.storage.scratch import Scratch
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer
from edumart.streaming.runner import StreamRun

ACTIVATION_WINDOW = timedelta(hours=24)

ENROLLMENT_COLUMNS = schemas.ENROLLMENTS.names
ACTIVATION_SCHEMA = schemas.extend_schema(
    schemas.ENROLLMENTS, first_view=schemas.TIMESTAMP, activated=schemas.BOOLEAN
)
COURSE_VIEW_SCHEMA = schemas.columns(
    user_id=schemas.ID, course_id=schemas.ID, viewed_at=schemas.TIMESTAMP
)


class ActivationTracker:
    """Maintains one row per distinct enrollment, with its first view within the activation window."""

    def __init__(self, marts: Layer, lessons: DataFrame):
        self.listed = get_course_lessons(lessons)
        self.views = marts.table(
            "course_views", COURSE_VIEW_SCHEMA, ByPeriod("viewed_at", "month")
        )
        self.activations = marts.table(
            "enrollment_activation", ACTIVATION_SCHEMA, ByPeriod("enrolled_at", "month")
        )

    def apply(self, enrollments: DataFrame, views: DataFrame, load: Load) -> None:
        """Join new enrollments to all stored views and stored enrollments to new views, then upsert the changes."""
        if self.activations.has_taken(load):
            return
        course_views = salted_join(filter_valid_views(views), self.listed, "lesson_id")
        self.views.merge_small_folders()
        self.views.append(course_views.select(COURSE_VIEW_SCHEMA.names), load)
        valid_enrollments = select_distinct_not_null(enrollments, *ENROLLMENT_COLUMNS)
        new_views = self.views.written_by(load)
        with Scratch(self.activations.spark) as scratch:
            new_enrollments = scratch.keep(
                filter_new_rows(
                    valid_enrollments,
                    self.activations.read_near(valid_enrollments, "enrolled_at"),
                    ENROLLMENT_COLUMNS,
                )
            )
            activation_dfs = [align_by_name(new_enrollments, ACTIVATION_SCHEMA)]
            view_dfs = [new_views]
            if self.activations.exists():
                activation_dfs.append(scratch.keep(self._enrollments_near(new_views)))
                view_dfs.append(scratch.keep(self._views_near(new_enrollments)))
            self.activations.upsert(
                _get_activation_updates(union_all(activation_dfs), union_all(view_dfs)),
                ENROLLMENT_COLUMNS,
                load,
            )

    def _enrollments_near(self, views: DataFrame) -> DataFrame:
        """Return stored enrollments whose window overlaps the time range of `views` for the same user and course."""
        earliest = F.col("viewed_at") - interval_literal(ACTIVATION_WINDOW)
        time_ranges = views.groupBy(ENROLLMENT_KEY).agg(
            F.min(earliest).alias("from"), F.max("viewed_at").alias("to")
        )
        candidates = lookup_join(
            self.activations.read_near(views, earliest, "viewed_at"),
            time_ranges,
            ENROLLMENT_KEY,
        )
        return candidates.filter(
            F.col("enrolled_at").between(F.col("from"), F.col("to"))
        ).drop("from", "to")

    def _views_near(self, enrollments: DataFrame) -> DataFrame:
        """Return stored views matching `enrollments` on user and course, from the partitions their windows overlap."""
        candidates = self.views.read_near(
            enrollments, "enrolled_at", _get_activation_deadline()
        )
        return lookup_join(
            candidates,
            enrollments.select(ENROLLMENT_KEY).distinct(),
            ENROLLMENT_KEY,
            "left_semi",
        )


def start_enrollment_activation(
    enrollments: DataFrame, views: DataFrame, tracker: ActivationTracker, run: StreamRun
) -> StreamingQuery:
    """Start a query that updates the activation table from the enrollment and view streams."""
    return run.start_together([enrollments, views], tracker.apply)


def stream_enrollment_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the enrollment and view streams and return whether each enrollment had a view within a day."""
    tracker = ActivationTracker(
        Layer.scratch(spark), read_table(spark, data_dir, "lessons")
    )
    enrollments, views = (
        stream_tables(spark, data_dir, name) for name in ("enrollments", "lesson_views")
    )
    start_enrollment_activation(
        enrollments, views, tracker, StreamRun.scratch(spark)
    ).awaitTermination()
    return tracker.activations.read()


def _get_activation_updates(activations: DataFrame, views: DataFrame) -> DataFrame:
    """Return rows to upsert: new enrollments (null `activated`) and those with a new or earlier first view."""
    events = views.withColumn("enrolled_at", F.col("viewed_at"))
    joined = as_of_join(
        activations, events, ENROLLMENT_KEY, "enrolled_at", "viewed_at", forward=True
    )
    first_view = F.least(
        "first_view",
        F.when(F.col("viewed_at") <= _get_activation_deadline(), F.col("viewed_at")),
    )
    changed = joined.filter(
        F.col("activated").isNull() | ~first_view.eqNullSafe(F.col("first_view"))
    )
    return changed.select(
        *ENROLLMENT_COLUMNS,
        first_view.alias("first_view"),
        first_view.isNotNull().alias("activated")
    )


def _get_activation_deadline() -> Column:
    return F.col("enrolled_at") + interval_literal(ACTIVATION_WINDOW)
