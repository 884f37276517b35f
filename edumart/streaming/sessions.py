"""Incremental sessionization that handles late views extending or merging study sessions.

Spark's `session_window` needs a watermark to emit results and then drops late views. The session table
serves as the state instead: each micro-batch is merged with the stored sessions it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edumart import schemas
from edumart.functions.times import interval_literal, time_bucket
from edumart.operators.frames import filter_not_null, union_all
from edumart.operators.sequences import assign_run_ids
from edumart.operators.sizes import spread
from edumart.operators.skew import aggregate_in_small_partitions
from edumart.reports.learners import SESSION_GAP
from edumart.sources.parquet import stream_tables
from edumart.storage.changes import build_tombstones
from edumart.storage.layout import ByPeriod
from edumart.storage.scratch import Scratch
from edumart.storage.table import Table
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer
from edumart.streaming.runner import StreamRun

SESSION_SCHEMA = schemas.columns(
    user_id=schemas.ID,
    session_start=schemas.TIMESTAMP,
    session_end=schemas.TIMESTAMP,
    views=schemas.COUNT,
)
SESSION_KEY = ["user_id", "session_start"]


def get_session_table(marts: Layer) -> Table:
    """Return the session table, partitioned by the month of `session_end`."""
    return marts.table(
        "study_sessions", SESSION_SCHEMA, ByPeriod("session_end", "month")
    )


def upsert_sessions(
    sessions: Table, views: DataFrame, load: Load, gap: timedelta = SESSION_GAP
) -> None:
    """Sessionize `views` and upsert the result, replacing any stored sessions they extend or merge.

    Views are pre-aggregated into time buckets of length `gap` to limit skew: even a shared account
    produces at most one span per bucket.
    """
    if sessions.has_taken(load):
        return
    view_spans = filter_not_null(views, "user_id", "viewed_at").select(
        "user_id", "viewed_at", "viewed_at", F.lit(1)
    )
    view_spans = view_spans.toDF(*SESSION_SCHEMA.names)
    partition_keys = ["user_id"]

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        return _aggregate_spans(
            df.withColumn("part", time_bucket("session_start", gap))
        )

    if not sessions.exists():
        sessions.append(
            aggregate_in_small_partitions(
                view_spans,
                partition_keys,
                lambda df: _sessionize_spans(aggregate_by_bucket(df), gap),
            ),
            load,
        )
        return
    with Scratch(sessions.spark) as scratch:
        spans = scratch.keep(
            aggregate_in_small_partitions(
                view_spans, partition_keys, aggregate_by_bucket
            )
        )
        affected_sessions = scratch.keep(_find_affected_sessions(sessions, spans, gap))
        merged_sessions = _sessionize_spans(
            spread(affected_sessions.unionByName(spans), partition_keys), gap
        )
        sessions.upsert(
            union_all(
                [
                    merged_sessions,
                    build_tombstones(affected_sessions.select(SESSION_KEY)),
                ]
            ),
            SESSION_KEY,
            load,
        )


def start_study_sessions(
    views: DataFrame, marts: Layer, run: StreamRun
) -> StreamingQuery:
    """Start a query that updates the session table, including sessions that are still open."""
    sessions = get_session_table(marts)
    return run.start(views, lambda batch, load: upsert_sessions(sessions, batch, load))


def stream_study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build learners' study sessions from a stream of views and return them."""
    views = stream_tables(spark, data_dir, "lesson_views")
    marts = Layer.scratch(spark)
    start_study_sessions(views, marts, StreamRun.scratch(spark)).awaitTermination()
    return get_session_table(marts).read()


def _find_affected_sessions(
    sessions: Table, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions that overlap the time range of each user's new `spans`, padded by `gap`."""
    earliest = F.col("session_start") - interval_literal(gap)
    latest = F.col("session_end") + interval_literal(gap)
    time_ranges = spans.groupBy("user_id").agg(
        F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
    )
    overlaps_range = (F.col("session_end") >= F.col("earliest")) & (
        F.col("session_start") <= F.col("latest")
    )
    candidates = sessions.read_near(spans, earliest, onwards=True)
    return (
        candidates.join(time_ranges, "user_id")
        .filter(overlaps_range)
        .select(SESSION_SCHEMA.names)
    )


def _sessionize_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    return _aggregate_spans(
        assign_run_ids(spans, ["user_id"], "session_start", "session_end", gap, "part")
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one per `user_id` and `part`, summing their view counts."""
    merged = spans.groupBy("user_id", "part").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("views").alias("views"),
    )
    return merged.drop("part")
