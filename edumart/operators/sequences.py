"""Per-key time series operations: lag/lead, running totals, overlap counts, sessionization and as-of joins.

Regular keys need one shuffle and standard window functions. That would send all rows of a hot key, such as a
shared account, to a single task, so hot keys are split off and processed in time blocks instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from edumart.functions.times import HOUR, SECOND, interval_literal, time_bucket
from edumart.operators.frames import filter_not_null, union_all
from edumart.operators.joins import lookup_join
from edumart.operators.sizes import spread, estimate_task_count
from edumart.operators.skew import (
    aggregate_in_small_partitions,
    key_hash,
    detect_nested_hot_keys,
    split_by_hot_keys,
)
from edumart.storage.scratch import materialize

# Split an hour into one-second blocks when a single key's rows in it would fill this many average partitions.
HOT_TIMELINE_LOAD_THRESHOLD = 1.5


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by `keys` and ordered by `time`, nulls first. Each adds `output_col`."""

    keys: Sequence[str]
    time: str

    def distinct(self, df: DataFrame) -> DataFrame:
        """Remove duplicate rows. No column is added."""
        return df.distinct()

    def previous(
        self, df: DataFrame, value_col: str, output_col: str, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add the previous row's `value_col`. The timestamp and `ties` together must be unique within a key."""
        return self._neighbour(
            df, [F.asc(column) for column in (self.time, *ties)], value_col, output_col
        )

    def following(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the next row's `value_col`. The timestamp must be unique within a key."""
        return self._neighbour(df, [F.desc(self.time)], value_col, output_col)

    def running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of `amount`, including all rows that share the current timestamp."""
        return df.withColumn(output_col, F.sum(amount).over(self._window(self.time)))

    def runs(self, df: DataFrame, gap: timedelta, output_col: str) -> DataFrame:
        """Add a 1-based run ID. A row more than `gap` after the previous one starts a new run."""
        return assign_run_ids(df, self.keys, self.time, self.time, gap, output_col)

    def carried(
        self, df: DataFrame, value_col: str, output_col: str, forward: bool = False
    ) -> DataFrame:
        """Return rows with a null `value_col`, adding the latest value at or before their timestamp.

        With `forward`, use the earliest value at or after it. Ties resolve to the greatest value.
        Rows that already have a value are dropped from the result and must have a timestamp.
        """
        window = self._window(
            _build_sort_column(self.time, forward), F.asc_nulls_last(value_col)
        )
        last_value = F.last(value_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(output_col, last_value).filter(F.col(value_col).isNull())

    def open_spans(self, df: DataFrame, duration: Column, output_col: str) -> DataFrame:
        """Count the intervals active at each row's timestamp, where a row covers [time, time + `duration`).

        Each row adds 1 to a running total at its start and subtracts 1 at its end. This takes linear time,
        whereas a sliding window frame takes quadratic time.
        """
        is_start = F.col("_change") == 1
        timestamp = F.col(self.time)
        deltas = df.withColumn("_change", F.explode(F.lit([1, -1])))
        events = deltas.withColumn(
            self.time, F.when(is_start, timestamp).otherwise(timestamp + duration)
        )
        return (
            self.running_total(events, F.col("_change"), output_col)
            .filter(is_start)
            .drop("_change")
        )

    def _neighbour(
        self, df: DataFrame, order_by: list[Column], value_col: str, output_col: str
    ) -> DataFrame:
        return df.withColumn(output_col, F.lag(value_col).over(self._window(*order_by)))

    def _window(self, *order_by: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_by)


@dataclass(frozen=True)
class BlockedTimeline(Timeline):
    """A skew-tolerant `Timeline` for keys with any number of rows.

    One window runs within each time block of a key. A second runs across blocks and reads at most two rows
    from each, so its size is bounded by the time range rather than the row count. Blocks last one hour, or one
    second during the `crowded` hours (identified by `key_hash`) and the hour following each of them.
    """

    crowded: Sequence[int] = ()

    def distinct(self, df: DataFrame) -> DataFrame:
        return aggregate_in_small_partitions(df, df.columns, super().distinct)

    def running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        blocked_df = self._with_block(df)
        block_keys = [*self.keys, "_block"]
        offset = F.sum("_sum").over(self._window("_block")) - F.col("_sum")
        sums = blocked_df.groupBy(block_keys).agg(F.sum(amount).alias("_sum"))
        joined_df = spread(blocked_df, block_keys).join(
            sums.select(*block_keys, offset.alias("_earlier")), block_keys
        )
        total = F.col("_earlier") + F.sum(amount).over(self._within_block(self.time))
        return joined_df.withColumn(output_col, total).select(*df.columns, output_col)

    def runs(self, df: DataFrame, gap: timedelta, output_col: str) -> DataFrame:
        # Rows in the same `gap`-sized time bucket always belong to the same run.
        bucketed_df = df.withColumn("_slot", time_bucket(self.time, gap))
        bucket_keys = [*self.keys, "_slot"]
        spans = bucketed_df.groupBy(bucket_keys).agg(
            F.min(self.time).alias("_start"), F.max(self.time).alias("_end")
        )
        run_ids = assign_run_ids(
            spans, self.keys, "_start", "_end", gap, output_col
        ).select(*bucket_keys, output_col)
        return lookup_join(bucketed_df, run_ids, bucket_keys).drop("_slot")

    def carried(
        self, df: DataFrame, value_col: str, output_col: str, forward: bool = False
    ) -> DataFrame:
        time_keys = [*self.keys, self.time]
        block_keys = [*self.keys, "_block"]
        values = self._with_block(
            filter_not_null(df, *time_keys)
            .groupBy(time_keys)
            .agg(F.max(value_col).alias(value_col))
        )

        value_time = F.when(F.col(value_col).isNotNull(), F.col(self.time))
        closing_value = (F.min_by if forward else F.max_by)(value_col, value_time)
        prior_blocks = self._window(_build_sort_column("_block", forward)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        opening_values = (
            values.groupBy(block_keys)
            .agg(closing_value.alias("_closing"))
            .select(
                *block_keys,
                F.last("_closing", ignorenulls=True)
                .over(prior_blocks)
                .alias("_opening")
            )
        )
        last_value = F.last(value_col, ignorenulls=True).over(
            self._within_block(_build_sort_column(self.time, forward))
        )
        filled_df = values.join(opening_values, block_keys).select(
            *time_keys, F.coalesce(last_value, "_opening").alias(output_col)
        )
        return lookup_join(
            df.filter(F.col(value_col).isNull()), filled_df, time_keys, "left"
        )

    def _neighbour(
        self, df: DataFrame, order_by: list[Column], value_col: str, output_col: str
    ) -> DataFrame:
        block_window = self._within_block(*order_by)
        flagged_df = spread(self._with_block(df), [*self.keys, "_block"]).withColumns(
            {
                output_col: F.lag(value_col).over(block_window),
                "_opens": F.lag("_block").over(block_window).isNull(),
                "_closes": F.lead("_block").over(block_window).isNull(),
            }
        )
        is_boundary = F.col("_opens") | F.col("_closes")
        lag_value = F.when(
            F.col("_opens"), F.lag(value_col).over(self._window(*order_by))
        ).otherwise(F.col(output_col))
        boundary_df = flagged_df.filter(is_boundary).withColumn(output_col, lag_value)
        return (
            flagged_df.filter(~is_boundary)
            .unionByName(boundary_df)
            .drop("_block", "_opens", "_closes")
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add `_block`, the start of the row's time block in seconds. Null timestamps sort first."""
        hour = time_bucket(self.time)
        second = time_bucket(self.time, SECOND)
        use_seconds = key_hash([hour]).isin(*self.crowded) | key_hash([hour - 1]).isin(
            *self.crowded
        )
        block_start = F.when(use_seconds, second).otherwise(hour * (HOUR // SECOND))
        return df.withColumn("_block", F.coalesce(block_start, F.lit(-(2**63))))

    def _within_block(self, *order_by: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*order_by)


def apply_per_timeline(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply a per-key `transform`, using `Timeline` for regular keys and `BlockedTimeline` for hot keys.

    `df` is sampled and then filtered once for each kind of key, so it should be a stored table or a projection of
    one. Hot-key rows are materialized because their timeline scans them several times. The task count scales
    with the table size to keep partitions small.
    """
    hot_keys, hot_hours = detect_nested_hot_keys(
        df, keys, [time_bucket(time_col)], tasks=estimate_task_count(df)
    )
    regular_df, hot_df = split_by_hot_keys(df, keys, hot_keys)
    result = transform(
        spread(regular_df.repartition(*keys), keys), Timeline(keys, time_col)
    )
    if hot_df is None:
        return result
    hot_hour_hashes = [
        hour.hash
        for hour, load in hot_hours.items()
        if load >= HOT_TIMELINE_LOAD_THRESHOLD
    ]
    return result.unionByName(
        transform(materialize(hot_df), BlockedTimeline(keys, time_col, hot_hour_hashes))
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add `value_col` from the key's latest event at or before each row's timestamp, or null if there is none.

    With `forward`, use the earliest event at or after it. Both DataFrames must use the same key and time column
    names. Null keys and timestamps never match, and timestamp ties resolve to the greatest value.
    """
    valid_events = filter_not_null(
        events.select(*keys, time_col, F.col(value_col).alias("_event"))
    )

    def match_events(combined_df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.carried(combined_df, "_event", value_col, forward).select(
            *df.columns, value_col
        )

    return apply_per_timeline(
        union_all([df, valid_events]), keys, time_col, match_events
    )


def assign_run_ids(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Assign 1-based run IDs per key. A span that starts more than `gap` after all earlier ones end begins a run.

    A single task processes all spans of a key. If a key may be hot, first aggregate its events into one span
    per `gap`-sized time bucket.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = F.when(
        F.col(start_col) <= max_prior_end + interval_literal(gap), 0
    ).otherwise(1)
    return spans.withColumn(output_col, new_run_flag).withColumn(
        output_col, F.sum(output_col).over(window)
    )


def _build_sort_column(column: str, descending: bool) -> Column:
    return F.desc_nulls_first(column) if descending else F.asc_nulls_first(column)
