"""Tests for time-series operators against brute-force results. All timeline implementations must agree."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from edumart.functions.times import interval_literal, time_bucket
from edumart.operators import sizes
from edumart.operators.sequences import (
    BlockedTimeline,
    Timeline,
    apply_per_timeline,
    as_of_join,
)
from edumart.operators.skew import detect_hot_keys
from tests.samples import at
from tests.support import assert_rows_equal, create_df

EVENTS_SCHEMA = "key bigint, time timestamp_ntz, value bigint"
START = at("2025-03-09")
GAP = timedelta(minutes=30)


def generate_events(count, seed=0):
    """Generate events on a five-minute grid around a DST transition, with many ties and boundary cases."""
    rng = random.Random(seed)

    def generate_timestamp():
        return START + timedelta(
            minutes=5 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    return [
        (rng.choice([1, 1, 1, 2, 3]), generate_timestamp(), rng.randrange(100))
        for _ in range(count)
    ]


def find_asof_value(events, key, time, forward):
    if key is None or time is None:
        return None
    candidates = [
        event for event in events if event[0] == key and (event[1] >= time) == forward
    ]
    candidates += [event for event in events if event[:2] == (key, time)]
    return min(
        candidates, key=lambda event: (abs(event[1] - time), -event[2]), default=[None]
    )[-1]


@pytest.fixture(params=["plain", "by hour", "partly by second"])
def timeline(request, spark):
    if request.param == "partly by second":
        skewed_df = create_df(
            spark,
            [(1, START + timedelta(hours=hour), 0) for hour in (2, 7)] * 50,
            EVENTS_SCHEMA,
        )
        return BlockedTimeline(
            ["key"],
            "time",
            [hour.hash for hour in detect_hot_keys(skewed_df, [time_bucket("time")])],
        )
    return (Timeline if request.param == "plain" else BlockedTimeline)(["key"], "time")


def test_lag_lead_and_running_total_match_brute_force(adverse_spark, timeline):
    values = {
        (key, time): value or None
        for key, time, value in [*generate_events(200), (1, None, 7)]
    }
    df = create_df(
        adverse_spark,
        [(*key_and_time, value) for key_and_time, value in values.items()],
        EVENTS_SCHEMA,
    )
    df = timeline.following(timeline.previous(df, "value", "before"), "value", "after")

    expected = []
    for key in (1, 2, 3):
        times = sorted(
            (time for event_key, time in values if event_key == key),
            key=lambda time: time or START.min,
        )
        padded_values = [None, *(values[key, time] for time in times), None]
        expected += [
            (key, time, padded_values[n], padded_values[n - 1], padded_values[n + 1], n)
            for n, time in enumerate(times, 1)
        ]
    columns = ["key", "time", "value", "before", "after", "number"]
    assert_rows_equal(
        timeline.running_total(df, F.lit(1), "number").select(columns), expected
    )


def test_new_run_starts_only_when_gap_is_exceeded(adverse_spark, timeline):
    events = generate_events(90)

    def is_run_start(key, time):
        return not any(
            event_key == key and time - GAP <= event_time < time
            for event_key, event_time, _ in events
        )

    run_starts = {(key, time) for key, time, _ in events if is_run_start(key, time)}
    expected = [
        (k, t, sum(key == k and time <= t for key, time in run_starts))
        for k, t, _ in events
    ]
    runs_df = timeline.runs(create_df(adverse_spark, events, EVENTS_SCHEMA), GAP, "run")
    assert_rows_equal(runs_df.select("key", "time", "run"), expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("other_keys", [0, 5_000], ids=["hot keys", "ordinary keys"])
def test_as_of_join_matches_brute_force(adverse_spark, forward, other_keys):
    events = generate_events(60)
    left_rows = [event[:2] for event in generate_events(200, seed=1)] + [
        (None, START),
        (1, None),
    ]
    left_rows += [(key, START) for key in range(10, 10 + other_keys)]
    left_df = create_df(adverse_spark, left_rows, "key bigint, time timestamp_ntz")
    right_df = create_df(
        adverse_spark, [*events, (None, START, 1), (1, None, 1)], EVENTS_SCHEMA
    )
    expected = [
        (key, time, find_asof_value(events, key, time, forward))
        for key, time in left_rows
    ]
    assert_rows_equal(
        as_of_join(left_df, right_df, ["key"], "time", "value", forward), expected
    )


@pytest.mark.parametrize("width", [timedelta(minutes=5), timedelta(hours=3)], ids=str)
def test_fixed_length_spans_produce_sliding_window_count(
    adverse_spark, timeline, width
):
    events = generate_events(400)
    expected = [
        (
            key,
            time,
            sum(
                event_key == key and time - width < event_time <= time
                for event_key, event_time, _ in events
            ),
        )
        for key, time, _ in events
    ]
    counts_df = timeline.open_spans(
        create_df(adverse_spark, events, EVENTS_SCHEMA),
        interval_literal(width),
        "recent",
    )
    assert_rows_equal(counts_df.drop("value"), expected)


@pytest.mark.parametrize(
    "seconds", [3_000, 3_000_000], ids=["within an hour", "over weeks"]
)
def test_single_hot_key_is_distributed_across_partitions(spark, seconds):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    time_col = F.expr(
        f"TIMESTAMP_NTZ '{START}' + make_dt_interval(0, 0, 0, id * {seconds} / 100000)"
    )
    df = session.range(100_000).select(
        F.lit(1).alias("key"), time_col.alias("time"), "id"
    )
    lagged_df = apply_per_timeline(
        df,
        ["key"],
        "time",
        lambda subset_df, subset_timeline: subset_timeline.previous(
            subset_df, "id", "before"
        ),
    )
    partition_counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("before") == F.col("id") - 1)
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 99_999
    assert max(partition_sizes) < 20_000


def test_adjacent_spans_do_not_overlap(adverse_spark, timeline):
    spans = [
        (key, time, timedelta(minutes=5 + 5 * (value % 40)))
        for key, time, value in generate_events(300)
    ]
    spans += [(4, START, GAP), (4, START + GAP, GAP)]

    def count_open_spans(key, time):
        return sum(
            span_key == key and start <= time < start + length
            for span_key, start, length in spans
        )

    spans_df = create_df(
        adverse_spark,
        spans,
        "key bigint, time timestamp_ntz, length interval day to second",
    )
    counts_df = timeline.open_spans(spans_df, F.col("length"), "open").drop("length")
    assert_rows_equal(
        counts_df, [(key, time, count_open_spans(key, time)) for key, time, _ in spans]
    )


def test_hot_key_deduplication_scales_partition_count_with_input_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sizes, "STORED_BYTES_PER_TASK", 800)
    df = spark.range(2_000).selectExpr(
        "7 + id DIV 2000 AS key", "least(id DIV 2, 500) AS time"
    )
    deduplicated_df = BlockedTimeline(["key"], "time").distinct(df)
    assert_rows_equal(deduplicated_df, [(7, time) for time in range(501)])
    assert deduplicated_df.rdd.getNumPartitions() >= 20
