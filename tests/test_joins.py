"""Test that join operators match a standard join and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from edumart.operators import joins
from edumart.operators.joins import (
    lookup_join,
    null_safe_join,
    reusable_join,
    salted_join,
    filter_new_rows,
)
from edumart.operators.skew import detect_hot_keys, split_by_hot_keys
from tests.support import assert_rows_equal, get_executed_plan, create_df

ROWS = 60_000


def skewed(spark):
    """Build a skewed DataFrame: a third of the rows have key 7, a sixth a null key, and the rest keys in 0-999."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 6 != 1, F.col("id") % 1_000
    )
    return spark.range(ROWS, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_results_match_standard_join(side_by_side, adverse_spark, join, how):
    df = skewed(adverse_spark).filter("id < 3000")
    lookup_df = create_df(
        adverse_spark,
        [(7, "a"), (7, "a"), (7, "b"), (8, "c"), (None, "d")],
        "key int, x string",
    )
    side_by_side(
        lambda join, how: assert_rows_equal(
            join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
        )
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed(spark), skewed(spark), "key", "full")


def test_salted_join_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined_df = salted_join(
        skewed(session), session.range(1_000).toDF("key"), "key", "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 12


def test_aqe_splits_skewed_partitions_for_lookup_join_but_not_standard_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = skewed(session)
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))

    def get_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("id") - F.col("first")))
        )

    assert "skew=true" in get_plan(lookup_join(df, lookup_df, "key"))
    assert "skew=true" not in get_plan(df.join(lookup_df, "key"))


def test_hot_keys_include_null_and_split_preserves_row_count(spark):
    assert list(detect_hot_keys(skewed(spark), ["key"]).values()) == pytest.approx(
        [8 / 3, 8 / 6], rel=0.01
    )
    regular_df, hot_df = split_by_hot_keys(skewed(spark), ["key"])
    assert_rows_equal(hot_df.select("key").distinct(), [(7,), (None,)])
    assert regular_df.count() + hot_df.count() == ROWS
    assert split_by_hot_keys(spark.range(1_000), ["id"])[1] is None


def test_hot_key_detection_is_deterministic(spark):
    assert detect_hot_keys(skewed(spark), ["key"]) == detect_hot_keys(
        skewed(spark), ["key"]
    )


def test_null_safe_join_and_filter_new_rows_match_null_keys(spark):
    incoming_df = create_df(
        spark, [(1, None), (None, None), (0, 0), (2, 2), (2, 2)], "a int, b int"
    )
    existing_df = create_df(
        spark, [(1, None), (1, None), (None, None), (2, None)], "a int, b int"
    )
    assert_rows_equal(
        null_safe_join(incoming_df, existing_df, ["a", "b"]),
        [(1, None), (1, None), (None, None)],
    )
    assert_rows_equal(
        filter_new_rows(incoming_df, existing_df, ["a", "b"]), [(0, 0), (2, 2), (2, 2)]
    )


def test_lookup_join_shuffle_overhead_is_bounded(adverse_spark):
    context = adverse_spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle(joined_df):
        bytes_before = get_total_shuffle_bytes()
        joined_df.write.format("noop").mode("overwrite").save()
        return get_total_shuffle_bytes() - bytes_before

    df = adverse_spark.range(ROWS).selectExpr("id AS key", "id * 7919 AS value")
    lookup_df = adverse_spark.range(ROWS // 2).toDF("key")
    assert (
        0
        < measure_shuffle(lookup_join(df, lookup_df, "key"))
        < 1.5 * measure_shuffle(df.join(lookup_df, "key"))
    )


def test_reusable_join_does_not_sort_large_side(adverse_spark, monkeypatch):
    monkeypatch.setattr(joins, "materialize", lambda df: df)
    df = skewed(adverse_spark)
    lookup_df = adverse_spark.range(1_000).toDF("key")
    joined_df = reusable_join(df, lookup_df, "key")
    assert "Sort" not in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, df.join(lookup_df, "key"))
