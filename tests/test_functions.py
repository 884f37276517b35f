"""Tests for casts, ratios and date arithmetic. The malformed strings are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from edumart import schemas
from edumart.functions.casts import (
    align_by_name,
    cast_to_schema,
    try_cast_to_schema,
    invalid_columns,
)
from edumart.functions.numbers import deterministic_max_by, rounded_ratio
from edumart.functions.text import folded, words
from edumart.functions.times import (
    HOUR,
    start_of_hour,
    interval_literal,
    start_of_month,
    time_bucket,
    start_of_week,
)
from tests.samples import at
from tests.support import assert_rows_equal, create_df, collect_tuples

CAST_CASES = {
    "text to integer": (
        "string",
        schemas.INTEGER,
        {
            " 12 ": 12,
            "+7": 7,
            "-007": -7,
            "2147483647": 2**31 - 1,
            "0" * 40 + "1": 1,
            None: None,
        },
        [
            "12.5",
            "12.0",
            "",
            " ",
            "abc",
            "2e1",
            "2147483648",
            "１２",
            "12\n",
            "\t12",
            "1 2",
            "+",
        ],
    ),
    "bigint to integer": (
        "bigint",
        schemas.INTEGER,
        {-(2**31): -(2**31)},
        [3_000_000_000],
    ),
    "decimal to integer": (
        "decimal(6,1)",
        schemas.INTEGER,
        {
            Decimal("12.5"): 13,
            Decimal("-2.5"): -3,
            Decimal("0.4"): 0,
            Decimal("99999.9"): 100_000,
        },
        [],
    ),
    "double to integer": (
        "double",
        schemas.INTEGER,
        {12.5: 12, 13.5: 14},
        [1e20, float("inf")],
    ),
    "text to date": (
        "string",
        schemas.DATE,
        {"2025-09-09 23:59:59-05:30": date(2025, 9, 9), " 0001-01-01": date(1, 1, 1)},
        [
            "2025-02-30",
            "2025",
            "2025-9-9",
            "2025-09-09 junk",
            "0000-01-01",
            "13.09.2025",
            "2025-09-09Z",
            "",
        ],
    ),
    "time to date": (
        "timestamp_ntz",
        schemas.DATE,
        {at("2025-09-09 23:59:59.999999"): date(2025, 9, 9)},
        [],
    ),
    "text to time": (
        "string",
        schemas.TIMESTAMP,
        {
            "2025-09-09 10:00:00+03": at("2025-09-09 10:00"),
            "2025-03-09T02:30:00.000001Z": at("2025-03-09 02:30:00.000001"),
            "2025-09-09": at("2025-09-09"),
        },
        [
            "2025-09-09 24:00:00",
            "2025-09-09 10:00",
            "2025-09-09 10:00:00.1234567",
            "1757412000",
            "now",
        ],
    ),
    "decimal to text": ("decimal(6,1)", schemas.TEXT, {Decimal("12.0"): "12.0"}, []),
}


@pytest.mark.parametrize("session", ["spark", "adverse_spark"])
@pytest.mark.parametrize("case", CAST_CASES)
def test_try_cast_converts_valid_values_and_nulls_invalid_values(
    request, session, case
):
    source_type, target_type, valid, invalid = CAST_CASES[case]
    df = create_df(
        request.getfixturevalue(session),
        [(value,) for value in [*valid, *invalid]],
        f"x {source_type}",
    )
    schema = schemas.columns(x=target_type)
    cast_df = try_cast_to_schema(
        df.withColumn("bad", invalid_columns(df, schema)), schema
    )
    assert collect_tuples(cast_df) == [(value, None) for value in valid.values()] + [
        (None, "x")
    ] * len(invalid)


@pytest.mark.parametrize("session", ["spark", "adverse_spark"])
def test_strict_cast_error_includes_column_and_value(request, session):
    df = create_df(request.getfixturevalue(session), [("1",), ("27.5",)], "age string")
    with pytest.raises(PySparkException, match="age is not a valid int: 27.5"):
        cast_to_schema(df, schemas.columns(age=schemas.INTEGER)).collect()


def test_cast_to_schema_rejects_missing_column(spark):
    with pytest.raises(ValueError, match="column title is missing"):
        cast_to_schema(create_df(spark, [(1,)], "course_id bigint"), schemas.DIM_COURSE)


def test_align_by_name_null_fills_missing_columns_and_rejects_extra_columns(spark):
    df = create_df(spark, [("data", 7)], "category string, course_id int")
    assert_rows_equal(align_by_name(df, schemas.DIM_COURSE), [(7, None, "data")])
    with pytest.raises(ValueError, match="no column price"):
        align_by_name(df.withColumn("price", F.lit(1)), schemas.DIM_COURSE)


def test_ratios_round_half_up_exactly(spark):
    fractions = [
        (num, denom) for denom in range(1, 241) for num in range(denom + 1)
    ] + [(2**62, 2**63 - 1)]
    expected = [
        (Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for num, denom in fractions
    ]
    df = create_df(spark, [*fractions, (1, 0)], "part bigint, whole bigint")
    assert [
        ratio for (ratio,) in collect_tuples(df.select(rounded_ratio("part", "whole")))
    ] == [*expected, None]


def test_deterministic_max_by_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark, [("c", 5), ("b", 5), ("a", 4), (None, 9)], "name string, votes int"
    )
    assert df.agg(deterministic_max_by("name", "votes")).first()[0] == "b"


def test_case_folding_is_ascii_only_and_tokenization_supports_unicode(spark):
    df = create_df(spark, [(" AÉ\t",), ("  ",), ("SQL, Данные 2",)], "text string")
    assert collect_tuples(df.select(folded("text"), words("text"))) == [
        ("aÉ\t", ["aé"]),
        (None, []),
        ("sql, Данные 2", ["sql", "данные", "2"]),
    ]


def test_date_arithmetic_ignores_daylight_saving(adverse_spark):
    dst_gap_ts = at("2025-03-09 02:30:00.000007")
    df = create_df(
        adverse_spark,
        [(dst_gap_ts, dst_gap_ts + timedelta(hours=1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    bucket_diff = time_bucket("b") - time_bucket("a")
    assert_rows_equal(
        df.select(
            start_of_hour("a"),
            start_of_week("a"),
            start_of_month("a"),
            F.col("b") - interval_literal(HOUR),
            bucket_diff,
        ),
        [(at("2025-03-09 02:00"), date(2025, 3, 3), date(2025, 3, 1), dst_gap_ts, 1)],
    )
