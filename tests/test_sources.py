"""Round-trip tests for SQL database sources and text extracts.

The database is Derby, which ships with Spark and runs in-process.
"""

import dataclasses
import uuid
from datetime import date

import pytest

from edumart import schemas
from edumart.sources.extracts import FORMATS, ExtractFolder
from edumart.sources.statements import run_sql, extract_table_names
from tests.samples import EDGE_CASE_STRINGS, at
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize("table", ["user_updates", "lessons", "lesson_views"])
@pytest.mark.parametrize("file_format", FORMATS)
def test_extract_round_trip_is_lossless(
    side_by_side, spark, awkward, tmp_path, file_format, table
):
    def check(file_format, table):
        extracts = ExtractFolder(spark, str(tmp_path / file_format), file_format)
        extracts.write(table, awkward.read(table))
        assert_rows_equal(extracts.read(table), awkward.read(table))

    side_by_side(check)


@pytest.mark.parametrize("file_format", FORMATS)
def test_extracts_preserve_edge_case_strings_and_all_null_rows(
    spark, tmp_path, file_format
):
    texts = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\r",
        "\n",
        "#",
        "\t",
        "﻿",
        '\\"',
        "x" * 100_000,
        None,
    ]
    rows = [(None, title, category) for title in texts for category in texts]
    extracts = ExtractFolder(spark, str(tmp_path), file_format)
    extracts.write("courses", create_df(spark, rows, schemas.COURSES))
    assert_rows_equal(extracts.read("courses"), rows)


def test_run_sql_resolves_table_placeholders(small):
    statement = (
        "SELECT '{users}', count(*) FROM {lessons} JOIN {courses} USING (course_id)"
    )
    assert extract_table_names(statement) == ["lessons", "courses"]
    assert_rows_equal(run_sql(small, statement), [("{users}", 4)])
    with pytest.raises(ValueError, match="names no table"):
        run_sql(small, "SELECT * FROM users")
