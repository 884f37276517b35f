"""Test reports, audits and monitors against hand-computed results to catch errors shared with the reference SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from edumart import schemas
from edumart.quality.monitors import check_daily_volume
from tests.samples import SMALL_TABLES, at, write_tables
from tests.support import create_df, collect_tuples


def june_date(day):
    return date(2025, 6, day)


def month(number):
    return date(2025, number, 1)


# Extends the small dataset: Anna finishes SQL in a session overlapping an unknown user's view, and Dana is duplicated.
PLATFORM_TABLES = {
    **SMALL_TABLES,
    "users": [
        *SMALL_TABLES["users"],
        (4, "Dana", 41, "dana@example.com", date(2025, 3, 6)),
    ],
    "lesson_views": [
        *SMALL_TABLES["lesson_views"],
        (1, 103, at("2025-06-03 12:30")),
        (7, 102, at("2025-06-03 12:19")),
    ],
    "lesson_views_next": [
        SMALL_TABLES["lesson_views"][0],
        *[(3, 101, at("2025-06-07 01:00"))] * 2,
        (2, 101, at("2025-06-20 01:00")),
        (2, 101, None),
    ],
    "lessons_next": [*SMALL_TABLES["lessons"][:4], (901, 99, "stray", Decimal(5))],
    "user_updates": [(5, None, None, None, None, at("2025-09-01"), True)],
}


@pytest.fixture(scope="module")
def platform_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("platform"), PLATFORM_TABLES)


def test_daily_volume_flags_missing_trailing_days_and_doubled_low_volume_day(spark):
    views_by_day = [20] * 30 + [2 * 17, 23, 20]
    start = at("2025-05-01")
    views = [
        (1, 1, start + timedelta(days=day))
        for day, count in enumerate(views_by_day)
        for _ in range(count)
    ]
    report_df = check_daily_volume(
        create_df(spark, views, schemas.LESSON_VIEWS), last_day=june_date(4)
    )
    verdicts = [
        verdict
        for _, verdict in sorted(
            collect_tuples(report_df.select("view_date", "verdict"))
        )
    ]
    assert verdicts == ["unknown"] * 28 + [
        "usual",
        "usual",
        "high",
        "usual",
        "usual",
        "low",
        "low",
    ]
