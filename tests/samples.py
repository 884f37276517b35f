"""Test datasets and helpers to write them. All names, email addresses and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from edumart import schemas

at = datetime.fromisoformat

# A dataset small enough to compute expected results by hand.
SMALL_TABLES = {
    "users": [
        (1, "Анна", 25, "anna@example.com", date(2025, 1, 10)),
        (2, "Boris", 31, "boris@example.com", date(2025, 2, 1)),
        (3, "Chen", None, None, date(2025, 3, 5)),
        (4, "Dana", 40, "dana@example.com", date(2025, 3, 6)),
        (5, "Eli", 22, "eli@example.com", date(2025, 4, 1)),
    ],
    "courses": [(10, "SQL", "data"), (20, "Spark", "data"), (30, "Empty", "misc")],
    "lessons": [
        (101, 10, "Select", Decimal(15)),
        (102, 10, "Join", Decimal(20)),
        (103, 10, "Group", None),
        (201, 20, "Frames", Decimal(30)),
        (901, 99, "Stray", Decimal(5)),
    ],
    "enrollments": [
        (1, 10, at("2025-05-01")),
        (1, 10, at("2025-05-02")),
        (1, 20, at("2025-05-03")),
        (2, 10, at("2025-07-04")),
        (2, 99, at("2025-05-08")),
        (3, 10, at("2025-05-05")),
        (3, 10, at("2025-05-05")),
        (3, 30, at("2025-05-06")),
        (5, 20, at("2025-05-07")),
        (7, 10, at("2025-05-09")),
        (8, 10, at("2025-05-10")),
    ],
    "lesson_views": [
        (1, 101, at("2025-06-01 10:00")),
        (1, 101, at("2025-06-02 11:00")),
        (1, 102, at("2025-06-03 12:00")),
        (1, 201, None),
        (2, 101, at("2025-06-04 09:30")),
        (2, 201, at("2025-06-05 08:00")),
        (5, 555, at("2025-06-06 07:00")),
        (7, 101, at("2025-06-07 06:00")),
        (8, 102, at("2025-06-08 05:00")),
        (None, 102, at("2025-06-09 04:00")),
    ],
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￿",
    "🌱",
    'x,"y"\\',
    "p\r\nq\n",
    "\\N",
]
INTEGER_STRINGS = [
    "7",
    " +7 ",
    "-007",
    "",
    "7.0",
    "2e1",
    "２７",
    "7\n",
    "2147483648",
    "9223372036854775808",
]
TIMESTAMP_STRINGS = [
    "2025-09-01",
    " 2025-09-01T23:59:59.999999-05:30 ",
    "2025-03-09 02:30:00Z",
    "0001-01-01",
    "0000-01-01",
    "2025-02-30",
    "2025-09-01+03",
    "2025-09-01 24:00:00",
    "2025-09-01 10:00",
    "2025-09-01 10:00:00.1234567",
    "2025",
    "",
]

# Generated timestamps cluster around these DST transitions and month, week and reporting period boundaries.
BASE_TIMESTAMPS = [
    "2024-11-03 01:00",
    "2025-03-09 02:00",
    "2025-03-01",
    "2025-08-01",
    "2025-08-02",
    "2025-09-01",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, orphans, ties, extreme IDs and skew (ID 1 has a third of the rows)."""
    rng = random.Random(seed)

    def skewed_id(upper_bound: int):
        return lambda: (
            1
            if rng.random() < 1 / 3
            else rng.choice([-3, 0, 2**63 - 1, *range(2, upper_bound)])
        )

    def one_of(values):
        return lambda: rng.choice(values)

    def timestamp() -> datetime:
        small_offset = rng.randint(-6, 6)
        large_offset = rng.randint(-9999, 9999)
        minutes = rng.choice(
            [0, 5, 30, 60, -30, -1440, 1440, small_offset, large_offset]
        )
        return at(rng.choice(BASE_TIMESTAMPS)) + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1, -1])
        )

    def make_rows(num_rows: int, *generators) -> list[tuple]:
        rows = [
            tuple(
                None if rng.random() < 0.06 else generate() for generate in generators
            )
            for _ in range(num_rows)
        ]
        rows += rng.choices(rows, k=num_rows // 8)
        return rng.sample(rows, len(rows))

    user_id = skewed_id(90)
    course_id = skewed_id(9)
    lesson_id = skewed_id(30)
    text = one_of(EDGE_CASE_STRINGS)
    catalog_lesson_id = one_of([-3, 2**63 - 1, *range(32)])
    duration = one_of(
        [Decimal(value) for value in ("-2.5", "0", "0.4", "5", "12.5", "30", "9999.9")]
    )
    addresses = [
        variant
        for n in range(60)
        for variant in (f"u{n}@example.com", f" U{n}@example.com")
    ]
    email = one_of(["", "none@unknown.invalid", " None@Unknown.invalid", *addresses])
    account = (
        user_id,
        text,
        one_of([-1, 0, 19, 20, 119, 120]),
        email,
        lambda: timestamp().date(),
    )
    fixed_account = (
        skewed_id(4),
        one_of(["a"]),
        one_of([20]),
        one_of([""]),
        one_of([date(2025, 1, 1)]),
    )
    is_closed = one_of([True, False, False])
    views = make_rows(2500, skewed_id(60), lesson_id, timestamp)
    lessons = make_rows(36, catalog_lesson_id, course_id, text, duration) + [
        (1, 1, "a", Decimal(5)),
        (1, 2, "a", None),
    ]
    return {
        "users": make_rows(110, *account),
        "courses": make_rows(14, course_id, text, text),
        "lessons": lessons,
        "enrollments": make_rows(700, user_id, course_id, timestamp),
        "lesson_views": views,
        "lesson_views_next": make_rows(300, user_id, lesson_id, timestamp) + views[:60],
        "lessons_next": lessons[8:]
        + make_rows(14, catalog_lesson_id, course_id, text, duration),
        "user_updates": make_rows(90, *account, timestamp, is_closed)
        + make_rows(90, *fixed_account, timestamp, is_closed),
        "users_text": make_rows(
            150,
            one_of(INTEGER_STRINGS),
            text,
            one_of(INTEGER_STRINGS),
            email,
            one_of(TIMESTAMP_STRINGS),
        ),
        "lesson_views_text": make_rows(
            150, one_of(INTEGER_STRINGS), lesson_id, one_of(TIMESTAMP_STRINGS)
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], part: int = 0) -> str:
    """Write one Parquet part file per input table under `data_dir`; tables not in `tables` get an empty file."""
    for name, schema in schemas.INPUT_TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(data_dir)
