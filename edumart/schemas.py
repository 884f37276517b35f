"""Schema definitions for the platform's input tables and the star schema.

The platform enforces no key constraints, so every column is nullable and ids or entire rows may be duplicated.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the given nullable columns appended."""
    return StructType(schema.fields + columns(**types).fields)


USERS = columns(user_id=ID, name=TEXT, age=INTEGER, email=TEXT, registration_date=DATE)
COURSES = columns(course_id=ID, title=TEXT, category=TEXT)
LESSONS = columns(
    lesson_id=ID, course_id=ID, title=TEXT, duration_min=DecimalType(6, 1)
)
ENROLLMENTS = columns(user_id=ID, course_id=ID, enrolled_at=TIMESTAMP)
LESSON_VIEWS = columns(user_id=ID, lesson_id=ID, viewed_at=TIMESTAMP)
USER_UPDATES = extend_schema(USERS, updated_at=TIMESTAMP, deleted=BOOLEAN)

OPERATIONAL_TABLES = {
    "users": USERS,
    "courses": COURSES,
    "lessons": LESSONS,
    "enrollments": ENROLLMENTS,
    "lesson_views": LESSON_VIEWS,
}

INPUT_TABLES = {
    **OPERATIONAL_TABLES,
    "lesson_views_next": LESSON_VIEWS,
    "lessons_next": LESSONS,
    "user_updates": USER_UPDATES,
    "users_text": columns(
        user_id=TEXT, name=TEXT, age=TEXT, email=TEXT, registration_date=TEXT
    ),
    "lesson_views_text": columns(user_id=TEXT, lesson_id=ID, viewed_at=TEXT),
}

DIM_USER = USERS
DIM_COURSE = COURSES
DIM_LESSON = columns(lesson_id=ID, course_id=ID, title=TEXT, duration_min=INTEGER)
FACT_LESSON_VIEWS = columns(user_id=ID, lesson_id=ID, course_id=ID, viewed_at=TIMESTAMP)
FACT_ENROLLMENTS = columns(user_id=ID, course_id=ID, enrolled_at=DATE)

STAR_TABLES = {
    "dim_user": DIM_USER,
    "dim_course": DIM_COURSE,
    "dim_lesson": DIM_LESSON,
    "fact_lesson_views": FACT_LESSON_VIEWS,
    "fact_enrollments": FACT_ENROLLMENTS,
}
