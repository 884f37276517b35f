"""The star schema: three dimensions and two facts, cast from the staging tables.

Nothing is cleaned or deduplicated. The only rows ever dropped are views of a null or unknown lesson.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from edumart import schemas
from edumart.functions.casts import cast_to_schema
from edumart.operators.frames import select_distinct_not_null
from edumart.operators.joins import salted_join
from edumart.sources.base import Source

VIEW_FACT = "fact_lesson_views"

# Map each star schema table to its source staging table.
DIMENSIONS = {"dim_user": "users", "dim_course": "courses", "dim_lesson": "lessons"}
FACTS = {VIEW_FACT: "lesson_views", "fact_enrollments": "enrollments"}
STAGING_TABLE_NAMES = DIMENSIONS | FACTS


def filter_known_lesson_views(views: DataFrame, lessons: DataFrame) -> DataFrame:
    """Keep views whose `lesson_id` exists in `lessons`, without fanning out on duplicate lesson rows."""
    return salted_join(
        views, select_distinct_not_null(lessons, "lesson_id"), "lesson_id", "left_semi"
    )


def join_course_id(views: DataFrame, lessons: DataFrame) -> DataFrame:
    """Add `course_id` to views, producing one row per view and matching lesson row. No columns are cast."""
    lesson_courses = lessons.select("lesson_id", "course_id")
    joined_df = salted_join(
        views.select(schemas.LESSON_VIEWS.names), lesson_courses, "lesson_id"
    )
    return joined_df.select(schemas.FACT_LESSON_VIEWS.names)


def view_fact(views: DataFrame, dim_lesson: DataFrame) -> DataFrame:
    """Build the view fact. The join precedes the cast, so invalid values in dropped views cause no errors."""
    return cast_to_schema(join_course_id(views, dim_lesson), schemas.FACT_LESSON_VIEWS)


def build_star_table(table_name: str, staging_df: DataFrame, core: Source) -> DataFrame:
    """Build a star schema table from `staging_df`. The view fact reads `dim_lesson` from `core`."""
    if table_name == VIEW_FACT:
        return view_fact(staging_df, core.read("dim_lesson"))
    return cast_to_schema(staging_df, schemas.STAR_TABLES[table_name])


@dataclass(frozen=True)
class VirtualStarSchema:
    """A star schema computed on read, equivalent to a single load of `staging`."""

    staging: Source

    def read(self, name: str) -> DataFrame:
        return build_star_table(
            name, self.staging.read(STAGING_TABLE_NAMES[name]), self
        )
