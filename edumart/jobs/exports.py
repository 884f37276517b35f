"""Paginate a sorted table: fetch a single page or export all pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.casts import column
from edumart.operators.ordering import (
    get_default_sort_order,
    add_global_row_number,
    page,
)
from edumart.sources.parquet import read_table
from edumart.storage.scratch import Scratch, create_scratch_folder

DEFAULT_PAGE_SIZE = 1_000


def export_pages(
    df: DataFrame, path: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Sort `df`, add `position` and `page` columns, write it to a new folder and read it back.

    The table is sorted once rather than once per page, by all columns in order, so ties cannot make a page skip
    or repeat a row. Readers filtering on one page can skip the other files using Parquet statistics.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    page_number = F.call_function("div", F.col("position") - 1, F.lit(page_size))
    with Scratch(df.sparkSession) as scratch:
        numbered_rows = add_global_row_number(
            df, get_default_sort_order(df), scratch=scratch
        )
        pages = numbered_rows.select(
            "position", page_number.alias("page"), *map(column, df.columns)
        )
        pages.write.parquet(path)
    return df.sparkSession.read.schema(pages.schema).parquet(path)


def sorted_page(
    spark: SparkSession,
    data_dir: str,
    offset: int = 2_000,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of views, sorted by user, lesson and timestamp with nulls last."""
    return page(read_table(spark, data_dir, "lesson_views"), offset, size)


def sorted_paged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all views in sorted pages and return the exported rows."""
    return export_pages(
        read_table(spark, data_dir, "lesson_views"), create_scratch_folder(spark).path
    )
