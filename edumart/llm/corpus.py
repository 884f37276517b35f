"""Document schema conventions and helpers shared by the operators.

A document is a row with an integer `doc_id` and a `text`; additional columns may have any name. Ids may be null
or non-unique, so rows are keyed by both id and text. Rows that match on both are called *duplicate rows*.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.sources.parquet import ParquetFolder

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1

DOC_KEY = ["doc_no", "doc_hash"]


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return ParquetFolder(spark, data_dir).read(table)


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(col_name, F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns, which are never null and sort by `doc_id` with null ids last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc_no"),
        F.xxhash64("doc_id", "text").alias("doc_hash"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate by `DOC_KEY`, nesting the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row")).dropDuplicates(
        DOC_KEY
    )
