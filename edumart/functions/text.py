"""Text normalization and tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text_col: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(text_col), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def words(text_col: str) -> Column:
    """Split `text_col` into lowercase alphanumeric tokens, in any Unicode script."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
