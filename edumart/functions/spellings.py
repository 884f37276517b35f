"""Dates and times in other spellings than ISO's, such as `DD.MM.YYYY` or `DD/MM/YYYY HH:MM`.

A spelling has the fields `YYYY`, `MM` and `DD`, and optionally `HH`, `MM` and `SS`; the `MM` that follows `HH`
is the minute. Each stands for exactly that many ASCII digits, and every other character for itself.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType, TimestampNTZType

from edumart.functions.casts import column, try_cast

_FORMAT_FIELD_PATTERN = re.compile("(YYYY|MM|DD|HH|SS)")


def normalize_to_iso(text: Column, formats: Sequence[str]) -> Column:
    """Normalize `text` to ISO format, trying ISO and then `formats` in order. Unparseable values are unchanged."""
    candidates = [text]
    for pattern, replacement in map(_build_iso_rewrite_rule, formats):
        candidates.append(
            F.when(
                F.trim(text).rlike(pattern),
                F.regexp_replace(F.trim(text), pattern, replacement),
            )
        )
    timestamps = (
        try_cast(candidate, StringType(), TimestampNTZType())
        for candidate in candidates
    )
    return F.coalesce(
        *(
            F.when(ts.isNotNull(), candidate)
            for ts, candidate in zip(timestamps, candidates)
        ),
        text,
    )


def normalize_datetime_columns(
    df: DataFrame, schema: StructType, formats: Sequence[str]
) -> dict[str, Column]:
    """Build a `withColumns` mapping that normalizes string columns typed as dates or timestamps in `schema` to ISO."""
    datetime_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, DateType | TimestampNTZType)
    ]
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in datetime_cols
    ]
    return {name: normalize_to_iso(column(name), formats) for name in string_cols}


def _build_iso_rewrite_rule(spelling: str) -> tuple[str, str]:
    """Return a regex matching the given format and a replacement that puts its fields in ISO order."""
    tokens = _FORMAT_FIELD_PATTERN.split(spelling)
    fields = tokens[1::2]
    fields = [
        "minute" if pair == ("HH", "MM") else pair[1]
        for pair in zip(["", *fields], fields)
    ]
    if len(set(fields)) < len(fields) or not {"YYYY", "MM", "DD"} <= set(fields):
        raise ValueError(f"{spelling!r} must have YYYY, MM and DD, and no field twice")
    regex_parts = [
        f"([0-9]{{{len(token)}}})" if i % 2 else re.escape(token)
        for i, token in enumerate(tokens)
    ]
    groups = dict.fromkeys(("HH", "minute", "SS"), "00") | {
        name: f"${i}" for i, name in enumerate(fields, 1)
    }
    return rf"^{''.join(regex_parts)}\z", "{YYYY}-{MM}-{DD} {HH}:{minute}:{SS}".format(
        **groups
    )
