"""Date and time arithmetic on wall-clock timestamps.

`date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions return the same result in every time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a timestamp literal.

    Comparing a timestamp column with this value, instead of casting it to a date, allows predicate pushdown.
    """
    return F.lit(day).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return `duration` as an interval literal, truncated to whole seconds."""
    return F.make_dt_interval(secs=F.lit(int(duration.total_seconds())))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, truncating any fractional part."""
    return interval.cast("long")


def time_bucket(timestamp_col: str, width: timedelta = HOUR) -> Column:
    """Return the index of the time bucket of size `width` that contains the timestamp."""
    return F.floor(
        interval_to_seconds(F.col(timestamp_col) - F.expr(_ORIGIN))
        / int(width.total_seconds())
    )


def start_of_hour(timestamp_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(_ORIGIN) + interval_literal(HOUR) * time_bucket(timestamp_col)


def start_of_week(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(F.to_date(timestamp_col), "week")


def start_of_month(timestamp_col: str | Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp_col), "month")
