"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone.

`date_trunc` and `timestampdiff` convert to the session time zone first, which shifts timestamps
around DST transitions. These helpers use interval subtraction and date casts to avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)


def truncate_to_day(ts_col: str) -> Column:
    """Truncate a timestamp to its calendar date."""
    return col(ts_col).cast("date")


def truncate_to_week(ts_col: str) -> Column:
    """Truncate a timestamp to the start of its week (Monday)."""
    return trunc(truncate_to_day(ts_col), "week")


def truncate_to_month(ts_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(ts_col), "month")


def truncate_to_minutes(ts_col: str, every: int = 1) -> Column:
    """Truncate a timestamp to a multiple of `every` minutes within its hour."""
    minute = F.minute(ts_col) - F.minute(ts_col) % every
    return make_timestamp_ntz(
        year(ts_col), month(ts_col), day(ts_col), hour(ts_col), minute, lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def millis_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional milliseconds."""
    return (_exact_seconds(start, end) * 1000).cast("double")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20, 6)")
