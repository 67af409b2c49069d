"""Date and time functions for ``timestamp_ntz`` values, all independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return F.col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(truncate_to_day(column), "week")


def to_time_bucket(column: str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of width ``bucket_size`` that contains a timestamp."""
    epoch_seconds = (F.col(column) - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return F.floor(epoch_seconds / int(bucket_size.total_seconds())).cast("long")
