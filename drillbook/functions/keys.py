"""Composite string keys for the serving store.

Keys are built last, for output only. Joins and aggregations use the numeric key columns, so that a
minus sign in an area or a user id is never mistaken for a separator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_COLUMNS = ["subject", "exam_year", "area", "point_id"]
TRACK_COLUMNS = ["subject", "area"]
POOL_COLUMNS = ["subject", "area", "point_id"]


def build_composite_key(*columns: str | Column) -> Column:
    """Concatenate the columns as decimal strings, separated by colons."""
    return F.concat_ws(":", *columns)


def point_key() -> Column:
    """Build the 'subject:exam_year:area:point_id' key, the granularity at which mastery is measured."""
    return build_composite_key(*POINT_COLUMNS).alias("point_key")
