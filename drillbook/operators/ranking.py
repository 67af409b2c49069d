"""Select the top-ranked rows per group. Both operators reduce each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_best")
    )
    return max_rows.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark optimises a filter on ``row_number`` into a window group limit on both sides of the shuffle
    (for ``n`` up to 1,000), so each task emits at most ``n`` rows per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
