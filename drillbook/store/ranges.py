"""Balanced row-key ranges used to partition a store table for bulk loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.functions.numbers import integer_divide
from drillbook.operators.running import running_sum


def split_keys(df: DataFrame, n_ranges: int) -> DataFrame:
    """Return the starting ``split_key`` of each range, with ``split_no`` numbered from 1.

    Split keys are exact quantiles of the row keys in byte order. A hot key may start several ranges,
    in which case all but the last are empty. Empty input produces no splits.
    """
    key_counts = running_sum(
        df.groupBy("row_key").count(), [], ["row_key"], F.col("count"), "through"
    )
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 1
    first_split = (
        integer_divide((F.col("through") - F.col("count")) * n_ranges, n_rows) + 1
    )
    last_split = F.least(
        integer_divide(F.col("through") * n_ranges, n_rows), F.lit(n_ranges - 1)
    )
    return key_counts.filter(first_split <= last_split).select(
        F.explode(F.sequence(first_split.cast("int"), last_split.cast("int"))).alias(
            "split_no"
        ),
        F.col("row_key").alias("split_key"),
    )


def with_range_no(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add ``range_no``, the number of sorted ``boundaries`` less than or equal to the row key.

    Uses a binary search unrolled into column expressions to avoid a shuffle.
    """
    splits = F.lit(list(boundaries)).cast("array<string>")
    df = df.withColumn("range_no", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = F.col("range_no") + (1 << bit)
        should_advance = F.get(splits, candidate - 1) <= F.col("row_key")
        df = df.withColumn(
            "range_no", F.when(should_advance, candidate).otherwise(F.col("range_no"))
        )
    return df
