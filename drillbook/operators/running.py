"""Running aggregates over groups of any size.

A standard window processes a whole group in one task. These operators range-partition the rows by key
and sort order, which splits a large group into evenly sized blocks. Each block is scanned independently
and then combined with the carry-over from the preceding blocks of its group.

Rows must be unique on their key and order columns, and keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillbook.sources.workspace import materialize

Order = Sequence[str | Column]


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` per key, including the current row."""
    return _scan(
        rows,
        keys,
        order,
        value,
        name,
        F.sum,
        lambda block_sum, carry: block_sum + F.zeroifnull(carry),
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str = "position"
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each key."""
    return running_sum(rows, keys, order, F.lit(1), name)


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` per key, up to and including the current row."""
    return _scan(
        rows,
        keys,
        order,
        value,
        name,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    blocks = rows.repartitionByRange(*keys, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Range partition boundaries are sampled, so materialize to ensure both reads below see the same blocks.
    scanned = materialize(
        blocks.withColumns(
            {
                name: aggregate(value).over(running_window),
                "_is_last": F.lead(F.lit(1)).over(block_window).isNull(),
            }
        )
    )

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        scanned.filter("_is_last")
        .select(
            *keys,
            "_block",
            aggregate(F.col(name)).over(preceding_blocks).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    # Only a block's first key can continue from an earlier block, so this broadcasts at most one row per partition.
    joined = scanned.join(F.broadcast(carry_over), [*keys, "_block"], "left")
    return joined.select(
        *rows.columns, combine(F.col(name), F.col("_carried")).alias(name)
    )
