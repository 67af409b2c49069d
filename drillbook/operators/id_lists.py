"""Build comma-separated id lists in ascending order, the format used for exports and serving."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.functions.numbers import integer_divide
from drillbook.operators.joins import explode_range
from drillbook.operators.running import running_sum

# Ids that differ only in this many low bits are sorted and concatenated in the same chunk.
_CHUNK_BITS = 16


def _repeat_with_commas(id_col: str, n_repeats: Column) -> Column:
    return F.repeat(
        F.concat(F.lit(","), F.col(id_col).cast("string")), n_repeats.cast("int")
    )


def _concat_in_order(order_by: str, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))["text"], ""
    )


def _strip_leading_comma(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def collect_id_lists(
    df: DataFrame, keys: Sequence[str], id_col: str, distinct: bool = False
) -> DataFrame:
    """Return one row per key with ``n_ids`` and ``ids``, the comma-separated list of its ``id_col`` values.

    Duplicates are counted before the first shuffle, and sorting is distributed in chunks of bounded
    size. Only the final concatenation for a key runs in a single task. For lists that could exceed
    the 2 GB limit on a single value, use ``paginate_id_lists``.
    """
    id_counts = df.groupBy(*keys, id_col).count()
    n_repeats = F.lit(1) if distinct else F.col("count")
    chunks = id_counts.groupBy(
        *keys, F.shiftright(id_col, _CHUNK_BITS).alias("piece")
    ).agg(
        F.sum(n_repeats).alias("n_ids"),
        _concat_in_order(id_col, _repeat_with_commas(id_col, n_repeats)).alias("text"),
    )
    return chunks.groupBy(*keys).agg(
        F.sum("n_ids").alias("n_ids"),
        _strip_leading_comma(_concat_in_order("piece", F.col("text"))).alias("ids"),
    )


def paginate_id_lists(
    df: DataFrame, keys: Sequence[str], id_col: str, page_size: int
) -> DataFrame:
    """Paginate each key's sorted ids, keeping duplicates, into rows of zero-based ``page_no``, ``n_ids`` and ``ids``.

    Only the last page of a key can be partial. No aggregation collects more than one page per group.
    """
    runs = running_sum(
        df.groupBy(*keys, id_col).count(), keys, [id_col], F.col("count"), "end"
    )
    start = F.col("end") - F.col("count")
    end = F.col("end")
    page_no = F.col("page_no")
    first_page = integer_divide(start, page_size)
    last_page = integer_divide(end - 1, page_size)

    is_long = F.col("count") > page_size
    short_runs = runs.filter(~is_long).withColumn(
        "page_no", F.explode(F.sequence(first_page, last_page))
    )
    long_runs = explode_range(runs.filter(is_long), first_page, last_page, "page_no")

    n_on_page = F.least(end, (page_no + 1) * page_size) - F.greatest(
        start, page_no * page_size
    )
    return (
        short_runs.unionByName(long_runs)
        .groupBy(*keys, "page_no")
        .agg(
            F.sum(n_on_page).alias("n_ids"),
            _strip_leading_comma(
                _concat_in_order(id_col, _repeat_with_commas(id_col, n_on_page))
            ).alias("ids"),
        )
    )


def paginate_id_arrays(df: DataFrame, array_col: str, page_size: int) -> DataFrame:
    """Paginate like ``paginate_id_lists``, for lists known to be small enough to store in an array column."""
    keys = [name for name in df.columns if name != array_col]
    page = F.slice("_sorted", F.col("page_no") * page_size + 1, page_size)
    return (
        df.withColumn("_sorted", F.sort_array(array_col))
        .withColumn(
            "page_no",
            F.explode(
                F.sequence(F.lit(0), integer_divide(F.size("_sorted") - 1, page_size))
            ),
        )
        .select(
            *keys,
            "page_no",
            F.size(page).alias("n_ids"),
            F.array_join(page, ",").alias("ids")
        )
        .filter(F.col("n_ids") > 0)
    )
