"""Cell version resolution and retention. Rows with the same cell key and ``version_ts`` are duplicates."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillbook.functions.times import timestamp_ntz_literal
from drillbook.operators.ranking import max_row_per_key, top_n
from drillbook.session import parallelism
from drillbook.store.layout import CELL, CELL_KEY, MAX_VERSIONS

VERSION_STEP = timedelta(seconds=1)

_VERSION_EPOCH = datetime(1970, 1, 1)

# Skew below this row count is too small to cause a straggler task, whatever its share of the data.
_MIN_SKEW_ROWS = 1000


def next_version(*dfs: DataFrame) -> datetime:
    """Return a version timestamp later than those of all the given cells and mutations."""
    timestamps = reduce(DataFrame.union, (df.select("version_ts") for df in dfs))
    return (
        timestamps.agg(F.max("version_ts")).first()[0] or _VERSION_EPOCH
    ) + VERSION_STEP


def get_latest_cells(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each cell, plus any ``aggregates`` computed over its versions."""
    latest_value = F.max_by("cell_value", "version_ts").alias("cell_value")
    latest_cells = cells.groupBy(*CELL_KEY).agg(
        latest_value, F.max("version_ts").alias("version_ts"), *aggregates
    )
    return latest_cells.select(*CELL, *latest_cells.columns[len(CELL) :])


def keep_latest_versions(
    versions: DataFrame, n: int = MAX_VERSIONS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest ``n`` versions of each cell, with ``version_no`` 1 for the latest. Input must be deduplicated.

    If other columns already sort each cell's versions newest first, pass them as ``order_by`` to avoid a sort.
    """
    latest_versions = top_n(
        versions, CELL_KEY, order_by or [F.desc("version_ts")], n, "version_no"
    )
    return latest_versions.select(*CELL, "version_ts", "version_no", "cell_value")


def resolve_writes(
    writes: DataFrame, precedence: Sequence[str], n: int = MAX_VERSIONS
) -> DataFrame:
    """Keep the latest ``n`` versions of each cell, resolving writes to the same version by highest ``precedence``.

    Both steps share one shuffle by cell key, and each task emits only its latest ``n`` versions of a cell. This
    includes every write to those versions, so if a version is skewed, writes are aggregated in a separate shuffle.
    """
    # Aggregations only sort their keys in ascending order, so ordering by age lets all steps share one sort.
    epoch = timestamp_ntz_literal(_VERSION_EPOCH)
    order_by = ["is_undated", "age"]
    writes_with_age = writes.withColumns(
        {"is_undated": F.isnull("version_ts"), "age": epoch - F.col("version_ts")}
    )
    if not _has_skewed_version(writes, n):
        rank = F.dense_rank().over(Window.partitionBy(*CELL_KEY).orderBy(*order_by))
        writes_with_age = (
            writes_with_age.withColumn("rank", rank)
            .filter(F.col("rank") <= n)
            .drop("rank")
        )
    resolved = max_row_per_key(
        writes_with_age.drop("version_ts"), [*CELL_KEY, *order_by], precedence
    )
    return keep_latest_versions(
        resolved.withColumn("version_ts", epoch - F.col("age")), n, order_by
    )


def _has_skewed_version(writes: DataFrame, n: int) -> bool:
    """Return whether a version has so many writes that ``n`` such versions would double a task's row count.

    Writes are counted in ``n`` hash buckets per task, which are evenly sized unless a version is skewed.
    """
    bucket = F.pmod(
        F.xxhash64(*CELL_KEY, "version_ts"),
        max(n, 1) * parallelism(writes.sparkSession),
    )
    max_count, mean_count = (
        writes.groupBy(bucket).count().agg(F.max("count"), F.avg("count")).first()
    )
    return max_count is not None and max_count > 2 * mean_count + _MIN_SKEW_ROWS


def compact(cells: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Deduplicate the store and keep at most the latest ``n`` versions of each cell."""
    return keep_latest_versions(
        cells.select(*CELL, "version_ts", "cell_value").distinct(), n
    )
