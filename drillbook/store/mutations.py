"""Build and apply puts and row deletes in bulk.

A 'put' contains entries for several columns of one row; a 'delete' applies to the whole row. Applying
a mutation is idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.functions.numbers import integer_divide
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.operators.ranking import max_row_per_key
from drillbook.operators.running import with_position
from drillbook.sources import schemas
from drillbook.sources.workspace import materialize
from drillbook.store import versions
from drillbook.store.layout import CELL, CELL_KEY, COLUMN, MAX_VERSIONS, ROW

# Last-write-wins ordering for a cell: by mutation, then by entry position within a put.
WRITE_ORDER = ["mutation_id", "entry_no"]


def _explode_entries(mutations: DataFrame) -> DataFrame:
    puts = mutations.filter(F.col("op") == "put")
    entries = puts.select("*", F.posexplode("cells").alias("entry_no", "entry"))
    return entries.select(*ROW, "entry.*", "version_ts", *WRITE_ORDER)


def _is_complete() -> Column:
    return (
        F.col("col_family").isNotNull()
        & F.col("qualifier").isNotNull()
        & F.col("cell_value").isNotNull()
    )


def extract_put_entries(mutations: DataFrame) -> DataFrame:
    """Return one cell version per complete put entry, with its ``WRITE_ORDER`` columns."""
    return _explode_entries(mutations).filter(_is_complete())


def as_puts(cells: DataFrame, max_entries: int = 1000) -> DataFrame:
    """Group cells into puts with ``store_table`` (if present), ``row_key``, a 0-based ``put_no`` and a ``cells`` array.

    A row with more than ``max_entries`` columns is split into several puts, in column order. Only the
    cells of these wide rows need a global sort; the rest are grouped into puts in a single shuffle.
    """
    key_columns = [name for name in ROW if name in cells.columns]
    # A hash collision may cause a narrow row to be sorted unnecessarily, but it still produces one put.
    cells = materialize(cells).withColumn("row_hash", F.xxhash64(*key_columns))
    cell_counts = cells.groupBy("row_hash").count()
    wide_hashes = broadcast_if_small(
        materialize(cell_counts.filter(F.col("count") > max_entries).select("row_hash"))
    )

    narrow_cells = lookup_join(cells, wide_hashes, "row_hash", "left_anti").withColumn(
        "put_no", F.lit(0)
    )
    wide_cells = with_position(
        materialize(lookup_join(cells, wide_hashes, "row_hash", "left_semi")),
        key_columns,
        COLUMN,
    )
    chunked_cells = wide_cells.withColumn(
        "put_no", integer_divide(F.col("position") - 1, max_entries)
    ).drop("position")
    return (
        narrow_cells.unionByName(chunked_cells)
        .groupBy(*key_columns, "put_no")
        .agg(
            F.sort_array(F.collect_list(F.struct(*COLUMN, "cell_value"))).alias("cells")
        )
    )


def format_entries() -> Column:
    """Format a put's entries as a single 'qualifier=value,...' string."""
    entries = F.transform(
        "cells", lambda cell: F.concat_ws("=", cell["qualifier"], cell["cell_value"])
    )
    return F.array_join(entries, ",").alias("cells")


def assign_mutation_ids(
    writes: DataFrame, after_id: int, key: Sequence[str] = ()
) -> DataFrame:
    """Convert ``as_puts`` rows with ``op`` and ``version_ts`` into a mutation log, with IDs from ``after_id + 1``.

    IDs are ordered by version, row and ``put_no``. If some of these columns form a non-null unique ``key``, the
    entries are excluded from the sort and the IDs are joined back on that key.
    """
    order_by = ["version_ts", *ROW, "put_no"]
    if key:
        numbered_df = writes.join(
            with_position(writes.select(order_by), [], order_by).select(
                *key, "position"
            ),
            list(key),
        )
    else:
        numbered_df = with_position(writes, [], order_by)
    return numbered_df.withColumn("mutation_id", F.col("position") + after_id).select(
        schemas.MUTATIONS.names
    )


def build_restore_mutations(cells: DataFrame, as_of: datetime) -> DataFrame:
    """Build the mutations that restore every cell to its value at ``as_of``, or delete it if it had none.

    Only whole rows can be deleted, so removing a cell means deleting its row and putting the other cells back.
    """
    eligible_ts = F.when(
        F.col("version_ts") <= timestamp_ntz_literal(as_of), F.col("version_ts")
    )
    target = F.max_by("cell_value", eligible_ts)
    current = F.max_by("cell_value", "version_ts")
    cell_states = materialize(
        cells.groupBy(*CELL_KEY).agg(
            target.alias("cell_value"), current.alias("current")
        )
    )
    cells_to_delete = cell_states.filter(F.col("cell_value").isNull())
    deletes = materialize(
        cells_to_delete.select(*ROW, F.lit("delete").alias("op")).distinct()
    )
    target_cells = lookup_join(
        cell_states.dropna(subset="cell_value"),
        broadcast_if_small(deletes),
        ROW,
        "left",
    )
    puts = as_puts(
        target_cells.filter("op = 'delete' OR cell_value != current").select(
            *CELL, "cell_value"
        )
    )

    version = versions.next_version(cells)
    puts = puts.withColumns(
        {
            "op": F.lit("put"),
            "version_ts": timestamp_ntz_literal(version + versions.VERSION_STEP),
        }
    )
    return assign_mutation_ids(
        puts.unionByName(
            deletes.withColumn("version_ts", timestamp_ntz_literal(version)),
            allowMissingColumns=True,
        ),
        0,
    )


def find_invalid_mutations(mutations: DataFrame) -> DataFrame:
    """Return invalid entries and mutations with a ``reason``: 'incomplete_entry' or 'unknown_op'."""
    incomplete_entries = (
        _explode_entries(mutations)
        .filter(~_is_complete())
        .withColumn("reason", F.lit("incomplete_entry"))
    )
    unknown_ops = mutations.filter(~F.col("op").isin("put", "delete")).withColumn(
        "reason", F.lit("unknown_op")
    )
    return (
        incomplete_entries.withColumn("op", F.lit("put"))
        .unionByName(unknown_ops.drop("cells"), allowMissingColumns=True)
        .select(*WRITE_ORDER, "op", *ROW, *COLUMN, "cell_value", "version_ts", "reason")
        .distinct()
    )


def get_last_issued_puts(mutations: DataFrame) -> DataFrame:
    """Return the last issued put for each cell, regardless of its version timestamp."""
    entries = extract_put_entries(mutations).drop("version_ts")
    return max_row_per_key(entries, CELL_KEY, WRITE_ORDER).drop("entry_no")


def get_latest_version_puts(mutations: DataFrame) -> DataFrame:
    """Return the put with the latest version for each cell, breaking ties by last issued."""
    return max_row_per_key(
        extract_put_entries(mutations), CELL_KEY, ["version_ts", *WRITE_ORDER]
    ).drop("entry_no")


def get_row_tombstones(mutations: DataFrame) -> DataFrame:
    """Return one tombstone per deleted row, with its latest delete version as ``deleted_through``."""
    return (
        mutations.filter(F.col("op") == "delete")
        .groupBy(*ROW)
        .agg(F.max("version_ts").alias("deleted_through"))
    )


def apply_tombstones(cells: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Drop the cell versions at or before their row's tombstone."""
    is_live = F.col("deleted_through").isNull() | (
        F.col("version_ts") > F.col("deleted_through")
    )
    return (
        lookup_join(cells, broadcast_if_small(tombstones), ROW, "left")
        .filter(is_live)
        .drop("deleted_through")
    )


def apply(
    cells: DataFrame, mutations: DataFrame, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Apply all mutations to the versioned store. A put overwrites a stored value with the same version."""
    all_versions = cells.unionByName(
        extract_put_entries(mutations), allowMissingColumns=True
    )
    return versions.resolve_writes(
        apply_tombstones(all_versions, get_row_tombstones(mutations)),
        WRITE_ORDER,
        max_versions,
    ).drop("version_no")


def _get_deleted_row_keys(mutations: DataFrame) -> DataFrame:
    deleted_keys = mutations.filter(F.col("op") == "delete").select(*ROW)
    return broadcast_if_small(deleted_keys.distinct(), source=deleted_keys)


def purge(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Drop all versions of every row targeted by a delete, regardless of timestamp, and deduplicate the rest."""
    return lookup_join(
        cells, _get_deleted_row_keys(mutations), ROW, "left_anti"
    ).distinct()


def purge_report(
    before: DataFrame, after: DataFrame, mutations: DataFrame
) -> DataFrame:
    """Count the deletes, removed versions and remaining versions for each row stored or targeted by a delete."""
    deletes = (
        mutations.filter(F.col("op") == "delete").select(*ROW, "mutation_id").distinct()
    )
    removed = (
        lookup_join(before, _get_deleted_row_keys(mutations), ROW, "left_semi")
        .select(*CELL, "version_ts")
        .distinct()
    )
    dfs_by_counter = {"n_deletes": deletes, "n_removed": removed, "n_left": after}
    deletes, removed, remaining = (
        df.select(*ROW, F.lit(name).alias("counter"))
        for name, df in dfs_by_counter.items()
    )
    counts = [
        F.count_if(F.col("counter") == name).alias(name) for name in dfs_by_counter
    ]
    return deletes.union(removed).union(remaining).groupBy(*ROW).agg(*counts)
