"""Maintenance jobs that operate on an export of the serving store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.session import parallelism, run_concurrently
from drillbook.sources import folders, schemas
from drillbook.sources.readers import Source
from drillbook.sources.tables import KeyedTable, Table
from drillbook.store import mutations, ranges, versions
from drillbook.store.layout import CELL, CELL_KEY, COLUMN, MAX_VERSIONS

BULK_LOAD_RANGES = 339


def get_store_table(spark: SparkSession, output: str) -> Table:
    """Return the ``<output>/store`` table, partitioned by ``store_table``."""
    return Table(spark, f"{output}/store", partition_by=["store_table"])


def apply_mutations(
    spark: SparkSession,
    store: Source,
    mutation_log: Source,
    output: str,
    max_versions: int = MAX_VERSIONS,
) -> DataFrame:
    """Write and return the store after all puts and deletes; the rest goes to ``<output>/ignored_mutations``."""
    cells = store.read_checked(spark, schemas.CELLS)
    pending_mutations = mutation_log.read_checked(spark, schemas.MUTATIONS)
    updated_cells, _ = run_concurrently(
        spark,
        lambda: get_store_table(spark, output).replace(
            mutations.apply(cells, pending_mutations, max_versions)
        ),
        lambda: Table(spark, f"{output}/ignored_mutations").replace(
            mutations.find_invalid_mutations(pending_mutations)
        ),
    )
    return updated_cells


def restore(
    spark: SparkSession,
    store: Source,
    output: str,
    as_of: datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Write a point-in-time restore to ``<output>/store``, using the cell values at ``as_of``.

    The restore mutations are written to ``<output>/restore_log`` and returned. A rerun with the same ``run_id``
    (default: a digest of the store's files and ``as_of``) skips completed writes.
    """
    cells = store.read_checked(spark, schemas.CELLS)
    run_id = run_id or folders.run_id(spark, [store.path], output, as_of)
    restore_mutations = Table(spark, f"{output}/restore_log").replace(
        mutations.build_restore_mutations(cells, as_of), run_id
    )
    get_store_table(spark, output).replace(
        mutations.apply(cells, restore_mutations), run_id
    )
    return restore_mutations


def upsert_puts(
    cells: DataFrame, pending_mutations: DataFrame, output: str
) -> DataFrame:
    """Upsert the puts into ``<output>/current_cells``, initializing it from ``cells`` if needed, and return it.

    The highest ``mutation_id`` takes precedence, even across runs, so replaying an old put is safe.
    """
    target = KeyedTable(
        cells.sparkSession,
        f"{output}/current_cells",
        keys=CELL_KEY,
        precedence=["mutation_id"],
    )
    if not target.exists():
        latest_cells = versions.get_latest_cells(cells).select(*CELL, "cell_value")
        target.replace(latest_cells.withColumn("mutation_id", F.lit(None).cast("long")))
    target.merge(mutations.get_last_issued_puts(pending_mutations))
    return target.read()


def purge_rows(
    cells: DataFrame, pending_mutations: DataFrame, output: str
) -> DataFrame:
    """Write the store without the rows targeted by any delete mutation, and return a report covering every row."""
    remaining_cells = get_store_table(cells.sparkSession, output).replace(
        mutations.purge(cells, pending_mutations)
    )
    return mutations.purge_report(cells, remaining_cells, pending_mutations)


def export_for_bulk_load(
    cells: DataFrame, table_name: str, output: str, n_ranges: int = BULK_LOAD_RANGES
) -> DataFrame:
    """Write one store table to ``<output>/ranges``, partitioned into balanced key ranges, and return the split keys.

    Each range is a partition directory whose files, read in filename order, are sorted by row key, column and
    descending version. A skewed row key stays within one range but is written by multiple tasks.
    """
    spark = cells.sparkSession
    table_cells = cells.filter(F.col("store_table") == table_name).distinct()
    splits = Table(spark, f"{output}/split_keys").replace(
        ranges.split_keys(table_cells, n_ranges)
    )
    split_keys = [split.split_key for split in sorted(splits.collect())]
    sort_columns = ["range_no", "row_key", *COLUMN, F.desc("version_ts")]
    partitioned_cells = ranges.with_range_no(
        table_cells, split_keys
    ).repartitionByRange(parallelism(spark), *sort_columns)
    Table(spark, f"{output}/ranges", partition_by=["range_no"]).replace(
        partitioned_cells.sortWithinPartitions(*sort_columns)
    )
    return splits
