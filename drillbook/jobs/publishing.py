"""Publish the results of the weak-point job and both index jobs to the store as a log of put mutations."""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillbook.functions.rates import WEAK_THRESHOLD
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.jobs.refresh import build_cells_by_table
from drillbook.jobs.store import get_store_table
from drillbook.sources import folders, schemas
from drillbook.sources.readers import ListFolders, Source
from drillbook.sources.tables import Table
from drillbook.store import mutations, versions
from drillbook.store.layout import COLUMN, ROW


def put_log(
    cells_by_table: Mapping[str, DataFrame], version: datetime, after_id: int
) -> DataFrame:
    """Convert each table's cells to put mutations at ``version``, with mutation IDs starting at ``after_id`` + 1."""
    all_cells = reduce(
        DataFrame.union,
        (
            df.withColumn("store_table", F.lit(name))
            for name, df in cells_by_table.items()
        ),
    )
    puts = mutations.as_puts(all_cells).withColumns(
        {"op": F.lit("put"), "version_ts": timestamp_ntz_literal(version)}
    )
    return mutations.assign_mutation_ids(puts, after_id, key=[*ROW, "put_no"])


def write_puts(table_name: str, cells: DataFrame, output: str) -> DataFrame:
    """Write cells to ``<output>/puts/<table_name>`` as mutations, deriving the version and IDs from the UTC clock."""
    now = datetime.now(timezone.utc)
    puts = put_log(
        {table_name: cells}, now.replace(tzinfo=None), int(now.timestamp() * 10**9)
    )
    return Table(cells.sparkSession, f"{output}/puts/{table_name}").replace(puts)


def run(
    spark: SparkSession,
    questions: Source,
    legacy_questions: Source,
    lists: ListFolders,
    store: Source,
    mutation_log: Source,
    output: str,
    threshold: float = WEAK_THRESHOLD,
    run_id: str | None = None,
) -> DataFrame:
    """Write all three jobs' puts to ``<output>/put_log`` and the updated store to ``<output>/store``.

    The puts are applied together with the pending mutations, and have a later version and higher IDs than
    anything stored or pending. A restart with the same ``run_id`` (default: a digest of the input files) skips
    completed writes. Returns the written puts, each with its position within its row (``put_no``) and the
    row's resulting cell count (``n_row_cells``).
    """
    stored_cells = store.read_checked(spark, schemas.CELLS)
    pending_mutations = mutation_log.read_checked(spark, schemas.MUTATIONS)
    cells_by_table = build_cells_by_table(
        spark, questions, legacy_questions, lists, threshold
    )
    input_paths = [
        questions.path,
        legacy_questions.path,
        *lists.paths(),
        store.path,
        mutation_log.path,
    ]
    run_id = run_id or folders.run_id(spark, input_paths, output, threshold)

    max_mutation_id = pending_mutations.agg(F.max("mutation_id")).first()[0] or 0
    version = versions.next_version(stored_cells, pending_mutations)
    puts = Table(spark, f"{output}/put_log").replace(
        put_log(cells_by_table, version, max_mutation_id), run_id
    )
    updated_cells = get_store_table(spark, output).replace(
        mutations.apply(stored_cells, pending_mutations.unionByName(puts)), run_id
    )

    published_cells = updated_cells.filter(F.col("store_table").isin(*cells_by_table))
    cell_counts = published_cells.groupBy(*ROW).agg(
        F.count_distinct(*COLUMN).alias("n_row_cells")
    )
    put_no = F.row_number().over(Window.partitionBy(*ROW).orderBy("mutation_id")) - 1
    # Both sides are already partitioned by the join key, so a regular join adds no shuffle.
    return (
        puts.withColumn("put_no", put_no)
        .join(cell_counts, ROW)
        .select(*puts.columns, "put_no", "n_row_cells")
    )
