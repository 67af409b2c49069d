"""Main job: compute each user's weak points from the question catalogue and the three exported event lists."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue, mastery
from drillbook.functions.rates import CATEGORIES, WEAK_THRESHOLD
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.session import run_concurrently
from drillbook.sources import schemas
from drillbook.sources.readers import ListFolders, Source
from drillbook.sources.tables import KeyedTable, Table, publish
from drillbook.sources.workspace import materialize
from drillbook.store import versions
from drillbook.store.layout import COLUMN, WEAK_POINTS

log = logging.getLogger(__name__)

_CELL_KEY_COLUMNS = ["row_key", *COLUMN]


def run(
    spark: SparkSession,
    questions: Source,
    lists: ListFolders,
    output: str,
    threshold: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Overwrite the ``<output>/grasp`` table with the current weak points and return it.

    Invalid input is quarantined in ``<output>/rejected_questions`` and ``<output>/rejected_lines``. The event
    count of each list is logged and written to ``<output>/event_counts``.
    """
    documents = questions.read_checked(spark, schemas.QUESTIONS, keep_unreadable=True)
    lines = lists.read(spark)
    cells = mastery.build_weak_point_cells(
        mastery.compute_pair_rates(lines, documents), threshold
    )
    published_cells, *_ = run_concurrently(
        spark,
        lambda: publish(cells, output, WEAK_POINTS.table),
        lambda: _validate_lines(lines, output),
        lambda: publish(
            catalogue.rejected_questions(documents), output, "rejected_questions"
        ),
    )
    return published_cells


def _validate_lines(lines: DataFrame, output: str) -> None:
    """Quarantine invalid lines and count the events in each list in the same pass."""
    observation = Observation()
    metrics = [
        F.sum(F.when(F.col("category") == name, F.col("n_events"))).alias(name)
        for name in CATEGORIES
    ]
    observed_lines = lines.withColumn(
        "n_events", behaviour.count_line_events()
    ).observe(observation, *metrics)
    publish(behaviour.rejected_lines(observed_lines), output, "rejected_lines")

    event_counts = {name: observation.get.get(name) or 0 for name in CATEGORIES}
    log.info("Events per list: %s", event_counts)
    count_columns = [
        F.lit(count).cast("long").alias(f"n_{name}")
        for name, count in event_counts.items()
    ]
    publish(
        lines.sparkSession.range(1, numPartitions=1).select(*count_columns),
        output,
        "event_counts",
    )


def upsert(stored_cells: DataFrame, new_cells: DataFrame, output: str) -> DataFrame:
    """Upsert ``new_cells`` into the weak-point table ``<output>/grasp`` without deleting existing cells.

    If the target does not exist, it is initialized from ``stored_cells``. Returns the merged table
    with the ``outcome`` of each cell: 'inserted', 'updated', 'unchanged' or 'kept'.
    """
    target = KeyedTable(
        stored_cells.sparkSession,
        f"{output}/{WEAK_POINTS.table}",
        keys=_CELL_KEY_COLUMNS,
    )
    if not target.exists():
        latest_cells = versions.get_latest_cells(
            stored_cells.filter(F.col("store_table") == WEAK_POINTS.table)
        )
        target.replace(latest_cells.select(*_CELL_KEY_COLUMNS, "cell_value"))

    existing_cells = target.read().withColumnRenamed("cell_value", "old_value")
    outcome = (
        F.when(F.col("old_value").isNull(), "inserted")
        .when(F.col("cell_value").isNull(), "kept")
        .when(F.col("old_value") == F.col("cell_value"), "unchanged")
        .otherwise("updated")
    )
    merged_value = F.coalesce("cell_value", "old_value").alias("cell_value")
    joined_cells = new_cells.join(existing_cells, _CELL_KEY_COLUMNS, "full")
    merged_cells = materialize(
        joined_cells.select(*_CELL_KEY_COLUMNS, merged_value, outcome.alias("outcome"))
    )
    target.merge(
        merged_cells.filter(F.col("outcome").isin("inserted", "updated")).drop(
            "outcome"
        )
    )
    return merged_cells


def remove_stale(
    stored_cells: DataFrame,
    rates: DataFrame,
    output: str,
    threshold: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Write ``<output>/grasp``, dropping all versions of cells that are no longer weak according to ``rates``.

    Returns the stale cells, which are also written to ``<output>/stale_cells``.
    """
    spark = stored_cells.sparkSession
    latest_cells = versions.get_latest_cells(stored_cells.filter(WEAK_POINTS.holds()))
    stale_cells = Table(spark, f"{output}/stale_cells").replace(
        mastery.stale_cells(latest_cells, rates, threshold)
    )
    table_cells = stored_cells.filter(F.col("store_table") == WEAK_POINTS.table)
    stale_keys = broadcast_if_small(
        stale_cells.withColumn("col_family", F.lit(WEAK_POINTS.name)).select(
            *_CELL_KEY_COLUMNS
        )
    )
    Table(spark, f"{output}/{WEAK_POINTS.table}").replace(
        lookup_join(table_cells, stale_keys, _CELL_KEY_COLUMNS, "left_anti")
    )
    return stale_cells
