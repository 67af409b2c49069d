"""Incremental weak-point job: process only new export partitions and add their counts to the existing totals.

The event lists arrive as daily ``exported_on=<date>`` partitions, each complete when it appears. A run first
records the partitions it will load in a ledger and commits its writes under the same label, so an interrupted
run resumes with exactly the same partitions, even if more have arrived since.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.analytics.mastery import PAIR_COLUMNS, SERVING_PAIR_COLUMNS
from drillbook.functions.keys import point_key
from drillbook.functions.rates import (
    WEAK_THRESHOLD,
    count_by_category,
    is_weak,
    sum_columns,
)
from drillbook.sources.readers import ListFolders
from drillbook.sources.tables import BucketedTable, Table
from drillbook.sources.workspace import materialize

_LEDGER_SCHEMA = pa.schema(
    {"category": pa.string(), "day": pa.string(), "run": pa.string()}
)


def load_new_exports(
    spark: SparkSession,
    lists: ListFolders,
    questions: DataFrame,
    output: str,
    threshold: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Merge unprocessed daily partitions into ``<output>/counts``, then update and return ``<output>/weak_points``."""
    ledger = Table(spark, f"{output}/loaded_folders")
    counts_table = BucketedTable(
        spark, f"{output}/counts", keys=SERVING_PAIR_COLUMNS, bucket_by="user_id"
    )
    weak_points_table = BucketedTable(
        spark, f"{output}/weak_points", keys=SERVING_PAIR_COLUMNS, bucket_by="user_id"
    )

    def load_partitions(partitions: list[tuple[str, str]], label: str) -> None:
        batch_totals = materialize(
            _compute_pair_totals(lists.read_days(spark, partitions), questions)
        )
        weak_points_table.merge(
            counts_table.merge(_add_previous_totals(batch_totals, counts_table), label),
            label,
            delete_if=~is_weak(threshold),
        )

    # The ledger is small enough to collect: one row per event list and calendar day.
    run_by_partition = (
        {(category, day): run for category, day, run in ledger.read().collect()}
        if ledger.exists()
        else {}
    )
    run_labels = [commit.label for commit in ledger.commits()]
    if run_labels and not weak_points_table.has(run_labels[-1]):
        load_partitions(
            [
                partition
                for partition, run in run_by_partition.items()
                if run == run_labels[-1]
            ],
            run_labels[-1],
        )

    new_partitions = [
        partition
        for partition in lists.days(spark)
        if partition not in run_by_partition
    ]
    if new_partitions or not run_labels:
        label = f"run-{len(run_labels)}"
        entries = [
            {"category": category, "day": day, "run": label}
            for category, day in new_partitions
        ]
        ledger.append(
            spark.createDataFrame(pa.Table.from_pylist(entries, _LEDGER_SCHEMA)), label
        )
        load_partitions(new_partitions, label)
    return weak_points_table.read()


def _compute_pair_totals(lines: DataFrame, questions: DataFrame) -> DataFrame:
    aggregates = [
        *count_by_category("wrong"),
        F.count("*").alias("n_events"),
        F.max("exported_on").alias("last_exported_on"),
    ]
    pair_totals = (
        behaviour.mapped_events(lines, questions)
        .groupBy(*PAIR_COLUMNS)
        .agg(*aggregates)
    )
    return pair_totals.select(
        "user_id", point_key(), "n_wrong", "n_events", "last_exported_on"
    )


def _add_previous_totals(totals: DataFrame, counts_table: BucketedTable) -> DataFrame:
    """Add the stored counts to the user-point pairs in ``totals`` and recompute their ``wrong_rate``."""
    if counts_table.exists():
        totals = totals.unionByName(
            counts_table.read(matching=totals.select(*SERVING_PAIR_COLUMNS)).drop(
                "wrong_rate"
            )
        )
    return totals.groupBy(*SERVING_PAIR_COLUMNS).agg(
        *sum_columns("n_wrong", "n_events"),
        (F.sum("n_wrong") / F.sum("n_events")).alias("wrong_rate"),
        F.max("last_exported_on").alias("last_exported_on"),
    )
