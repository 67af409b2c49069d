"""Streaming ingestion of list files: deduplicate lines, then parse them into typed events or quarantine them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.functions.rates import sum_columns
from drillbook.functions.times import truncate_to_day
from drillbook.session import run_concurrently
from drillbook.sources.readers import ListFolders
from drillbook.sources.tables import Table
from drillbook.streaming import runtime


def ingest(spark: SparkSession, lists: ListFolders, output: str) -> DataFrame:
    """Append new lines to ``<output>/events`` and ``<output>/rejected_lines``; return totals per day.

    A line that comes again with the same category, text and ``saved_at`` is dropped however much
    later it comes. No watermark can limit that, so the state keeps a digest of every line, on disk.
    """
    events = Table(spark, f"{output}/events", partition_by=["category"])
    quarantine = Table(spark, f"{output}/rejected_lines")
    totals = Table(spark, f"{output}/totals")

    def write_batch(lines: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: events.append(behaviour.events(lines), batch_label),
            lambda: quarantine.append(behaviour.rejected_lines(lines), batch_label),
            lambda: totals.append(_daily_totals(lines), batch_label),
        )

    lines = runtime.follow_lists(spark, lists)
    deduplicated_lines = (
        lines.mapInArrow(_deduplicate_locally, lines.schema)
        .withColumn("digest", F.unhex(F.sha2("line", 256)))
        .dropDuplicates(["category", "saved_at", "digest"])
        .drop("digest")
    )
    runtime.process_available_stateful(
        deduplicated_lines, f"{output}/progress", write_batch
    )
    return (
        totals.read()
        .groupBy("category", "saved_on")
        .agg(*sum_columns("n_lines", "n_rejected", "n_events"))
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which would send all duplicates of a line to one task."""
    for batch in batches:
        grouped = pa.table(batch).group_by(
            ["category", "line", "saved_at"], use_threads=False
        )
        earliest = grouped.aggregate([("exported_on", "min")]).rename_columns(
            {"exported_on_min": "exported_on"}
        )
        yield from earliest.select(batch.schema.names).to_batches()


def _daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("category", truncate_to_day("saved_at").alias("saved_on")).agg(
        F.count("*").alias("n_lines"),
        F.count(behaviour.get_quarantine_reason()).alias("n_rejected"),
        F.sum(behaviour.count_line_events()).alias("n_events"),
    )
