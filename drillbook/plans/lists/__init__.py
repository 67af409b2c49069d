"""Queries that load, validate and compact the exported finish, wrong and collect lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.analytics.mastery import PAIR_COLUMNS
from drillbook.functions.keys import point_key
from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.plans.inputs import open_dataset
from drillbook.sources.tables import Table, publish
from drillbook.sources.workspace import resolve_output_folder


def behaviour_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three lists into one typed table, partitioned by category, with one row per listed question."""
    events = behaviour.events(open_dataset(spark, data_dir).lines())
    columns = ["category", "user_id", "question_id", "saved_at", "exported_on"]
    return publish(events.select(*columns), output, "events", partition_by=["category"])


def behaviour_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed list lines with a rejection reason, so that they do not fail a run."""
    return publish(
        behaviour.rejected_lines(open_dataset(spark, data_dir).lines()),
        output,
        "rejected_lines",
    )


def behaviour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each list: lines, events, users, mapped events and records."""
    dataset = open_dataset(spark, data_dir)
    return behaviour.compute_control_totals(
        dataset.numbered_lines(), dataset.questions()
    )


def unmapped_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed questions excluded from the rates for having no point, with the cause and their activity."""
    dataset = open_dataset(spark, data_dir)
    return behaviour.unmapped_questions(dataset.lines(), dataset.questions())


def record_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per line and point, before aggregating by user."""
    dataset = open_dataset(spark, data_dir)
    return behaviour.build_line_records(dataset.numbered_lines(), dataset.questions())


def user_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category, user and point across all lines, including points that were only bookmarked."""
    dataset = open_dataset(spark, data_dir)
    counts = (
        behaviour.mapped_events(dataset.lines(), dataset.questions())
        .groupBy("category", *PAIR_COLUMNS)
        .count()
    )
    return counts.select(
        "category", "user_id", point_key(), F.col("count").alias("n_events")
    )


def record_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out from joining per-line finish and wrong counts before aggregating them."""
    dataset = open_dataset(spark, data_dir)
    return behaviour.compute_join_cardinality(
        behaviour.build_line_records(
            dataset.numbered_lines(*ANSWER_CATEGORIES), dataset.questions()
        )
    )


def list_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's overall error rate directly from the lengths of their finish and wrong lists."""
    return behaviour.compute_list_wrong_rates(
        open_dataset(spark, data_dir).lines(*ANSWER_CATEGORIES)
    )


def list_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact each user's short lines into fewer clean ones, written as text files partitioned by category."""
    compacted = behaviour.compact_lines(open_dataset(spark, data_dir).lines())
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/lists",
        partition_by=["category"],
        format="text",
    )
    chunk_no = F.get(F.split("line", "_", 3), 1).cast("int")
    return table.replace(compacted).select(
        "category",
        behaviour.parse_line_user_id().alias("user_id"),
        chunk_no.alias("chunk_no"),
        "line",
    )
