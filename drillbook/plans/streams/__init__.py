"""Backfills of the streaming and incremental jobs.

Archived rows are replayed unchanged in three batches, and the job is restarted after each batch,
as in a scheduled run. Each query returns the job's final output table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.jobs import incremental
from drillbook.plans.inputs import open_dataset
from drillbook.sources import schemas
from drillbook.sources.exports import backfill, create_list_folders
from drillbook.sources.readers import ListFolders
from drillbook.sources.workspace import resolve_output_folder
from drillbook.streaming import activity, indexes, ingest, store, weak_points


def _backfill_lists(
    lines: DataFrame,
    output: str,
    job: Callable[[ListFolders], DataFrame],
    subfolders: Sequence[str] = (),
) -> DataFrame:
    landing_dir = f"{output}/landing"
    folders = create_list_folders(lines.sparkSession, landing_dir, "parquet")
    rows = lines.select("category", *schemas.LINES.names)
    return backfill(
        rows,
        F.unix_date("exported_on"),
        landing_dir,
        lambda: job(folders),
        ["category", *subfolders],
    )


def stream_behaviour_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new list files: deduplicate redelivered lines, quarantine malformed ones, append events exactly once."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    return _backfill_lists(
        dataset.stored_lines(),
        output,
        lambda folders: ingest.ingest(spark, folders, output),
    )


def stream_weak_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the served weak points from the stream of list lines."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    return _backfill_lists(
        dataset.stored_lines(),
        output,
        lambda folders: weak_points.keep_current(
            spark, folders, dataset.questions(), output
        ),
    )


def weak_points_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a count table and the weak points, reading only new daily export partitions."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    return _backfill_lists(
        dataset.stored_lines(),
        output,
        lambda folders: incremental.load_new_exports(
            spark, folders, dataset.questions(), output
        ),
        subfolders=["exported_on"],
    )


def stream_mastery_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a daily export changes a user's point to weak or back to mastered."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    return _backfill_lists(
        dataset.stored_lines(),
        output,
        lambda folders: weak_points.raise_alerts(
            spark, folders, dataset.questions(), output
        ),
    )


def stream_point_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count daily practice per point in event time, keeping late-arriving lines separate from the daily counts."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    return _backfill_lists(
        dataset.stored_lines(),
        output,
        lambda folders: activity.count_daily_practice(
            spark, folders, dataset.questions(), output
        ),
    )


def stream_practice_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each user's streamed answers into practice sessions."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    lines = dataset.stored_lines(*ANSWER_CATEGORIES)
    return _backfill_lists(
        lines, output, lambda folders: activity.track_sessions(spark, folders, output)
    )


def stream_corrected_mistakes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the wrong and finish streams to report mistakes corrected within a week."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    lines = dataset.stored_lines(*ANSWER_CATEGORIES)
    return _backfill_lists(
        lines,
        output,
        lambda folders: activity.track_corrections(spark, folders, output),
    )


def stream_question_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update both serving indexes from the stream of question documents."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    landing_dir = f"{output}/landing"
    # Documents have no arrival timestamp, so the replay order is arbitrary.
    order_key = F.hash("question_id")
    return backfill(
        dataset.legacy_questions(),
        order_key,
        landing_dir,
        lambda: indexes.update_indexes(spark, landing_dir, output),
    )


def stream_cell_mutations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate the store from its stream of puts and deletes, handling late and duplicate mutations."""
    dataset, output = open_dataset(spark, data_dir), resolve_output_folder(
        spark, output
    )
    landing_dir = f"{output}/landing"
    order_key = F.col("mutation_id")
    return backfill(
        dataset.mutations(),
        order_key,
        landing_dir,
        lambda: store.mirror(spark, dataset.cells(), landing_dir, output),
    )
