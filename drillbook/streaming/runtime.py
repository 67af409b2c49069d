"""Shared streaming utilities: file sources, the catalogue lookup and micro-batch execution."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drillbook.analytics import behaviour, catalogue
from drillbook.functions.rates import CATEGORIES
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.operators.joins import (
    is_broadcastable,
    salted_lookup_join,
    get_task_count,
)
from drillbook.session import get_unset_settings, temporary_settings
from drillbook.sources import folders
from drillbook.sources.readers import ListFolders, union_by_category
from drillbook.sources.workspace import materialize

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], object]

# Fraction of lines sampled up front to detect hot question keys and size the state store.
_SAMPLE_FRACTION = 0.01

# By default, a file source skips files over a week older than the newest one, which can miss moved-in directories.
_MAX_FILE_AGE = "36500d"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state partitions on an executor share one memory limit, regardless of their number.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, format: str = "parquet"
) -> DataFrame:
    """Read the files arriving in a directory as a stream."""
    return spark.readStream.load(path, format, schema, maxFileAge=_MAX_FILE_AGE)


def follow_lists(
    spark: SparkSession, lists: ListFolders, *categories: str
) -> DataFrame:
    """Read the lines of the given lists (all three by default) as one stream with a ``category`` column.

    Text files must arrive in ``exported_on=<date>`` partition directories; their ``saved_at`` is null.
    """
    names = categories or CATEGORIES
    schema = lists.daily_schema()
    lines = union_by_category(
        {
            name: read_file_stream(spark, getattr(lists, name), schema, lists.format)
            for name in names
        }
    )
    return (
        lines
        if "saved_at" in schema.names
        else lines.withColumn("saved_at", timestamp_ntz_literal(None))
    )


def mapped_events(
    spark: SparkSession, lists: ListFolders, questions: DataFrame, checkpoint: str
) -> DataFrame:
    """Return ``behaviour.mapped_events`` as a stream for the stateful query that uses ``checkpoint``.

    Stateful queries run without adaptive query execution (AQE), so skewed joins are not split automatically.
    A small catalogue is broadcast. Otherwise, the hot question keys in the new files are salted.
    """
    events = behaviour.events(follow_lists(spark, lists))
    points = catalogue.map_questions_to_points(questions).drop("point_key")
    if is_broadcastable(points, source=questions):
        return events.join(F.broadcast(points), "question_id")
    return salted_lookup_join(
        events,
        points,
        "question_id",
        _sample_pending_events(spark, lists, checkpoint),
        _SAMPLE_FRACTION,
    )


def _sample_pending_events(
    spark: SparkSession, lists: ListFolders, checkpoint: str
) -> DataFrame:
    """Sample the events that have arrived since the last committed batch."""
    new_lines = lists.read_since(
        spark, folders.get_last_modified(spark, f"{checkpoint}/commits/*")
    )
    return behaviour.events(new_lines.sample(_SAMPLE_FRACTION, seed=0))


def process_available(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``handler`` with each available micro-batch and the batch label to use for its writes."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: handler(batch, f"batch-{batch_id}")
    )
    with temporary_settings(spark, settings or {}):
        query = (
            writer.outputMode("update")
            .trigger(availableNow=True)
            .start(checkpointLocation=checkpoint)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    for progress in query.recentProgress:
        log.info(
            "%s: batch %d took %d ms",
            checkpoint,
            progress.batchId,
            progress.batchDuration,
        )
    if not folders.glob_paths(spark, f"{checkpoint}/commits/*"):
        # No data has arrived yet, so process an empty batch to create the job's tables.
        handler(spark.createDataFrame([], stream.schema).limit(0), "start")


def process_available_stateful(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    lists: ListFolders | None = None,
) -> None:
    """Run ``process_available`` with an on-disk state store; each batch contains only the updated rows.

    Each batch is materialized exactly once up front, so state advances even if ``handler`` skips
    already committed writes, and ``handler`` gets a static DataFrame with adaptive query execution.
    If ``lists`` is given, the partition count scales with the event backlog on the first run.
    """
    spark = stream.sparkSession
    # The shuffle partition count on a job's first run fixes its number of state partitions.
    is_first_run = not folders.glob_paths(spark, f"{checkpoint}/commits/*")
    n_events = (
        _sample_pending_events(spark, lists, checkpoint).count() / _SAMPLE_FRACTION
        if lists and is_first_run
        else 0
    )
    settings = {
        **get_unset_settings(spark, _STATE_SETTINGS),
        "spark.sql.shuffle.partitions": str(get_task_count(spark, n_events)),
    }
    process_available(
        stream,
        checkpoint,
        lambda batch, batch_label: handler(materialize(batch, spark), batch_label),
        settings,
    )
