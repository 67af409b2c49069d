"""Incremental updates to weak points as list lines arrive, without reprocessing earlier lines."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, mastery
from drillbook.analytics.mastery import PAIR_COLUMNS, SERVING_PAIR_COLUMNS
from drillbook.functions.keys import point_key
from drillbook.functions.rates import (
    COUNT_COLUMNS,
    WEAK_THRESHOLD,
    count_by_category,
    is_weak,
    wrong_rate,
)
from drillbook.sources.readers import ListFolders
from drillbook.sources.tables import BucketedTable, Table
from drillbook.sources.workspace import materialize
from drillbook.streaming import runtime

log = logging.getLogger(__name__)


def keep_current(
    spark: SparkSession,
    lists: ListFolders,
    questions: DataFrame,
    output: str,
    threshold: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Update and return ``<output>/weak_points`` from counts held in the streaming state store.

    Batch cost scales with the affected user-point pairs: weak pairs are upserted and mastered pairs deleted.
    """
    weak_points = BucketedTable(
        spark, f"{output}/weak_points", keys=SERVING_PAIR_COLUMNS, bucket_by="user_id"
    )

    def merge_weak_points(counts: DataFrame, batch_label: str) -> None:
        pairs = counts.select(
            "user_id", point_key(), *COUNT_COLUMNS, wrong_rate().alias("wrong_rate")
        )
        weak_points.merge(pairs, batch_label, delete_if=~is_weak(threshold))

    checkpoint = f"{output}/progress"
    events = runtime.mapped_events(spark, lists, questions, checkpoint)
    runtime.process_available_stateful(
        mastery.count_pair_events(events), checkpoint, merge_weak_points, lists
    )
    return weak_points.read()


def raise_alerts(
    spark: SparkSession,
    lists: ListFolders,
    questions: DataFrame,
    output: str,
    threshold: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Append to ``<output>/alerts`` when a daily export makes a user-point pair weak or mastered; return the table.

    Each pair's running totals and last alert date are stored in ``<output>/standings``. Exports should arrive
    as complete days, in order. A late export logs a warning and is counted on arrival; if it changes a pair's
    status, the alert is dated after the pair's previous one, so weak and mastered alerts always alternate by date.
    """
    alerts = Table(spark, f"{output}/alerts")
    state_table = BucketedTable(
        spark, f"{output}/standings", keys=PAIR_COLUMNS, bucket_by="user_id"
    )

    def write_alerts(lines: DataFrame, batch_label: str) -> None:
        by_day = behaviour.mapped_events(lines, questions).groupBy(
            *PAIR_COLUMNS, "exported_on"
        )
        daily_stats = materialize(
            by_day.agg(*count_by_category("wrong"), F.count("*").alias("n_events")),
            spark,
        )
        daily_stats = daily_stats.withColumns(
            {"is_new": F.lit(True), "alerted_on": F.lit(None).cast("date")}
        )
        if state_table.exists():
            daily_stats = daily_stats.unionByName(
                state_table.read(matching=daily_stats.select(*PAIR_COLUMNS)).withColumn(
                    "is_new", F.lit(False)
                )
            )
        late_metrics = Observation()
        daily_stats = _with_alerts(daily_stats, threshold).observe(
            late_metrics, F.count_if("is_late").alias("n")
        )
        daily_stats = materialize(
            daily_stats.filter(F.col("is_change") | F.col("standing").isNotNull()).drop(
                "n_wrong", "n_events"
            )
        )
        if late_metrics.get.get("n"):
            log.warning(
                "%s: %s holds days that arrived out of order", output, batch_label
            )

        alert_type = (
            F.when(is_weak(threshold), "weak").otherwise("mastered").alias("alert")
        )
        new_alerts = daily_stats.filter("is_change").withColumn(
            "exported_on", F.col("alerted_on")
        )
        # Write the state table last so that a retried batch starts from the same state.
        alerts.append(
            new_alerts.select(
                "user_id", point_key(), "exported_on", alert_type, "wrong_rate"
            ),
            batch_label,
        )
        state_table.merge(
            daily_stats.filter(F.col("standing").isNotNull()).select(
                *PAIR_COLUMNS, "standing.*"
            ),
            batch_label,
        )

    runtime.process_available(
        runtime.follow_lists(spark, lists), f"{output}/progress", write_alerts
    )
    return alerts.read()


def _with_alerts(daily_stats: DataFrame, threshold: float) -> DataFrame:
    """Accumulate each pair's new daily counts onto its stored state and assign alert dates to status changes.

    The last row of each pair holds its updated state in ``standing``, which avoids a separate shuffle.
    """
    pair_window = Window.partitionBy(*PAIR_COLUMNS).orderBy("is_new", "exported_on")
    was_weak = F.lag(is_weak(threshold), default=False).over(pair_window)
    min_alert_date = F.date_add(
        F.first("alerted_on").over(pair_window),
        F.count_if("is_change").over(pair_window).cast("int"),
    )
    alert_date = F.greatest("exported_on", min_alert_date)
    totals = [
        F.sum(name).over(pair_window).alias(name) for name in ("n_wrong", "n_events")
    ]
    latest_dates = [
        F.max(name).over(pair_window).alias(name)
        for name in ("exported_on", "alerted_on")
    ]
    return (
        daily_stats.withColumn(
            "wrong_rate",
            F.sum("n_wrong").over(pair_window) / F.sum("n_events").over(pair_window),
        )
        .withColumn(
            "is_late", F.col("exported_on") <= F.lag("exported_on").over(pair_window)
        )
        .withColumn("is_change", F.col("is_new") & (is_weak(threshold) != was_weak))
        .withColumn(
            "alerted_on",
            F.when(F.col("is_change"), alert_date).otherwise(F.col("alerted_on")),
        )
        .withColumn(
            "standing",
            F.when(
                F.lead("is_new").over(pair_window).isNull(),
                F.struct(*totals, *latest_dates),
            ),
        )
    )
