"""Practice activity by event time (``saved_at``): daily counts, sessions and corrected mistakes.

Lines can arrive weeks late and must still be counted, so none of these jobs drops data at a watermark.
Sessions and corrections store their history in tables and reprocess only the part affected by a batch.
Text-format lists have no ``saved_at`` timestamp, so these jobs reject them.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.analytics.practice import ATTEMPT_COLUMNS
from drillbook.functions.rates import (
    ANSWER_CATEGORIES,
    count_by_category,
    n_answers,
    sum_columns,
)
from drillbook.functions.times import (
    truncate_to_day,
    timestamp_ntz_literal,
    to_time_bucket,
)
from drillbook.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from drillbook.operators.running import forward_fill
from drillbook.session import run_concurrently
from drillbook.sources.readers import ListFolders
from drillbook.sources.tables import BucketedTable, KeyedTable, Table
from drillbook.sources.workspace import materialize
from drillbook.streaming import runtime


def _require_saved_at(lists: ListFolders) -> None:
    if "saved_at" not in lists.daily_schema().names:
        raise ValueError(
            f"This job needs each line's saved_at, which {lists.format} lists do not have."
        )


def count_daily_practice(
    spark: SparkSession,
    lists: ListFolders,
    questions: DataFrame,
    output: str,
    late_after_days: int = 3,
) -> DataFrame:
    """Update and return ``<output>/daily_practice``, the event counts per subject, point and day.

    Events exported more than ``late_after_days`` after their event date count only towards ``n_late``
    and are written to ``<output>/late_events``.
    """
    _require_saved_at(lists)
    keys = ["subject", "point_id", "saved_on"]
    daily_practice = KeyedTable(spark, f"{output}/daily_practice", keys=keys)
    late_events = Table(spark, f"{output}/late_events")

    checkpoint = f"{output}/progress/daily_practice"
    is_late = F.datediff("exported_on", truncate_to_day("saved_at")) > late_after_days
    counts = (
        runtime.mapped_events(spark, lists, questions, checkpoint)
        .dropna(subset="saved_at")
        .withColumns(
            {
                "saved_on": truncate_to_day("saved_at"),
                "category": F.when(is_late, "late").otherwise(F.col("category")),
            }
        )
        .groupBy(*keys)
        .agg(*count_by_category(), *count_by_category("late"))
    )
    late_lines = runtime.follow_lists(spark, lists).filter(is_late)

    def append_late_events(lines: DataFrame, batch_label: str) -> None:
        late_events.append(behaviour.mapped_events(lines, questions), batch_label)

    run_concurrently(
        spark,
        lambda: runtime.process_available_stateful(
            counts, checkpoint, daily_practice.merge, lists
        ),
        lambda: runtime.process_available(
            late_lines, f"{output}/progress/late_events", append_late_events
        ),
    )
    return daily_practice.read()


def track_sessions(
    spark: SparkSession,
    lists: ListFolders,
    output: str,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Update and return ``<output>/sessions``, grouping a user's consecutive answers at most ``gap`` apart."""
    _require_saved_at(lists)
    keys = ["user_id", "started_at", "ended_at"]
    sessions = BucketedTable(
        spark, f"{output}/sessions", keys=keys, bucket_by="user_id"
    )

    def upsert_sessions(lines: DataFrame, batch_label: str) -> None:
        partial_sessions = materialize(_build_partial_sessions(lines, gap))
        existing = partial_sessions.limit(0)
        if sessions.exists():
            lower_bound, upper_bound = _get_time_bounds(
                partial_sessions, "started_at", "ended_at", gap
            )
            user_sessions = sessions.read(matching=partial_sessions.select("user_id"))
            existing = user_sessions.filter(
                (F.col("ended_at") >= lower_bound)
                & (F.col("started_at") <= upper_bound)
            )
        merged = _merge_sessions(
            partial_sessions.unionByName(existing), gap
        ).withColumn("is_replaced", F.lit(False))
        sessions.merge(
            merged.unionByName(existing.withColumn("is_replaced", F.lit(True))),
            batch_label,
            "is_replaced",
        )

    runtime.process_available(
        runtime.follow_lists(spark, lists, *ANSWER_CATEGORIES).dropna(
            subset="saved_at"
        ),
        f"{output}/progress",
        upsert_sessions,
    )
    return sessions.read()


def _build_partial_sessions(lines: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's answers into time buckets of length ``gap``, which never span two sessions.

    This bounds the rows per user in the subsequent window by the number of time buckets.
    """
    counts = {
        f"n_{name}": F.when(
            F.col("category") == name, behaviour.count_line_events()
        ).otherwise(0)
        for name in ANSWER_CATEGORIES
    }
    answered_at = F.when(n_answers() > 0, F.col("saved_at"))
    return (
        lines.withColumns(counts)
        .withColumns({"started_at": answered_at, "ended_at": answered_at})
        .groupBy(
            behaviour.parse_line_user_id().alias("user_id"),
            to_time_bucket("saved_at", gap).alias("slot"),
        )
        .agg(*_session_aggregates())
        .filter(n_answers() > 0)
        .drop("slot")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sum_columns("n_finish", "n_wrong"),
    ]


def _merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "is_new", F.col("started_at") > max_previous_end + F.lit(gap)
        )
        .withColumn("session_no", F.count_if("is_new").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(*_session_aggregates())
        .drop("session_no")
    )


def track_corrections(
    spark: SparkSession,
    lists: ListFolders,
    output: str,
    within: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Update and return ``<output>/corrections``: wrong answers and their first correction within the time limit.

    A stream-stream join would pair every wrong answer with every later answer to the question. A single
    reverse-chronological scan of ``<output>/answers`` finds only the next correct one. That table is
    partitioned by day, and a batch reads only the partitions near its own dates.
    """
    _require_saved_at(lists)
    answers = Table(spark, f"{output}/answers", partition_by=["day_no"])
    corrections = BucketedTable(
        spark,
        f"{output}/corrections",
        keys=[*ATTEMPT_COLUMNS, "wrong_at"],
        bucket_by="user_id",
    )
    margin_days = math.ceil(within / timedelta(days=1))

    def upsert_corrections(events: DataFrame, batch_label: str) -> None:
        new_answers = answers.append(
            events.withColumn("day_no", _day_no("saved_at")).hint(
                "rebalance", "day_no"
            ),
            batch_label,
        )
        batch_days = [
            row.day_no for row in new_answers.select("day_no").distinct().collect()
        ]
        days_to_read = {
            day + offset
            for day in batch_days
            for offset in range(-margin_days, margin_days + 1)
        }
        candidates = answers.read().filter(F.col("day_no").isin(days_to_read))
        batch_keys = new_answers.select(*ATTEMPT_COLUMNS)
        # Questions outside the batch only reproduce their stored corrections, so filtering them is not worth a shuffle.
        if is_broadcastable(batch_keys):
            candidates = lookup_join(
                candidates,
                F.broadcast(batch_keys.distinct()),
                ATTEMPT_COLUMNS,
                "left_semi",
            )
        retries = lookup_join(
            candidates,
            broadcast_if_small(materialize(_retried(candidates))),
            ATTEMPT_COLUMNS,
            "left_semi",
        )
        # Only corrections that start or end on a batch day can be new and are sure to have their full date range loaded.
        is_new = _day_no("wrong_at").isin(batch_days) | _day_no("corrected_at").isin(
            batch_days
        )
        corrections.merge(
            _find_corrections(retries.distinct(), within).filter(is_new), batch_label
        )

    events = behaviour.events(
        runtime.follow_lists(spark, lists, *ANSWER_CATEGORIES)
    ).dropna(subset="saved_at")
    is_wrong = (F.col("category") == "wrong").alias("is_wrong")
    runtime.process_available(
        events.select(*ATTEMPT_COLUMNS, "saved_at", is_wrong),
        f"{output}/progress",
        upsert_corrections,
    )
    return corrections.read()


def _day_no(column: str) -> Column:
    return F.unix_date(truncate_to_day(column))


def _retried(answers: DataFrame) -> DataFrame:
    """Return the user-question pairs with a correct answer after a wrong one, typically a small set."""
    is_wrong = F.col("is_wrong")
    saved_at = F.col("saved_at")
    is_retried = F.min(F.when(is_wrong, saved_at)) < F.max(F.when(~is_wrong, saved_at))
    return (
        answers.groupBy(*ATTEMPT_COLUMNS)
        .agg(is_retried.alias("is_retried"))
        .filter("is_retried")
        .select(*ATTEMPT_COLUMNS)
    )


def _find_corrections(answers: DataFrame, within: timedelta) -> DataFrame:
    # Wrong answers sort first on timestamp ties, so only a strictly later answer counts as a correction.
    latest_first = [F.desc("saved_at"), F.desc("is_wrong")]
    finished_at = F.when(~F.col("is_wrong"), F.col("saved_at"))
    return (
        forward_fill(
            answers, ATTEMPT_COLUMNS, latest_first, finished_at, "corrected_at"
        )
        .filter(
            F.col("is_wrong")
            & (F.col("corrected_at") <= F.col("saved_at") + F.lit(within))
        )
        .select(*ATTEMPT_COLUMNS, F.col("saved_at").alias("wrong_at"), "corrected_at")
    )


def _get_time_bounds(
    df: DataFrame, start: str, end: str, margin: timedelta
) -> tuple[Column, Column]:
    """Return the time bounds of ``df``, padded by ``margin``, as literals so that scans can skip old files."""
    min_start, max_end = df.agg(F.min(start), F.max(end)).first()
    return timestamp_ntz_literal(min_start) - F.lit(margin), timestamp_ntz_literal(
        max_end
    ) + F.lit(margin)
