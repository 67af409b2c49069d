"""Per-user wrong rates by knowledge point, and the weak points derived from them.

A *pair* is a (user, point key) combination with at least one answer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue
from drillbook.functions.keys import POINT_COLUMNS, point_key
from drillbook.functions.numbers import rate_text
from drillbook.functions.rates import (
    COUNT_COLUMNS,
    WEAK_THRESHOLD,
    count_by_category,
    is_weak,
    n_answers,
    wrong_rate,
)
from drillbook.operators.joins import lookup_join_by_id
from drillbook.sources.workspace import materialize
from drillbook.store.layout import WEAK_POINTS

PAIR_COLUMNS = ["user_id", *POINT_COLUMNS]
SERVING_PAIR_COLUMNS = ["user_id", "point_key"]


def count_pair_events(mapped_events: DataFrame) -> DataFrame:
    """Count finish, wrong and collect events per user and point.

    A single aggregation with map-side combine avoids outer joins between the three lists.
    """
    return mapped_events.groupBy(*PAIR_COLUMNS).agg(*count_by_category())


def compute_wrong_rates(counts: DataFrame) -> DataFrame:
    """Add ``wrong_rate`` and drop rows without answers, since bookmarks alone do not indicate mastery."""
    return counts.filter(n_answers() > 0).withColumn("wrong_rate", wrong_rate())


def compute_pair_rates(lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each pair with its point key, key columns, event counts and ``wrong_rate``."""
    counts = count_pair_events(behaviour.mapped_events(lines, questions))
    return compute_wrong_rates(counts).select(
        "user_id", point_key(), *POINT_COLUMNS, *COUNT_COLUMNS, "wrong_rate"
    )


def labels(rates: DataFrame, threshold: float = WEAK_THRESHOLD) -> DataFrame:
    """Label each pair with ``is_weak``: 1 if the point is weak, 0 if it is mastered."""
    return rates.select(
        "user_id",
        "point_key",
        is_weak(threshold).cast("int").alias("is_weak"),
        "wrong_rate",
    )


def build_weak_point_cells(
    rates: DataFrame, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Convert weak pairs to store cells, with the user as row key, the point as qualifier and the rate as value."""
    return rates.filter(is_weak(threshold)).select(
        *WEAK_POINTS.cell(
            F.col("user_id"), rate_text(F.col("wrong_rate")), F.col("point_key")
        )
    )


def weak_profiles(rates: DataFrame, threshold: float = WEAK_THRESHOLD) -> DataFrame:
    """Collect each user's weak pairs into a ``weak_points`` array of (rate, key), sorted by ascending rate.

    The array size is bounded by the number of point keys in the syllabus, regardless of user activity.
    """
    return (
        rates.filter(is_weak(threshold))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_weak"),
            F.max("wrong_rate").alias("worst_rate"),
            F.sort_array(F.collect_list(F.struct("wrong_rate", "point_key"))).alias(
                "weak_points"
            ),
        )
    )


def roll_up_mastery(
    lines: DataFrame, questions: DataFrame, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Compute each user's counts, rate and label at every level of the point tree, across years and areas."""
    ancestors = materialize(catalogue.get_question_ancestors(questions))
    ancestor_events = lookup_join_by_id(
        behaviour.events(lines), ancestors, "question_id"
    )
    counts = ancestor_events.groupBy("user_id", "point_id").agg(*count_by_category())
    return compute_wrong_rates(counts).withColumn(
        "is_weak", is_weak(threshold).cast("int")
    )


def stale_cells(
    stored_cells: DataFrame, rates: DataFrame, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Find stored weak-point cells that are stale under the current rates, with reason 'mastered' or 'no_activity'."""
    current_rates = rates.select(
        F.col("user_id").cast("string").alias("row_key"),
        F.col("point_key").alias("qualifier"),
        "wrong_rate",
    )
    reason = F.when(F.col("wrong_rate").isNull(), "no_activity").when(
        ~is_weak(threshold), "mastered"
    )
    return (
        stored_cells.join(current_rates, ["row_key", "qualifier"], "left")
        .select(
            "row_key", "qualifier", "cell_value", reason.alias("reason"), "wrong_rate"
        )
        .dropna(subset="reason")
    )
