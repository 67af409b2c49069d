"""Approximate distinct-user counts and distribution metrics using fixed-size, mergeable sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue
from drillbook.functions.keys import TRACK_COLUMNS
from drillbook.functions.rates import sum_columns
from drillbook.functions.times import truncate_to_day, truncate_to_week
from drillbook.operators.joins import lookup_join

# Log2 of the sketch sizes; the standard errors are 1.2% and 1.6% respectively.
_REACH_PRECISION = 13
_ACTIVE_PRECISION = 12


def build_weekly_reach_sketches(mapped_events: DataFrame) -> DataFrame:
    """Aggregate events per point and week into an event count and a HyperLogLog sketch of ``users``."""
    return (
        mapped_events.filter(F.col("saved_at").isNotNull())
        .groupBy("point_id", truncate_to_week("saved_at").alias("week_start"))
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("user_id", _REACH_PRECISION).alias("users"),
        )
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Return the event count and estimated distinct users per point and week."""
    return sketches.select(
        "point_id",
        "week_start",
        "n_events",
        F.hll_sketch_estimate("users").alias("n_users"),
    )


def estimate_reach_over_weeks(
    sketches: DataFrame, first_week: date | None = None, last_week: date | None = None
) -> DataFrame:
    """Return the event count and estimated distinct users per point over an inclusive week range (default: all)."""
    if first_week:
        sketches = sketches.filter(F.col("week_start") >= first_week)
    if last_week:
        sketches = sketches.filter(F.col("week_start") <= last_week)
    n_users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return sketches.groupBy("point_id").agg(
        *sum_columns("n_events"), n_users.alias("n_users")
    )


def estimate_active_users(
    mapped_events: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate rolling distinct users per subject and active day, as one ``users_<days>d`` column per window.

    Each event is added to one daily sketch, and the windows slide over those sketches. A union of theta
    sketches depends only on the set of users, so duplicates and row order do not affect the estimate.
    """
    daily_sketches = (
        mapped_events.filter(F.col("saved_at").isNotNull())
        .groupBy("subject", truncate_to_day("saved_at").alias("saved_on"))
        .agg(F.theta_sketch_agg("user_id", _ACTIVE_PRECISION).alias("users"))
    )
    subject_window = Window.partitionBy("subject").orderBy(F.unix_date("saved_on"))
    sketch_union = F.theta_union_agg("users", _ACTIVE_PRECISION)
    estimates = [
        F.theta_sketch_estimate(
            sketch_union.over(subject_window.rangeBetween(1 - days, 0))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return daily_sketches.select("subject", "saved_on", *estimates)


def estimate_rate_quantiles(
    rates: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of user-point wrong rates per subject and area, with a rank error of about 0.05%."""
    quantiles = F.percentile_approx(
        "wrong_rate", [percentile / 100 for percentile in percentiles], 2000
    )
    return (
        rates.groupBy(*TRACK_COLUMNS)
        .agg(
            F.count("*").alias("n_pairs"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            *TRACK_COLUMNS, "n_pairs", F.explode("quantiles").alias("pct", "wrong_rate")
        )
        .select(*TRACK_COLUMNS, "pct", "n_pairs", "wrong_rate")
    )


def find_frequent_mistakes(
    wrong_lines: DataFrame, questions: DataFrame, inverse_min_support: int = 1000
) -> DataFrame:
    """Find questions that account for at least ``1 / inverse_min_support`` of their subject's wrong answers.

    Counts are exact. A sketch per subject would require joining every event to the catalogue first,
    whereas counting per question pre-aggregates before the shuffle and joins only the totals.
    """
    question_counts = (
        behaviour.events(wrong_lines)
        .groupBy("question_id")
        .agg(F.count("*").alias("n_wrong"))
        .join(catalogue.map_questions_to_points(questions), "question_id")
    )
    subject_totals = question_counts.groupBy("subject").agg(
        F.sum("n_wrong").alias("subject_total")
    )
    return (
        lookup_join(question_counts, subject_totals, "subject")
        .filter(F.col("n_wrong") * inverse_min_support >= F.col("subject_total"))
        .select("question_id", "subject", "subject_total", "n_wrong")
    )
