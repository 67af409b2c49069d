"""Approximate queries for metrics that tolerate a small, known error."""

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import associations, estimates
from drillbook.plans.inputs import open_dataset, mapped_events, load_user_point_rates
from drillbook.sources.tables import publish


def approx_point_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write weekly user sketches per point, and estimate distinct users per week and overall (null week)."""
    sketches = publish(
        estimates.build_weekly_reach_sketches(mapped_events(spark, data_dir)),
        output,
        "reach_summaries",
    )
    return estimates.estimate_weekly_reach(sketches).unionByName(
        estimates.estimate_reach_over_weeks(sketches), allowMissingColumns=True
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 28-day active users per subject and day."""
    return estimates.estimate_active_users(mapped_events(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error rate quantiles per subject and area, to calibrate the threshold."""
    return estimates.estimate_rate_quantiles(load_user_point_rates(spark, data_dir))


def approx_frequent_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions that each account for at least 0.1% of their subject's mistakes."""
    dataset = open_dataset(spark, data_dir)
    return estimates.find_frequent_mistakes(dataset.lines("wrong"), dataset.questions())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with nearly identical mistakes, who may be study peers or duplicate accounts."""
    return associations.find_similar_users(open_dataset(spark, data_dir).lines("wrong"))
