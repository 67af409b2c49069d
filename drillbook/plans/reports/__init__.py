"""Reports for users, editors and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import behaviour, reports
from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.plans.inputs import (
    HOLDOUT_START,
    open_dataset,
    mapped_events,
    load_user_point_rates,
)


def peer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every user against all others who practise the same subject."""
    return reports.peer_standing(load_user_point_rates(spark, data_dir))


def weekly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's weekly error rate per subject."""
    return reports.weekly_progress(mapped_events(spark, data_dir))


def point_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show editors which points are difficult for the most users."""
    return reports.point_difficulty(load_user_point_rates(spark, data_dir))


def hardest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently failed questions for each point."""
    dataset = open_dataset(spark, data_dir)
    return reports.hardest_questions(
        dataset.lines(*ANSWER_CATEGORIES), dataset.questions()
    )


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item discrimination for each question, to detect faulty questions and answer keys."""
    return reports.question_discrimination(
        behaviour.events(open_dataset(spark, data_dir).lines(*ANSWER_CATEGORIES))
    )


def recall_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure users' results by time since they last practised a point, to help schedule reminders."""
    return reports.recall_by_gap(mapped_events(spark, data_dir, *ANSWER_CATEGORIES))


def mastery_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weak-point metrics over every combination of subject, exam year and area."""
    return reports.mastery_cube(load_user_point_rates(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weak points at each threshold, with and without bookmarks in the error rate."""
    return reports.threshold_sweep(load_user_point_rates(spark, data_dir))


def weak_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 0.3 threshold by checking whether points labelled weak have higher holdout error rates."""
    return reports.weak_rule_backtest(mapped_events(spark, data_dir), HOLDOUT_START)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and returning users for each subject's weekly cohorts of new users."""
    return reports.cohort_retention(mapped_events(spark, data_dir, *ANSWER_CATEGORIES))
