"""Queries for practice recommendations, user progress and catalogue coverage."""

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import catalogue, evaluation, practice
from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.plans.inputs import HOLDOUT_START, open_dataset, load_user_point_rates
from drillbook.sources.tables import publish


def practice_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ten unanswered questions per user, selected from their weakest points."""
    dataset = open_dataset(spark, data_dir)
    weak_pools = practice.weak_pools(
        load_user_point_rates(spark, data_dir), dataset.questions()
    )
    recommendations = practice.practice_lists(
        weak_pools,
        catalogue.normalize_legacy_questions(dataset.legacy_questions()),
        practice.get_answered_questions(dataset.lines()),
    )
    return publish(recommendations, output, "practice_lists")


def practice_list_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the practice lists against holdout mistakes, with the most-failed questions as a baseline."""
    dataset = open_dataset(spark, data_dir)
    normalized_questions = catalogue.normalize_legacy_questions(
        dataset.legacy_questions()
    )
    return evaluation.backtest_recommendations(
        dataset.lines(), dataset.questions(), normalized_questions, HOLDOUT_START
    )


def practice_supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare practice demand on weak points with the question index to find where new questions are needed."""
    dataset = open_dataset(spark, data_dir)
    weak_pools = practice.weak_pools(
        load_user_point_rates(spark, data_dir), dataset.questions()
    )
    return practice.find_supply_gaps(
        weak_pools,
        catalogue.normalize_legacy_questions(dataset.legacy_questions()),
        practice.get_answered_questions(dataset.lines()),
    )


def mock_paper_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mock exam for each subject and area, with three random questions per point."""
    return practice.sample_mock_exams(
        catalogue.normalize_legacy_questions(
            open_dataset(spark, data_dir).legacy_questions()
        )
    )


def retry_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unresolved mistakes: questions answered incorrectly with no later finish event."""
    return practice.find_unresolved_mistakes(open_dataset(spark, data_dir).lines())


def syllabus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's syllabus coverage per subject and area, and the next point to practise."""
    dataset = open_dataset(spark, data_dir)
    return practice.syllabus_coverage(
        dataset.lines(*ANSWER_CATEGORIES),
        catalogue.normalize_legacy_questions(dataset.legacy_questions()),
    )
