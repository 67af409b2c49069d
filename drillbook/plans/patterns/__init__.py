"""Pattern mining on points and questions: association rules, frequent itemsets, clusters and study paths."""

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import associations, paths
from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.plans.inputs import open_dataset, mapped_events, load_user_point_rates


def weak_point_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form 'users weak in point A are also weak in point B'."""
    return associations.weak_point_rules(
        associations.get_weak_point_sets(load_user_point_rates(spark, data_dir))
    )


def weak_point_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four weak points, as candidates for combined courses."""
    return associations.weak_point_bundles(
        associations.get_weak_point_sets(load_user_point_rates(spark, data_dir))
    )


def related_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question, return the five others on the same point that most often co-occur with it as mistakes."""
    dataset = open_dataset(spark, data_dir)
    return associations.related_questions(
        dataset.numbered_lines("wrong"), dataset.questions()
    )


def mistake_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster questions that co-occur as mistakes, for use as practice sets."""
    dataset = open_dataset(spark, data_dir)
    return associations.mistake_clusters(
        dataset.numbered_lines("wrong"), dataset.questions()
    )


def untagged_question_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a point for each unmapped question by propagating labels from co-occurring questions."""
    dataset = open_dataset(spark, data_dir)
    return associations.propagate_point_labels(
        dataset.numbered_lines(), dataset.questions()
    )


def point_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute users' transitions between points from one practice day to the next."""
    return paths.transitions(mapped_events(spark, data_dir, *ANSWER_CATEGORIES))


def point_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank points by their PageRank in the transition graph of users' study paths."""
    return paths.compute_point_pagerank(point_transitions(spark, data_dir))
