"""Queries that train and apply the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.models import (
    ability,
    forecast,
    recommender,
    segments,
    tracing,
    wrong_answers,
)
from drillbook.plans.inputs import HOLDOUT_START, open_dataset, mapped_events
from drillbook.sources.tables import publish
from drillbook.sources.workspace import resolve_output_folder


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit user ability and question difficulty, so that hard questions do not bias ability downwards."""
    return ability.fit(
        behaviour.events(open_dataset(spark, data_dir).lines(*ANSWER_CATEGORIES))
    )


def wrong_answer_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts wrong answers, then score the holdout period with the saved model."""
    dataset = open_dataset(spark, data_dir)
    model_path = f"{resolve_output_folder(spark, output)}/wrong_answer_model"
    return wrong_answers.score_later_answers(
        dataset.lines(*ANSWER_CATEGORIES),
        dataset.questions(),
        HOLDOUT_START,
        model_path,
    )


def unseen_point_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's error rate on the points they first practise in the holdout period."""
    dataset = open_dataset(spark, data_dir)
    return forecast.forecast_unseen_point_rates(
        dataset.lines(*ANSWER_CATEGORIES), dataset.questions(), HOLDOUT_START
    )


def learned_practice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new questions per user, using collaborative filtering on events before the holdout period."""
    return recommender.recommend(
        mapped_events(spark, data_dir).filter(
            F.col("saved_at") < timestamp_ntz_literal(HOLDOUT_START)
        )
    )


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by the distribution of their mistakes, and write the centroids."""
    dataset = open_dataset(spark, data_dir)
    assignments, centroids = segments.segment_users(
        dataset.lines("wrong"), dataset.questions()
    )
    publish(centroids, output, "segment_centres")
    return assignments


def knowledge_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit learn, guess and slip rates per point, and estimate each user's current mastery probability."""
    return tracing.trace_knowledge(mapped_events(spark, data_dir, *ANSWER_CATEGORIES))
