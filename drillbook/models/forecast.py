"""Forecast each user's error rate on syllabus points they have not practised yet.

The rate is modelled as the point's baseline rate, plus a per-user effect, plus a per-user effect for
the point's root. Each effect is shrunk toward zero where data is sparse.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.operators.joins import lookup_join
from drillbook.operators.ranking import max_row_per_key
from drillbook.sources.workspace import materialize

# Pseudo-count of answers used to smooth each point's rate toward the global rate.
_POINT_PRIOR = 10
# Number of answers at which a practised point has a weight of 0.5 in the user's effects.
_HALF_WEIGHT_COUNT = 6
# Prior weights, in fully weighted points, that shrink the user and user-root effects toward zero.
_EFFECT_PRIORS = {("user_id",): 1.5, ("user_id", "root_id"): 2.0}


def forecast_unseen_point_rates(
    answer_lines: DataFrame, questions: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``predicted_rate`` and ``actual_rate`` for user-point pairs first seen on or after ``cutoff``.

    Only users and points that appear in the training data (before ``cutoff``) are included.
    """
    is_training = F.col("saved_at") < timestamp_ntz_literal(cutoff)
    is_wrong = F.col("category") == "wrong"
    outcomes = materialize(
        behaviour.mapped_events(answer_lines.dropna(subset="saved_at"), questions)
        .groupBy("user_id", "point_id")
        .agg(
            F.count_if(is_training).alias("n_answers"),
            F.count_if(is_training & is_wrong).alias("n_wrong"),
            F.avg(F.when(~is_training, is_wrong.cast("double"))).alias("actual_rate"),
        )
    )
    forecast = lookup_join(
        outcomes,
        _compute_point_rates(outcomes.filter("n_answers > 0"), questions),
        "point_id",
    )
    for keys, prior in _EFFECT_PRIORS.items():
        forecast = _apply_group_effect(materialize(forecast), keys, prior)

    known_users = outcomes.filter("n_answers > 0").select("user_id").distinct()
    return lookup_join(
        forecast.filter("n_answers = 0"), known_users, "user_id", "left_semi"
    ).select(
        "user_id",
        "point_id",
        "actual_rate",
        F.greatest(F.least("predicted_rate", F.lit(1.0)), F.lit(0.0)).alias(
            "predicted_rate"
        ),
    )


def _compute_point_rates(training: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each practised point's smoothed error rate and the most common root among its questions."""
    global_rate = (
        training.agg(F.try_divide(F.sum("n_wrong"), F.sum("n_answers"))).first()[0]
        or 0.0
    )
    smoothed_rate = (F.sum("n_wrong") + _POINT_PRIOR * global_rate) / (
        F.sum("n_answers") + _POINT_PRIOR
    )
    question_counts = (
        catalogue.valid_questions(questions).groupBy("point_id", "root_id").count()
    )
    roots = max_row_per_key(question_counts, ["point_id"], ["count", "root_id"]).drop(
        "count"
    )
    return (
        training.groupBy("point_id")
        .agg(smoothed_rate.alias("predicted_rate"))
        .join(roots, "point_id")
    )


def _apply_group_effect(
    forecast: DataFrame, keys: Sequence[str], prior: float
) -> DataFrame:
    """Add each group's weighted mean training residual, shrunk toward zero, to ``predicted_rate``."""
    weight = F.col("n_answers") / (F.col("n_answers") + _HALF_WEIGHT_COUNT)
    residual = F.col("n_wrong") / F.col("n_answers") - F.col("predicted_rate")
    effect = F.sum(weight * residual) / (F.sum(weight) + prior)
    effects = (
        forecast.filter("n_answers > 0").groupBy(*keys).agg(effect.alias("effect"))
    )
    adjusted_rate = F.col("predicted_rate") + F.zeroifnull("effect")
    return (
        lookup_join(forecast, effects, keys, "left")
        .withColumn("predicted_rate", adjusted_rate)
        .drop("effect")
    )
