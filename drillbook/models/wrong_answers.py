"""Predict the probability that a user answers a question incorrectly.

The model is a logistic regression. Its features are the smoothed log odds of a wrong answer for the
user, for the question, and for the user within the question's root point.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue
from drillbook.functions.rates import ANSWER_CATEGORIES, count_by_category
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.operators.joins import broadcast_if_small, lookup_join, lookup_join_by_id
from drillbook.session import run_concurrently
from drillbook.sources.tables import Table, publish
from drillbook.sources.workspace import materialize

_FEATURE_KEYS = {
    "user": ["user_id"],
    "question": ["question_id"],
    "user_root": ["user_id", "root_id"],
}

# Pseudocount added to both the correct and wrong answer counts, so unseen keys get even odds.
_PRIOR_ANSWERS = 2.5
_MIN_PROBABILITY = 1e-6


def aggregate_attempts(answer_lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Count answers per user and question, and add the question's ``root_id`` (null if unknown)."""
    counts = (
        behaviour.events(answer_lines)
        .groupBy("user_id", "question_id")
        .agg(*count_by_category(*ANSWER_CATEGORIES))
    )
    return catalogue.with_root_id(counts, questions, "left")


@dataclass(frozen=True)
class WrongAnswerModel:
    """A table of answer counts and a regression weight per feature; ``weights`` also holds the 'intercept'."""

    histories: dict[str, DataFrame]
    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "WrongAnswerModel":
        """Fit on ``aggregate_attempts`` output. A row's features exclude its own answers to avoid target leakage."""
        train_df = materialize(train_df.sortWithinPartitions("user_id", "question_id"))
        write_jobs = [
            partial(materialize, _aggregate_history(train_df, name))
            for name in _FEATURE_KEYS
        ]
        histories = dict(
            zip(_FEATURE_KEYS, run_concurrently(train_df.sparkSession, *write_jobs))
        )
        regression = _fit_regression(_with_histories(train_df, histories))
        weights = dict(
            zip(_FEATURE_KEYS, map(float, regression.coefficients)),
            intercept=regression.intercept,
        )
        return cls(histories, weights)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p_wrong`` to rows with ``user_id``, ``question_id`` and ``root_id``. Unseen ids are supported."""
        margin = (
            sum(self.weights[name] * _log_odds(name) for name in _FEATURE_KEYS)
            + self.weights["intercept"]
        )
        probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (
            1 + F.exp(-margin)
        )
        return _with_histories(df, self.histories).select(
            *df.columns, probability.alias("p_wrong")
        )

    def save(self, model_dir: str) -> None:
        """Save the model as tables, writing the weights last."""
        spark = self.histories["user"].sparkSession
        run_concurrently(
            spark,
            *(
                partial(publish, history, model_dir, name)
                for name, history in self.histories.items()
            ),
        )
        weights = [F.lit(value).alias(name) for name, value in self.weights.items()]
        publish(spark.range(1, numPartitions=1).select(*weights), model_dir, "weights")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "WrongAnswerModel":
        """Load a model written by ``save``."""
        histories = {
            name: Table(spark, f"{model_dir}/{name}").read() for name in _FEATURE_KEYS
        }
        return cls(
            histories, Table(spark, f"{model_dir}/weights").read().first().asDict()
        )


def score_later_answers(
    answer_lines: DataFrame, questions: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on the lines saved before ``cutoff``, save the model to ``model_dir``, and score the rest with it."""
    is_training = F.col("saved_at") < timestamp_ntz_literal(cutoff)
    WrongAnswerModel.fit(
        aggregate_attempts(answer_lines.filter(is_training), questions)
    ).save(model_dir)
    model = WrongAnswerModel.load(answer_lines.sparkSession, model_dir)
    return model.predict(
        aggregate_attempts(answer_lines.filter(~is_training), questions)
    ).drop("root_id")


def _aggregate_history(train_df: DataFrame, feature: str) -> DataFrame:
    totals = [
        F.sum(f"n_{category}").alias(f"{feature}_{category}")
        for category in ANSWER_CATEGORIES
    ]
    return train_df.groupBy(*_FEATURE_KEYS[feature]).agg(*totals)


def _with_histories(df: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Add the answer counts of all features. The two user-level tables are combined first to avoid an extra shuffle."""
    counts = F.struct(*(f"user_root_{category}" for category in ANSWER_CATEGORIES))
    by_root = F.map_from_entries(F.collect_list(F.struct("root_id", counts))).alias(
        "by_root"
    )
    roots = (
        histories["user_root"].dropna(subset="root_id").groupBy("user_id").agg(by_root)
    )
    users = broadcast_if_small(
        histories["user"].join(roots, "user_id", "left"), source=histories["user_root"]
    )
    df = lookup_join(
        lookup_join_by_id(df, histories["question"], "question_id", "left"),
        users,
        "user_id",
        "left",
    )
    return df.withColumn(
        "in_root", F.try_element_at("by_root", F.col("root_id"))
    ).select("*", "in_root.*")


def _log_odds(feature: str, without_own: bool = False) -> Column:
    n_correct, n_wrong = (
        F.zeroifnull(
            F.col(f"{feature}_{category}")
            - (F.col(f"n_{category}") if without_own else 0)
        )
        + _PRIOR_ANSWERS
        for category in ANSWER_CATEGORIES
    )
    return F.log(n_wrong / n_correct)


def _fit_regression(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit on exact feature values, aggregating rows with identical features into one weighted example per label."""
    log_odds = F.array(*(_log_odds(name, without_own=True) for name in _FEATURE_KEYS))
    # Add one correct and one wrong answer at even odds so the fit is defined even if a label never occurs.
    prior = train_df.sparkSession.range(1).select(
        F.lit([0.0] * len(_FEATURE_KEYS)), F.lit(1), F.lit(1)
    )
    examples = (
        train_df.select(log_odds.alias("odds"), "n_finish", "n_wrong")
        .union(prior)
        .groupBy("odds")
        .agg(F.array(F.sum("n_finish"), F.sum("n_wrong")).alias("outcomes"))
        .select("odds", F.posexplode("outcomes").alias("label", "weight"))
    )
    examples = materialize(examples.filter("weight > 0")).withColumn(
        "features", array_to_vector("odds")
    )
    return LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-8).fit(examples)
