"""Bayesian knowledge tracing with forgetting, fitted per knowledge point by expectation-maximisation (EM).

A user may have mastered a point initially (``p_init``). After each practice day they may learn it
(``p_learn``) or forget it (``p_forget``). ``p_guess`` is the probability of a correct answer without
mastery, and ``p_slip`` that of a wrong answer with mastery. See Corbett and Anderson (1995); without
forgetting, the mastery probability of every long history would converge to 1.

Each point is fitted until its parameters converge. Points with few histories are fitted in a single task.
For the others, tasks compute partial expected counts, which Spark then aggregates.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.functions.rates import (
    ANSWER_CATEGORIES,
    count_by_category,
    n_answers,
    sum_columns,
)
from drillbook.functions.times import truncate_to_day
from drillbook.operators.joins import lookup_join, spread
from drillbook.session import parallelism
from drillbook.sources.workspace import materialize


class _Prior(NamedTuple):
    """A parameter's prior mean (also its initial value) and the upper bound that keeps it interpretable."""

    mean: float
    limit: float


_PRIORS = {
    "p_init": _Prior(0.4, 0.99),
    "p_learn": _Prior(0.15, 0.99),
    "p_forget": _Prior(0.1, 0.49),
    "p_guess": _Prior(0.3, 0.49),
    "p_slip": _Prior(0.2, 0.49),
}
_PRIOR_WEIGHT = 10
_MEANS, _LIMITS = np.array(list(_PRIORS.values())).T
_SUFFICIENT_STATS = [
    *(f"{name}_{stat}" for stat in ("events", "chances") for name in _PRIORS),
    "log_likelihood",
]
_MAX_CYCLES = 1000


def trace_knowledge(mapped_answers: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the current ``p_mastery``, ``p_next_correct`` and the five model parameters per user and point."""
    histories = materialize(build_daily_histories(mapped_answers))
    with_params = lookup_join(histories, fit(histories, tolerance), "point_id")
    p_mastery = F.col("p_mastery")
    return with_params.mapInArrow(
        _with_mastery, f"{with_params.schema.toDDL()}, p_mastery double"
    ).select(
        "user_id",
        "point_id",
        "n_answers",
        p_mastery,
        (p_mastery * (1 - F.col("p_slip")) + (1 - p_mastery) * F.col("p_guess")).alias(
            "p_next_correct"
        ),
        *_PRIORS,
    )


def build_daily_histories(mapped_answers: DataFrame) -> DataFrame:
    """Collect daily answer counts into the arrays ``right`` and ``wrong`` for each user and point.

    Aggregating by day bounds the length of a history. Answers without a timestamp fall back to their export date.
    """
    days = F.sort_array(F.collect_list(F.struct("day", "n_finish", "n_wrong")))
    return (
        mapped_answers.groupBy(
            "user_id",
            "point_id",
            F.coalesce(truncate_to_day("saved_at"), "exported_on").alias("day"),
        )
        .agg(*count_by_category(*ANSWER_CATEGORIES))
        .groupBy("user_id", "point_id")
        .agg(
            F.sum(n_answers()).alias("n_answers"),
            days["n_finish"].alias("right"),
            days["n_wrong"].alias("wrong"),
        )
    )


def fit(
    histories: DataFrame, tolerance: float = 1e-6, task_histories: int = 100_000
) -> DataFrame:
    """Fit the five parameters of each point from the output of ``build_daily_histories``.

    Identical histories are deduplicated and weighted by their count. A point has converged when an EM step
    changes no parameter by more than ``tolerance``; the fit fails if any point does not converge. Points with
    at most ``task_histories`` distinct histories are fitted in a single task, which does not affect the result.
    """
    spark = histories.sparkSession
    distinct = materialize(histories.groupBy("point_id", "right", "wrong").count())
    history_counts = distinct.groupBy("point_id").count()
    large_ids = sorted(
        row.point_id
        for row in history_counts.filter(F.col("count") > task_histories).collect()
    )

    def fit_group(table: pa.Table) -> pa.Table:
        (batch,) = table.combine_chunks().to_batches()
        return _fit_until_converged(
            np.unique(batch["point_id"]),
            lambda *args: _compute_expected_stats(batch, *args),
            tolerance,
        )

    def compute_distributed_stats(
        point_ids: np.ndarray, params: np.ndarray
    ) -> np.ndarray:
        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stats = _compute_expected_stats(batch, point_ids, params)
                yield pa.record_batch(
                    [point_ids, *stats.T], ["point_id", *_SUFFICIENT_STATS]
                )

        schema = ", ".join(
            ["point_id long", *(f"{name} double" for name in _SUFFICIENT_STATS)]
        )
        partials = distinct.filter(
            F.col("point_id").isin(point_ids.tolist())
        ).mapInArrow(compute_partial_stats, schema)
        return np.array(
            [
                row[1:]
                for row in sorted(
                    partials.groupBy("point_id")
                    .agg(*sum_columns(*_SUFFICIENT_STATS))
                    .collect()
                )
            ]
        )

    n_groups = parallelism(spark) + distinct.count() // max(task_histories, 1)
    small_df = distinct.filter(~F.col("point_id").isin(large_ids)).withColumn(
        "group", F.pmod(F.xxhash64("point_id"), n_groups)
    )
    schema = ", ".join(["point_id long", *(f"{name} double" for name in _PRIORS)])
    fitted = spread(small_df, "group").groupBy("group").applyInArrow(fit_group, schema)
    if large_ids:
        fitted = fitted.union(
            spark.createDataFrame(
                _fit_until_converged(
                    np.array(large_ids), compute_distributed_stats, tolerance
                )
            )
        )
    return materialize(fitted)


def _fit_until_converged(
    point_ids: np.ndarray,
    stats_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    tolerance: float,
) -> pa.Table:
    """Run EM until every point converges. ``stats_fn`` returns the ``_SUFFICIENT_STATS`` for a subset of points.

    Uses SQUAREM acceleration (Varadhan and Roland, 2008): after every two EM steps, extrapolate along their
    path unless that lowers the log posterior. Plain EM would take hundreds of passes.
    """

    def run_em_step(
        active: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        events, trials, log_likelihood = np.split(
            stats_fn(point_ids[active], params), [len(_PRIORS), -1], axis=1
        )
        log_prior = _PRIOR_WEIGHT * (
            _MEANS * np.log(params) + (1 - _MEANS) * np.log1p(-params)
        )
        estimates = (events + _PRIOR_WEIGHT * _MEANS) / (trials + _PRIOR_WEIGHT)
        return np.minimum(estimates, _LIMITS), log_likelihood + log_prior.sum(
            axis=1, keepdims=True
        )

    fitted = np.tile(_MEANS, (len(point_ids), 1))
    max_step = np.ones((len(point_ids), 1))
    active = np.arange(len(point_ids))
    for _ in range(_MAX_CYCLES):
        params0 = fitted[active]
        params1, _ = run_em_step(active, params0)
        params2, objective = run_em_step(active, params1)
        delta = params1 - params0
        curvature = params2 - 2 * params1 + params0
        delta_norm, curvature_norm = np.linalg.norm(
            [delta, curvature], axis=2, keepdims=True
        )
        step = np.clip(
            delta_norm / np.maximum(curvature_norm, 1e-30), 1, max_step[active]
        )
        candidate, new_objective = run_em_step(
            active,
            np.clip(
                params0 + 2 * step * delta + step**2 * curvature, params2 / 2, _LIMITS
            ),
        )
        fitted[active] = np.where(new_objective >= objective, candidate, params2)
        max_step[active] = np.where(
            new_objective >= objective,
            np.maximum(4 * step, max_step[active]),
            step**0.5,
        )
        active = active[np.abs(delta).max(axis=1) > tolerance]
        if not active.size:
            return pa.table([point_ids, *fitted.T], ["point_id", *_PRIORS])
    raise RuntimeError(
        f"Knowledge tracing did not settle for the points {point_ids[active].tolist()}"
    )


class _DailyMastery:
    """Forward-pass mastery probabilities for a batch of histories, flattened to one entry per practice day.

    ``before`` and ``after`` are the prior and posterior for a day's answers; ``overnight`` also applies the
    learn/forget transition. Each is conditioned only on the answers so far.
    """

    def __init__(self, batch: pa.RecordBatch):
        lengths = batch["right"].value_lengths().to_numpy()
        self.first = np.cumsum(lengths) - lengths
        self.last = np.cumsum(lengths) - 1
        self.by_number = [
            self.first[lengths > offset] + offset
            for offset in range(lengths.max(initial=0))
        ]
        self.right, self.wrong = (
            batch[name].flatten().to_numpy() for name in ("right", "wrong")
        )
        self.before, self.learn, self.forget, guess, slip = (
            np.repeat(batch[name].to_numpy(), lengths) for name in _PRIORS
        )

        log_likelihood_ratio = self.right * np.log(
            (1 - slip) / guess
        ) + self.wrong * np.log(slip / (1 - guess))
        self.after, self.overnight = np.zeros((2, len(log_likelihood_ratio)))
        for offset, day in enumerate(self.by_number):
            if offset:
                self.before[day] = self.overnight[day - 1]
            log_odds = (
                np.log(self.before[day] / (1 - self.before[day]))
                + log_likelihood_ratio[day]
            )
            posterior = self.after[day] = (1 + np.tanh(log_odds / 2)) / 2
            self.overnight[day] = (
                posterior * (1 - self.forget[day]) + (1 - posterior) * self.learn[day]
            )
        guess_log_likelihood = self.right * np.log(guess) + self.wrong * np.log1p(
            -guess
        )
        self.log_likelihood = guess_log_likelihood + np.logaddexp(
            np.log(self.before) + log_likelihood_ratio, np.log1p(-self.before)
        )

    def expected_counts(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Run the backward pass and return each parameter's expected events and trials per day, given all answers."""
        smoothed = self.after.copy()
        is_first, has_next, learn_events, forget_events = np.zeros((4, len(smoothed)))
        is_first[self.first] = 1
        for next_day in reversed(self.by_number[1:]):
            day = next_day - 1
            next_prior = self.before[next_day]
            next_smoothed = smoothed[next_day]
            has_next[day] = 1
            learn_events[day] = (
                (1 - self.after[day]) * self.learn[day] * next_smoothed / next_prior
            )
            forget_events[day] = (
                self.after[day]
                * self.forget[day]
                * (1 - next_smoothed)
                / (1 - next_prior)
            )
            smoothed[day] = next_smoothed - learn_events[day] + forget_events[day]
        answer_counts = self.right + self.wrong
        return {
            "p_init": (smoothed * is_first, is_first),
            "p_learn": (learn_events, (1 - smoothed) * has_next),
            "p_forget": (forget_events, smoothed * has_next),
            "p_guess": ((1 - smoothed) * self.right, (1 - smoothed) * answer_counts),
            "p_slip": (smoothed * self.wrong, smoothed * answer_counts),
        }


def _compute_expected_stats(
    batch: pa.RecordBatch, point_ids: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Compute ``_SUFFICIENT_STATS`` under ``params`` for a batch of distinct histories. ``point_ids`` must be sorted."""
    batch = batch.filter(np.isin(batch["point_id"], point_ids))
    point_indices = np.searchsorted(point_ids, batch["point_id"])
    weights = batch["count"].to_numpy()
    mastery = _DailyMastery(
        pa.record_batch(
            [*batch.columns, *params[point_indices].T], [*batch.schema.names, *_PRIORS]
        )
    )
    events, trials = zip(*mastery.expected_counts().values())
    per_history = (
        np.add.reduceat(per_day, mastery.first)
        for per_day in (*events, *trials, mastery.log_likelihood)
    )
    return np.column_stack(
        [
            np.bincount(point_indices, weights * values, len(point_ids))
            for values in per_history
        ]
    )


def _with_mastery(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mastery = _DailyMastery(batch)
        yield batch.append_column(
            "p_mastery", pa.array(mastery.overnight[mastery.last])
        )
