"""Jointly fit user ability and question difficulty (a Rasch model).

An answer is wrong with probability ``1 / (1 + exp(ability - difficulty))``. The scores minimise the
log loss plus an L2 penalty of half their sum of squares. With the difficulties fixed, each ability is a
one-dimensional problem, and vice versa, so the fit alternates Newton steps computed as plain aggregations.

The answers are partitioned into *tiles* once and never reshuffled. Each step replicates a score to the tiles
that contain its answers and aggregates their partial sums. Only totals are collected to the driver.
"""

from itertools import cycle
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.functions.rates import count_by_category, sum_columns
from drillbook.operators.joins import id_block, get_task_count
from drillbook.session import temporary_settings
from drillbook.sources.workspace import materialize

# Sign of the update for a wrong answer: question difficulty increases and user ability decreases.
_DIRECTION = {"question": 1, "user": -1}

# A Newton step is guaranteed to reduce the log loss if its size is below about 1.79.
_MAX_STEP = 1.5

# Convergence is slow when a user and a question share most of their answers. After a few warm-up
# steps, each step is therefore extended by a growing fraction (over-relaxation).
_WARMUP_STEPS = 8
_MAX_OVERSHOOT_SHARE = 0.9
_MAX_OVERSHOOT = 0.05

# Tasks are sized by score count: a tile's scores are held in memory, while its answers are streamed.
_ANSWERS_PER_SCORE = 8

# Allow a join on tile and ID without a shuffle when both sides are co-partitioned by tile alone.
_TILE_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _Scores(NamedTuple):
    """Materialized scores for all users or all questions, with an ``offset`` that is added on read."""

    table: DataFrame
    size: int
    total: float
    offset: float = 0.0

    def rows(self) -> DataFrame:
        return self.table.select(
            "entity_id",
            "n_answers",
            (F.col("score") + self.offset).alias("score"),
            "tiles",
        )


def fit(
    answer_events: DataFrame, tolerance: float = 0.001, max_steps: int = 400
) -> DataFrame:
    """Fit the model and return ``n_answers`` and ``score`` per ``entity`` ('user' or 'question') and ``entity_id``.

    The fit has converged when every partial derivative is within ``tolerance * (1 + n_answers)`` of zero.
    """
    counts = [F.count("*").alias("n_answers"), *count_by_category("wrong")]
    answers = answer_events.groupBy("user_id", "question_id").agg(*counts)
    answers = materialize(answers.sortWithinPartitions("question_id"))
    n_rows = answers.count()
    n_tiles = get_task_count(answers.sparkSession, n_rows / _ANSWERS_PER_SCORE)
    tiled_answers = _partition_into_tiles(answers, n_rows, n_tiles).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        with temporary_settings(answers.sparkSession, _TILE_JOIN_SETTINGS):
            return _fit_until_converged(
                tiled_answers, n_tiles, tolerance, max_steps
            ).drop("tiles")
    finally:
        tiled_answers.unpersist()


def _partition_into_tiles(answers: DataFrame, n_rows: int, n_tiles: int) -> DataFrame:
    """Assign question blocks to one partition per ``tile``, salting blocks larger than an eighth of a tile."""
    answers = answers.withColumn("block", id_block("question_id"))
    salt_counts = answers.groupBy("block").agg(
        F.ceil(F.count("*") * 8 * n_tiles / max(n_rows, 1)).alias("n_pieces")
    )
    salt = F.pmod(F.xxhash64("user_id"), F.coalesce("n_pieces", F.lit(1)))
    return (
        answers.join(F.broadcast(salt_counts.filter("n_pieces > 1")), "block", "left")
        .withColumn("tile", F.pmod(F.hash("block") + salt, F.lit(n_tiles)).cast("int"))
        .drop("block", "n_pieces")
        .repartitionById(n_tiles, "tile")
    )


def _fit_until_converged(
    answers: DataFrame, n_tiles: int, tolerance: float, max_steps: int
) -> DataFrame:
    scores = {
        entity: _written(_initialize_scores(answers, entity))[0]
        for entity in _DIRECTION
    }

    # A side (users or questions) within tolerance is not updated, so two such steps in a row confirm convergence.
    n_converged = 0
    for step_no, entity in zip(range(1, max_steps + 1), cycle(_DIRECTION)):
        overshoot = min(max(1 - _WARMUP_STEPS / step_no, 0), _MAX_OVERSHOOT_SHARE)
        updated_scores, error = _written(
            _newton_step(answers, n_tiles, scores, entity, overshoot)
        )
        if error >= tolerance:
            scores, n_converged = _centre_scores({**scores, entity: updated_scores}), 0
        elif (n_converged := n_converged + 1) == len(scores):
            questions, users = (
                side.rows().select(F.lit(name).alias("entity"), "*")
                for name, side in scores.items()
            )
            return users.unionByName(questions)
    raise RuntimeError(f"The scores have not settled after {max_steps} steps.")


def _written(rows: DataFrame) -> tuple[_Scores, float]:
    table = materialize(rows)
    size, total, max_error = table.agg(
        F.count("*"), F.sum("score"), F.max("error")
    ).first()
    return _Scores(table, size, total or 0.0), max_error or 0.0


def _initialize_scores(answers: DataFrame, entity: str) -> DataFrame:
    log_odds = F.log(
        (F.col("n_wrong") + 2) / (F.col("n_answers") - F.col("n_wrong") + 2)
    )
    totals = answers.groupBy(F.col(f"{entity}_id").alias("entity_id"), "tile").agg(
        *sum_columns("n_answers", "n_wrong")
    )
    totals = totals.groupBy("entity_id").agg(
        *sum_columns("n_answers", "n_wrong"), F.collect_list("tile").alias("tiles")
    )
    return totals.withColumns(
        {"score": _DIRECTION[entity] * log_odds, "error": F.lit(float("inf"))}
    )


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def _newton_step(
    answers: DataFrame,
    n_tiles: int,
    scores: dict[str, _Scores],
    entity: str,
    overshoot: float,
) -> DataFrame:
    """Return the updated scores for ``entity``, each with its ``error`` from before the update."""
    for name, side in scores.items():
        replicas = (
            side.rows()
            .select(F.explode("tiles"), "entity_id", "score")
            .toDF("tile", f"{name}_id", name)
        )
        answers = answers.join(
            replicas.repartitionById(n_tiles, "tile").hint("shuffle_hash"),
            ["tile", f"{name}_id"],
        )
    p_wrong = F.col("p_wrong")
    n_answers = F.col("n_answers")
    score = F.col("score")
    negative_gradient = _DIRECTION[entity] * F.col("surprise") - score
    step = _clip(negative_gradient / F.col("curvature"), _MAX_STEP)
    step += _clip(overshoot * step, _MAX_OVERSHOOT)
    error = F.abs(negative_gradient) / (1 + n_answers)
    return (
        answers.withColumn(
            "p_wrong", 1 / (1 + F.exp(F.col("user") - F.col("question")))
        )
        .groupBy(F.col(f"{entity}_id").alias("entity_id"))
        .agg(
            F.sum(F.col("n_wrong") - n_answers * p_wrong).alias("surprise"),
            (1 + F.sum(n_answers * p_wrong * (1 - p_wrong))).alias("curvature"),
        )
        .join(scores[entity].rows().hint("shuffle_hash"), "entity_id")
        .select(
            "entity_id",
            "n_answers",
            (score + step).alias("score"),
            "tiles",
            error.alias("error"),
        )
    )


def _centre_scores(scores: dict[str, _Scores]) -> dict[str, _Scores]:
    """Shift all scores to zero mean. Predictions are unchanged, and alternating steps alone are slow to do this."""
    sides = scores.values()
    mean = sum(side.total + side.offset * side.size for side in sides) / sum(
        side.size for side in sides
    )
    return {
        name: side._replace(offset=side.offset - mean) for name, side in scores.items()
    }
