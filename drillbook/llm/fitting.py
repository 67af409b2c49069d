"""Shared training utilities for the corpus models: size-bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillbook.llm.documents import to_valid_utf8
from drillbook.sources.workspace import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_N_FOLDS = 5
_LBFGS_HISTORY_SIZE = 10


def is_held_out() -> Column:
    """Flag the holdout set, whose labels are never used for training: a fifth of the documents, plus null IDs."""
    return (
        F.zeroifnull(F.crc32(F.col("doc_id").cast("string").cast("binary"))) % _N_FOLDS
        == 0
    )


def sample_up_to_limit(
    df: DataFrame, limit: int, size: Column | None = None
) -> DataFrame:
    """Sample distinct rows in hash order, up to a total ``size`` (1 per row by default) of ``limit``."""
    size = F.lit(1) if size is None else size
    df = materialize(df.filter(size <= limit).distinct())
    total_size = df.agg(F.sum(size)).first()[0] or 1
    sample_key = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
    # Prefilter to about twice the limit, since a single task applies the exact cutoff.
    candidates = df.filter(sample_key < 2 * limit / total_size)
    cum_size = F.sum(size).over(
        Window.orderBy(sample_key).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    return (
        candidates.withColumn("_so_far", cum_size)
        .filter(F.col("_so_far") <= limit)
        .drop("_so_far")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: Column, max_documents: int
) -> DataFrame:
    """Return the ``doc_id``, full ``text`` and ``label`` of up to ``max_documents`` labelled documents.

    Null IDs and labels are skipped. If an ID has multiple labels or texts, the maximum of each is used.
    """
    sampled = sample_up_to_limit(
        labels.select("doc_id", label.cast("int").alias("label")).dropna(),
        max_documents,
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts = labelled.select("doc_id", to_valid_utf8(), "label")
    return materialize(
        texts.groupBy("doc_id").agg(
            F.max("text").alias("text"), F.max("label").alias("label")
        )
    )


def flatten_with_lengths(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    loss: Objective,
    prior: np.ndarray,
    l2_penalty: float,
    tolerance: float = 1e-4,
    max_steps: int = 2000,
) -> np.ndarray:
    """Return the ``x`` that minimizes ``loss(x) + l2_penalty * ||x - prior||^2 / 2``, using L-BFGS.

    ``loss`` must be smooth and return its value and gradient. Stops when the relative improvement over three
    steps is within ``tolerance``, and raises ``RuntimeError`` if it does not converge in ``max_steps``.
    """

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        (value, gradient), deviation = loss(x), x - prior
        return (
            value + l2_penalty * _dot(deviation, deviation) / 2,
            gradient + l2_penalty * deviation,
        )

    x, history = prior, deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    values = [np.inf] * 2 + [value]
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        while not (trial := objective(x + step))[0] <= value + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return x
        gradient_delta = trial[1] - gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        x, (value, gradient) = x + step, trial
        values.append(value)
        if values[-4] - value <= tolerance * abs(value):
            return x
    raise RuntimeError(f"The fit did not converge in {max_steps} steps.")


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left, right))


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction
