"""Text quality scoring using ordinal regression with a cumulative link (McCullagh, 1980).

A linear model over hashed features gives each text a latent quality score, and ordered thresholds divide
that scale into grades: ``P(grade >= k) = sigmoid(quality - threshold_k)``. Documents are selected by this
tail probability. Scoring takes a single scan with no shuffle.

The features are each word, its shape (capitalization and the next two characters), and whether a word
trigram has occurred earlier in the text. Feature values are ``sqrt(count / number of words)``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.llm.documents import annotate, group_by_text, share
from drillbook.llm.fitting import (
    sample_up_to_limit,
    flatten_with_lengths,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from drillbook.llm.words import Words, to_code_points, mix64

_HASH_BITS = 17
_REPEAT_SLOT = 2**_HASH_BITS
_NEW_SLOT = 2**_HASH_BITS + 1
_N_WEIGHTS = 2**_HASH_BITS + 2
_CODE_POINT_BITS = 21


def _extract_features(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as arrays of text indices, feature ids and values, ordered by text index."""
    words = Words(texts)
    is_uppercase = to_code_points(texts) != words.codes
    padded_codes = np.append(words.codes, np.uint32(0))
    is_at_text_end = words.ends + 1 == words.text_starts[words.owners + 1]
    word_shapes = (
        padded_codes[words.ends].astype(np.uint64) << _CODE_POINT_BITS
        | padded_codes[words.ends + 1] * ~is_at_text_end
    )
    word_shapes = (word_shapes << 1 | is_uppercase[words.starts]) << 1 | is_uppercase[
        words.ends - 1
    ]
    feature_ids = (
        np.stack([words.hashes, mix64(word_shapes)]) >> (64 - _HASH_BITS)
    ).view(np.int64)

    trigram_starts, trigram_hashes = words.shingles(3)
    trigram_ids = (
        pa.array(trigram_hashes.view(np.int64) + words.owners[trigram_starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_first_occurrence = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) > 0
    trigram_keys = words.owners[trigram_starts] * _N_WEIGHTS + np.where(
        is_first_occurrence, _NEW_SLOT, _REPEAT_SLOT
    )

    keys, counts = np.unique(
        np.append(words.owners * _N_WEIGHTS + feature_ids, trigram_keys),
        return_counts=True,
    )
    text_indices, feature_ids = np.divmod(keys, _N_WEIGHTS)
    return text_indices, feature_ids, np.sqrt(counts / words.counts[text_indices])


@dataclass(frozen=True)
class GradeModel:
    """Ordinal regression model with hashed feature weights and ascending thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.StringArray) -> np.ndarray:
        """Return ``P(grade >= k)`` for each text and each ``k >= 1``. Texts with no words have grade 0."""
        text_indices, feature_ids, values = _extract_features(texts)
        quality = np.bincount(
            text_indices, self.weights[feature_ids] * values, len(texts)
        )
        has_words = np.bincount(text_indices, minlength=len(texts)) > 0
        return sigmoid(quality[:, None] - self.thresholds) * has_words[:, None]


def fit(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_documents: int = 8000,
    max_features: int = 3_000_000,
    penalty: float = 0.1,
) -> GradeModel:
    """Train the model on ``ratings`` (``doc_id``, ``grade``), with grades from 0 to ``n_grades - 1``.

    Training samples up to ``max_documents`` full texts with at most ``max_features`` feature values in total.
    Null and out-of-range grades are ignored. With no ratings, all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("There must be at least two grades.")

    def featurize_batch(texts: pa.StringArray) -> list:
        text_indices, feature_ids, values = _extract_features(texts)
        return [
            group_by_text(column, text_indices, len(texts))
            for column in (feature_ids.astype(np.int32), values.astype(np.float32))
        ]

    valid_ratings = ratings.filter(F.col("grade").between(0, n_grades - 1))
    sample = sample_labelled_documents(
        documents, valid_ratings, F.col("grade"), max_documents
    )
    features_df = annotate(
        sample, featurize_batch, "slots array<int>, values array<float>", ["label"]
    ).filter("size(slots) > 0")
    table = sample_up_to_limit(features_df, max_features, F.size("slots")).toArrow()
    return _fit_grade_model(table, n_grades, penalty)


def _fit_grade_model(sample: pa.Table, n_grades: int, penalty: float) -> GradeModel:
    (feature_ids, lengths), (values, _) = flatten_with_lengths(
        sample["slots"]
    ), flatten_with_lengths(sample["values"])
    grades = sample["label"].to_numpy()
    feature_ids, row_offsets = feature_ids.astype(np.intp), np.cumsum(lengths) - lengths
    n_thresholds = n_grades - 1

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        quality = np.add.reduceat(
            params[n_thresholds:][feature_ids] * values, row_offsets
        )
        thresholds = np.concatenate(
            [[-np.inf], _compute_thresholds(params[:n_thresholds]), [np.inf]]
        )
        lower_margin = quality - thresholds[grades]
        upper_margin = thresholds[grades + 1] - quality
        # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * gap_factor, which avoids catastrophic cancellation.
        gap_factor = -np.expm1(-(lower_margin + upper_margin))
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()
        grad_lower, grad_upper = (
            1 - 1 / gap_factor - sigmoid(-margin)
            for margin in (lower_margin, upper_margin)
        )
        grad_thresholds = np.bincount(
            grades + 1, grad_upper, n_grades + 1
        ) - np.bincount(grades, grad_lower, n_grades + 1)
        grad_threshold_params = grad_thresholds[1:-1][::-1].cumsum()[::-1] * np.append(
            1, sigmoid(params[1:n_thresholds])
        )
        return loss, np.append(
            grad_threshold_params,
            np.bincount(
                feature_ids,
                (grad_lower - grad_upper).repeat(lengths) * values,
                _N_WEIGHTS,
            ),
        )

    initial_thresholds = np.log(np.arange(1, n_grades) / np.arange(n_thresholds, 0, -1))
    params = minimize(
        compute_loss_and_gradient,
        np.concatenate(
            [
                initial_thresholds[:1],
                np.log(np.expm1(np.diff(initial_thresholds))),
                np.zeros(_N_WEIGHTS),
            ]
        ),
        penalty,
    )
    return GradeModel(params[n_thresholds:], _compute_thresholds(params[:n_thresholds]))


def _compute_thresholds(params: np.ndarray) -> np.ndarray:
    """Return ascending thresholds: the first parameter is the lowest, and softplus maps the rest to positive gaps."""
    return np.append(params[0], np.logaddexp(0, params[1:])).cumsum()


def grade(
    documents: DataFrame,
    model: GradeModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each document, returning ``expected_grade``, ``tail_probability`` and a ``selected`` flag.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is selected if it is at least
    ``min_probability``. Texts that are null, empty or have no letters or digits get grade 0 with probability 1.
    All words in a long text contribute equally. Returns one row per input row, including duplicates and
    null ids. Other columns are not read.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}.")
    broadcast_model = share(documents.sparkSession, model)

    def score_batch(texts: pa.StringArray) -> list:
        tail_probabilities = broadcast_model.value.tails(texts)
        return [tail_probabilities.sum(axis=1), tail_probabilities[:, min_grade - 1]]

    graded = annotate(
        documents, score_batch, "expected_grade double, tail_probability double"
    )
    return graded.withColumn("selected", F.col("tail_probability") >= min_probability)
