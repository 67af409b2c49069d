"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF; Lafferty et al., 2001).

The CRF tags each word as toxic or clean using hashed word features and the neighbouring tags. It is trained
on word-level labels: either annotated spans or spans that ``infer_spans`` derives from document-level labels.
Forward-backward computes each word's marginal probability. Consecutive high-probability words form the toxic
spans, and the marginals are aggregated into the document score.

Scores depend only on the text, and scoring takes a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.llm.chains import forward_backward
from drillbook.llm.documents import (
    annotate,
    group_by_text,
    share,
    text_slices,
    to_valid_utf8,
)
from drillbook.llm.fitting import (
    sample_up_to_limit,
    flatten_with_lengths,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from drillbook.llm.words import Words
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.session import run_concurrently
from drillbook.sources.workspace import materialize

# Features are the full word and its prefixes, which let inflected forms share weights.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_N_FEATURES = len(_STEM_LENGTHS) + 1
_HASH_BITS = 18
_PASSAGE_WORDS = 8
_HARD_EXAMPLE_THRESHOLD = 0.05

# Word-level false positive rates vary by language and source, so a text may exceed the average by this factor.
_CHANCE_FACTOR = 2.0

# The priors treat words and documents as clean in the absence of evidence.
_PRIOR_TRANSITIONS = (0.0, -8.0, 0.0, -8.0)
_PRIOR_CALIBRATION = (5.0, -3.0)
_L2_PENALTY = 0.3

_MIN_CUE_DOCUMENTS = 3
_MIN_CUE_LIFT = 5.0
_MIN_SHARE_OF_BEST_CUE = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters, the baseline toxic mass per word in clean texts, and the calibration slope and intercept."""

    weights: np.ndarray
    transitions: np.ndarray
    chance_rate: float = 0.0
    calibration: tuple[float, float] = _PRIOR_CALIBRATION

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic."""
        return forward_backward(
            self.weights[_get_feature_indices(words)].sum(axis=0),
            words.numbers() == 0,
            self.transitions,
        )[0]

    def evidence(self, mass: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return ``log1p`` of each text's toxic mass in excess of the allowance for its length."""
        return np.log1p(
            np.maximum(mass - _CHANCE_FACTOR * self.chance_rate * n_words, 0)
        )

    def describe(self, texts: pa.StringArray) -> list:
        """Compute the output columns of ``score`` for a batch of texts."""
        words = Words(texts)
        marginals = self.marginals(words)
        # Square the marginals so that many small probabilities in a long clean text do not add up to a toxic word.
        mass = np.bincount(words.owners, marginals**2, len(texts))
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        is_boundary = (
            np.diff(toxic_indices + words.owners[toxic_indices], prepend=-2, append=-2)
            != 1
        )
        first_words = toxic_indices[is_boundary[:-1]]
        last_words = toxic_indices[is_boundary[1:]]
        spans = pa.StructArray.from_arrays(
            words.offsets(first_words, last_words), ["start", "end"]
        )
        slope, intercept = self.calibration
        scores = sigmoid(slope * self.evidence(mass, words.counts) + intercept)
        return [
            scores,
            mass,
            words.counts,
            group_by_text(spans, words.owners[first_words], len(texts)),
        ]


def _hash_stems(words: Words) -> np.ndarray:
    prefix_hashes = [
        words.hash_between(words.starts, np.minimum(words.starts + n, words.ends))
        for n in _STEM_LENGTHS
    ]
    return np.stack([words.hashes, *prefix_hashes])


def _get_feature_indices(words: Words) -> np.ndarray:
    """Return the index into the weight vector for each feature type and word."""
    return (_hash_stems(words) >> (64 - _HASH_BITS)).view(np.int64) + (
        np.arange(_N_FEATURES)[:, None] << _HASH_BITS
    )


def infer_spans(
    documents: DataFrame, labels: DataFrame, max_documents: int = 8000
) -> DataFrame:
    """Infer toxic spans from document-level labels with columns ``doc_id`` and ``toxic`` (0 or 1).

    Returns ``text`` and ``spans`` for up to ``max_documents`` documents. A cue is a word or prefix that is
    several times more frequent in toxic documents than in clean ones. In each toxic document, the words with
    the strongest cues are tagged and weaker cues are treated as noise. Near duplicates are removed first,
    since their other shared words would otherwise look like cues too. Toxic documents with no cues and
    documents with null labels are dropped.
    """
    sample = sample_labelled_documents(
        documents, labels, F.col("toxic").cast("int") > 0, max_documents
    )
    minhash_keys = annotate(
        sample, _compute_minhash_keys, "family long", ["doc_id", "label"]
    )
    deduplicated_ids = minhash_keys.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = materialize(sample.join(F.broadcast(deduplicated_ids), "doc_id", "semi"))
    annotated = sample.join(
        _select_strongest_cues(sample.filter("label = 1"), _find_toxic_cues(sample)),
        "doc_id",
        "left",
    )
    return materialize(
        annotated.filter("label = 0 OR spans IS NOT NULL").select("text", "spans")
    )


def _find_toxic_cues(sample: DataFrame) -> DataFrame:
    """Return each ``stem`` associated with toxic documents, with its log-likelihood ratio as ``strength``."""
    n_toxic, n_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    stems = annotate(sample, _extract_distinct_stems, "stems array<long>", ["label"])
    toxic = F.col("toxic")
    clean = F.col("clean") + 0.5
    toxic_rate = toxic / (n_toxic + 1)
    clean_rate = clean / (n_clean + 1)
    base_rate = (toxic + clean) / (n_toxic + n_clean + 2)
    return materialize(
        stems.select("label", F.explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(
            (toxic >= _MIN_CUE_DOCUMENTS) & (toxic_rate >= _MIN_CUE_LIFT * clean_rate)
        )
        .select(
            "stem",
            (
                toxic * F.log(toxic_rate / base_rate)
                + clean * F.log(clean_rate / base_rate)
            ).alias("strength"),
        )
    )


def _select_strongest_cues(documents: DataFrame, cues: DataFrame) -> DataFrame:
    words = annotate(
        documents,
        _extract_stems_with_offsets,
        "words array<struct<start: long, end: long, stem: long>>",
    )
    strong_cues = F.filter(
        "cues", lambda cue: cue["strength"] >= _MIN_SHARE_OF_BEST_CUE * F.col("best")
    )
    spans = F.array_sort(
        F.array_distinct(
            F.transform(strong_cues, lambda cue: cue.dropFields("strength"))
        )
    )
    return (
        lookup_join(
            words.select("doc_id", F.inline("words")), broadcast_if_small(cues), "stem"
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("start", "end", "strength")).alias("cues"),
            F.max("strength").alias("best"),
        )
        .select("doc_id", spans.alias("spans"))
    )


def _compute_minhash_keys(texts: pa.StringArray) -> list:
    """Compute a near-duplicate key per text: the MinHash of its word bigrams, falling back to unigrams."""
    words = Words(texts)
    keys = np.full(len(texts), np.iinfo(np.int64).max)
    keys[words.owners] = (words.hashes >> 2).view(np.int64) + 2**62
    shingle_starts, hashes = words.shingles(2)
    np.minimum.at(keys, words.owners[shingle_starts], (hashes >> 2).view(np.int64))
    return [keys]


def _extract_distinct_stems(texts: pa.StringArray) -> list:
    words = Words(texts)
    return [
        [
            np.unique(stems)
            for stems in np.split(
                _hash_stems(words).view(np.int64), np.cumsum(words.counts)[:-1], axis=1
            )
        ]
    ]


def _extract_stems_with_offsets(texts: pa.StringArray) -> list:
    words = Words(texts)
    word_indices = np.arange(len(words)).repeat(_N_FEATURES)
    fields = [
        *words.offsets(word_indices, word_indices),
        _hash_stems(words).T.ravel().view(np.int64),
    ]
    return [
        group_by_text(
            pa.StructArray.from_arrays(fields, ["start", "end", "stem"]),
            words.owners[word_indices],
            len(texts),
        )
    ]


def fit(
    annotated: DataFrame, max_passages: int = 12_000, max_documents: int = 8000
) -> ToxicityModel:
    """Train the CRF on texts annotated with toxic ``spans`` (``start``, ``end``); null means no toxic spans.

    Texts are split into short passages, and an initial model is trained on up to ``max_passages`` toxic and
    ``max_passages`` clean passages. That sample misses most harmless words that share a prefix with an insult,
    so the model is retrained with up to ``max_passages`` additional hard negatives. The score is calibrated on
    up to ``max_documents`` documents. If the training data has no toxic words, all scores are low.
    """

    def collect_sample(df: DataFrame) -> pa.Table:
        return sample_up_to_limit(df, max_passages).toArrow()

    rows = annotated.select(to_valid_utf8(), "spans")
    passages = materialize(
        rows.mapInArrow(_extract_passages, "slots array<int>, tags array<boolean>")
    )
    has_toxic = F.array_contains("tags", True)
    toxic = passages.filter(has_toxic)
    clean = passages.filter(~has_toxic)
    train_set = pa.concat_tables(
        run_concurrently(
            rows.sparkSession,
            lambda: collect_sample(toxic),
            lambda: collect_sample(clean),
        )
    )
    model = _fit_crf(train_set)
    if (hard_negatives := collect_sample(_mine_hard_examples(clean, model))).num_rows:
        model = _fit_crf(pa.concat_tables([train_set, hard_negatives]))

    passthrough_cols = [
        F.xxhash64("text").alias("key"),
        F.expr("coalesce(size(spans) > 0, false) AS toxic"),
    ]
    calibration_set = sample_up_to_limit(
        _scored(rows, model, passthrough_cols).drop("score", "spans"), max_documents
    ).toArrow()
    return _calibrate(
        model,
        *(calibration_set[name].to_numpy() for name in ("mass", "n_words", "toxic")),
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = Words(batch["text"])
        in_span = np.zeros(len(words.codes), bool)
        for text_mask, spans in zip(
            np.split(in_span, words.text_starts[1:]), batch["spans"].to_pylist()
        ):
            for span in spans or []:
                text_mask[span["start"] : span["end"]] = True
        offsets = np.append(
            np.flatnonzero(words.numbers() % _PASSAGE_WORDS == 0), len(words)
        ).astype(np.int32)
        features = pa.ListArray.from_arrays(
            offsets * _N_FEATURES,
            _get_feature_indices(words).T.ravel().astype(np.int32),
        )
        yield pa.record_batch(
            {
                "slots": features,
                "tags": pa.ListArray.from_arrays(offsets, in_span[words.starts]),
            }
        )


def _extract_tags(passages: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened per-word toxicity tags and a mask of the first word in each passage."""
    tags, lengths = flatten_with_lengths(passages["tags"])
    is_first = np.zeros(len(tags), bool)
    is_first[np.cumsum(lengths) - lengths] = True
    return tags, is_first


def _mine_hard_examples(passages: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the passages containing a word whose toxic probability is at least ``_HARD_EXAMPLE_THRESHOLD``."""
    shared_model = share(passages.sparkSession, model)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, is_first = _extract_tags(batch)
            scores = (
                shared_model.value.weights[flatten_with_lengths(batch["slots"])[0]]
                .reshape(-1, _N_FEATURES)
                .sum(axis=1)
            )
            marginals = forward_backward(
                scores, is_first, shared_model.value.transitions
            )[0]
            yield batch.take(
                np.unique(np.cumsum(is_first)[marginals >= _HARD_EXAMPLE_THRESHOLD]) - 1
            )

    return passages.mapInArrow(filter_batches, passages.schema)


def _fit_crf(passages: pa.Table) -> ToxicityModel:
    tags, is_first = _extract_tags(passages)
    weight_indices, features = np.unique(
        flatten_with_lengths(passages["slots"])[0], return_inverse=True
    )
    features = features.reshape(-1, _N_FEATURES).T.copy()
    observed = np.bincount(2 * (np.roll(tags, 1) & ~is_first) + tags, minlength=4)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4]
        scores = params[4:][features].sum(axis=0)
        marginals, expected, log_partition = forward_backward(
            scores, is_first, transitions.reshape(2, 2)
        )
        weight_grad = np.bincount(
            features.ravel(),
            np.tile(marginals - tags, _N_FEATURES),
            len(weight_indices),
        )
        return log_partition - scores[tags].sum() - observed @ transitions, np.append(
            expected.ravel() - observed, weight_grad
        )

    params = minimize(
        loss_and_grad,
        np.append(_PRIOR_TRANSITIONS, np.zeros(len(weight_indices))),
        _L2_PENALTY,
        tolerance=1e-3,
    )
    weights = np.zeros(_N_FEATURES << _HASH_BITS, np.float32)
    weights[weight_indices] = params[4:]
    return ToxicityModel(weights, params[:4].reshape(2, 2))


def _calibrate(
    model: ToxicityModel, mass: np.ndarray, n_words: np.ndarray, is_toxic: np.ndarray
) -> ToxicityModel:
    model = replace(
        model,
        chance_rate=float(mass[~is_toxic].sum() / max(n_words[~is_toxic].sum(), 1)),
    )
    inputs = np.column_stack([model.evidence(mass, n_words), np.ones(len(mass))])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        return (
            np.logaddexp(0, logits).sum() - logits[is_toxic].sum(),
            (sigmoid(logits) - is_toxic) @ inputs,
        )

    return replace(
        model,
        calibration=tuple(
            minimize(loss_and_grad, np.array(_PRIOR_CALIBRATION), _L2_PENALTY).tolist()
        ),
    )


def _scored(
    documents: DataFrame, model: ToxicityModel, passthrough_cols: list
) -> DataFrame:
    shared_model = share(documents.sparkSession, model)
    schema = "score double, mass double, n_words long, spans array<struct<start: long, end: long>>"
    return annotate(
        documents,
        lambda texts: shared_model.value.describe(texts),
        schema,
        passthrough_cols,
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's toxicity ``score`` (0 to 1) and toxic ``spans`` (code point offsets, end exclusive).

    The score increases as ``mass``, the sum of squared marginals, exceeds twice the amount expected of a clean
    training text with the same ``n_words``. This keeps incidental false positives from flagging long texts.
    A toxic passage is missed by the score only if its mass stays within that allowance, and its spans are
    reported either way. A word is toxic if its marginal is at least 0.5. Null and empty texts have zero mass and
    no spans. Each input row produces one output row, including duplicates and null ids. Other columns are not read.
    """
    return _scored(documents, model, ["doc_id"])
