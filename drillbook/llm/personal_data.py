"""PII detection with a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The CRF scores segments of up to ``MAX_TOKENS`` tokens using segment-level features: shape, digit count,
checksum, and left and right context. Viterbi decoding then jointly selects the boundaries and types of all
entities. The model supplements the regex patterns with cases they miss, such as national phone numbers,
obfuscated email addresses, card numbers adjacent to other digits, and secrets.

An entity contains or adjoins a digit, an at sign or an assignment, so candidate segments come only from
runs of such words, and plain prose costs a single regex pass. Inference requires no shuffle.
"""

import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.llm import personal_patterns
from drillbook.llm.chains import Lattice, viterbi_decode
from drillbook.llm.documents import annotate, share, text_slices, to_valid_utf8
from drillbook.llm.fitting import sample_up_to_limit, flatten_with_lengths, minimize
from drillbook.llm.personal_patterns import (
    Span,
    extract_digits,
    fits_byte,
    is_card_number,
    pattern_spans,
)

KINDS = (*personal_patterns.KINDS, "secret")
MAX_TOKENS = 16

_TRIGGER_CHARS = r"0-9@=\["
_OBFUSCATED_SEPARATOR = r"[\[(](?:at|dot)[\])]"
_CANDIDATE_WORD = rf"(?:\S+(?: {_OBFUSCATED_SEPARATOR} \S+)+|[^\s{_TRIGGER_CHARS}]*[{_TRIGGER_CHARS}]\S*)"
_CANDIDATE_REGION = re.compile(rf"(?<!\S){_CANDIDATE_WORD}(?: {_CANDIDATE_WORD})*")
_TOKEN = re.compile(rf"(?P<word>[A-Za-z0-9]+)|{_OBFUSCATED_SEPARATOR}|\S")
_ASSIGNED_NAME = re.compile(r"""([A-Za-z]+)["']? ?[=:] ?["']?\Z""")
_COARSE_SHAPE_TABLE = str.maketrans("9ax", "www")
_CHAR_CLASS_TABLE = str.maketrans(
    {
        chr(code): "9" if chr(code).isdigit() else "a"
        for code in range(128)
        if chr(code).isalnum()
    }
    | {"\n": " "}
)

_N_HASH_BUCKETS = 2**16
_N_FEATURES = 13
_SEGMENT_BATCH_SIZE = 4096
_FEATURE_CACHE_SIZE = 4096
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def _iter_candidate_segments(
    region: re.Match,
) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """Yield (first token, stop token, start offset, end offset, feature ids) per candidate, ordered by end."""
    text = region.string
    recent_tokens = deque(maxlen=MAX_TOKENS)
    cached_hash = lru_cache(_FEATURE_CACHE_SIZE)(_hash_feature)
    for stop_token, token in enumerate(_TOKEN.finditer(text, *region.span()), 1):
        word, end = token["word"], token.end()
        token_shape = (
            token[0]
            if not word
            else "9" if word.isdigit() else "a" if word.isalpha() else "x"
        )
        recent_tokens.appendleft(
            (
                token.start(),
                token_shape,
                str(len(word)) if token_shape == "9" else token_shape,
            )
        )
        if not word:
            continue
        shape = sized_shape = ""
        for n_tokens, (start, token_shape, sized_token_shape) in enumerate(
            recent_tokens, 1
        ):
            shape = token_shape + shape
            sized_shape = sized_token_shape + sized_shape
            if token_shape in "9ax+(":
                features = _extract_features(text, start, end, shape, sized_shape)
                yield stop_token - n_tokens, stop_token, start, end, list(
                    map(cached_hash, features)
                )
            if text[start - 1 : start] == " ":
                shape = " " + shape
                sized_shape = " " + sized_shape


def _hash_feature(feature: tuple) -> int:
    return zlib.crc32(ascii(feature).encode()) % _N_HASH_BUCKETS


def _extract_features(
    text: str, start: int, end: int, shape: str, sized_shape: str
) -> tuple[tuple, ...]:
    """Extract the features of the segment ``text[start:end]``.

    In ``shape``, '9', 'a' and 'x' denote numeric, alphabetic and mixed tokens. ``sized_shape`` represents
    each numeric token by its digit count instead.
    """
    segment = text[start:end]
    coarse_shape = shape.translate(_COARSE_SHAPE_TABLE)
    digits = extract_digits(segment)
    has_letters = "a" in shape or "x" in shape
    assignment_match = coarse_shape == "w" and _ASSIGNED_NAME.search(
        text, max(start - 16, 0), start
    )
    return (
        ("bias",),
        ("shape", shape),
        ("sized shape", sized_shape),
        ("outline", coarse_shape),
        ("signs", has_letters, *sorted(set(coarse_shape))),
        ("digits", min(len(digits), 20), has_letters),
        (
            "checksum",
            not has_letters and len(digits) >= 13 and (is_card_number(digits),),
        ),
        ("bytes", shape == "9.9.9.9" and (all(map(fits_byte, segment.split("."))),)),
        ("size", min(len(segment) // 4, 12), coarse_shape == "w", segment.isupper()),
        ("opening", "x" in shape and re.match("[A-Za-z]{0,4}", segment)[0]),
        ("left", text[max(start - 2, 0) : start].translate(_CHAR_CLASS_TABLE).rjust(2)),
        ("right", text[end : end + 2].translate(_CHAR_CLASS_TABLE).ljust(2)),
        ("assigned to", assignment_match[1].lower() if assignment_match else None),
    )


@dataclass(frozen=True)
class SegmentModel:
    """Semi-Markov CRF with one weight per hashed feature and entity type in ``KINDS``."""

    weights: np.ndarray

    def spans(self, text: str) -> list[Span]:
        """Return the entity spans of the most probable segmentation, ordered by position."""
        return [
            span
            for region in _CANDIDATE_REGION.finditer(text)
            for span in viterbi_decode(self._scored(_iter_candidate_segments(region)))
        ]

    def _scored(
        self, segments: Iterator[tuple]
    ) -> Iterator[tuple[int, int, float, Span]]:
        while batch := list(islice(segments, _SEGMENT_BATCH_SIZE)):
            scores = self.weights[np.array([features for *_, features in batch])].sum(
                axis=1
            )
            for segment_index, label in zip(*np.nonzero(scores > 0)):
                first_token, stop_token, start, end, _ = batch[segment_index]
                yield first_token, stop_token, scores[segment_index, label], Span(
                    KINDS[label], start, end
                )


def fit(
    examples: DataFrame, max_segments: int = 100_000, penalty: float = 0.1
) -> SegmentModel:
    """Train the CRF on ``text`` passages with every entity labelled in ``spans`` (kind, start, end).

    Null ``spans`` means no entities. Training uses a sample of regions with at most ``max_segments``
    candidate segments in total. A model trained on no examples detects nothing.
    """
    columns = ["firsts", "stops", "features", "kinds"]

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [
                dict(zip(columns, row))
                for example in batch.to_pylist()
                for row in _iter_labelled_regions(**example)
            ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema({name: pa.list_(pa.int32()) for name in columns})
            )

    schema = ", ".join(f"{name} array<int>" for name in columns)
    regions = examples.select(to_valid_utf8(), "spans").mapInArrow(
        featurize_batches, schema
    )
    table = sample_up_to_limit(regions, max_segments, F.size("kinds")).toArrow()
    (first_tokens, lengths), (stop_tokens, _), (features, _), (labels, _) = (
        flatten_with_lengths(table[name]) for name in columns
    )
    lattice = Lattice(
        np.arange(len(lengths)).repeat(lengths), first_tokens, stop_tokens
    )
    feature_ids, features = np.unique(features, return_inverse=True)
    features = features.reshape(-1, _N_FEATURES).T.copy()
    is_entity = labels[:, None] == np.arange(len(KINDS))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sum(
            params.reshape(-1, len(KINDS)).take(feature, axis=0) for feature in features
        )
        marginals, log_partition = lattice.marginals(scores)
        errors = (marginals - is_entity).T
        gradient = [
            np.bincount(features.ravel(), np.tile(error, _N_FEATURES), len(feature_ids))
            for error in errors
        ]
        return (
            log_partition - scores[is_entity].sum(),
            np.column_stack(gradient).ravel(),
        )

    weights = np.zeros((_N_HASH_BUCKETS, len(KINDS)), np.float32)
    weights[feature_ids] = minimize(
        compute_loss_and_gradient,
        np.zeros(len(feature_ids) * len(KINDS)),
        penalty,
        tolerance=1e-3,
    ).reshape(-1, len(KINDS))
    return SegmentModel(weights)


def _iter_labelled_regions(text: str, spans: list[dict] | None) -> Iterator[tuple]:
    labels_by_offsets = {
        (span["start"], span["end"]): KINDS.index(span["kind"]) for span in spans or []
    }
    for region in _CANDIDATE_REGION.finditer(text):
        if segments := list(_iter_candidate_segments(region)):
            first_tokens, stop_tokens, starts, ends, features = zip(*segments)
            yield first_tokens, stop_tokens, np.ravel(features).tolist(), [
                labels_by_offsets.get(offsets, -1) for offsets in zip(starts, ends)
            ]


def _detect_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    regex_spans = pattern_spans(text)
    is_covered = np.zeros(len(text), bool)
    for span in regex_spans:
        is_covered[span.start : span.end] = True
    model_spans = [
        span
        for span in model.spans(text)
        if not is_covered[span.start : span.end].all()
    ]
    return regex_spans, sorted(
        regex_spans + model_spans,
        key=lambda span: (KINDS.index(span.kind), span.start, span.end),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _detect_spans_in_batch(
    texts: pa.StringArray, model: SegmentModel
) -> list[tuple[list[Span], list[Span]]]:
    trigger_mask = pc.match_substring_regex(
        texts, f"[{_TRIGGER_CHARS}]|{_OBFUSCATED_SEPARATOR}"
    ).to_pylist()
    return [
        _detect_spans(text.as_py(), model) if has_trigger else ([], [])
        for text, has_trigger in zip(texts, trigger_mask)
    ]


def find_spans(documents: DataFrame, model: SegmentModel) -> DataFrame:
    """Detect PII spans in each document.

    ``pattern_spans`` holds the regex matches; ``spans`` also includes model predictions they do not fully
    cover. Offsets are end-exclusive code point positions. Spans are sorted in ``KINDS`` order, then by start.

    Returns one row per input row, including duplicates and null ids. Other columns are not read. Null or
    empty texts have no spans, long texts are not truncated, and ties resolve to the first segmentation.
    """
    broadcast_model = share(documents.sparkSession, model)
    schema = f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
    return annotate(
        documents,
        lambda texts: list(zip(*_detect_spans_in_batch(texts, broadcast_model.value))),
        schema,
    )


def redact(documents: DataFrame, model: SegmentModel) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each PII span replaced by ``[kind]``. Overlapping spans are merged."""
    broadcast_model = share(documents.sparkSession, model)

    def redact_batch(texts: pa.StringArray) -> list:
        detections = _detect_spans_in_batch(texts, broadcast_model.value)
        return [
            [
                _redact_text(text, spans)
                for text, (_, spans) in zip(texts.to_pylist(), detections)
            ]
        ]

    return annotate(documents, redact_batch, "text string")
