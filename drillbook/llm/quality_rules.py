"""Quality rules with adaptive thresholds per language and source.

Text statistics are computed once and aggregated into quantile sketches per language and source. Each
sketch yields outlier bounds based on the interquartile range (IQR), which are joined back to the documents.
This avoids penalizing source code for its symbols or a language for its long words. Unlike a percentile
cutoff, IQR bounds reject nothing from a source that is entirely clean.

A sketch stores a count per logarithmic bucket, as in Masson et al., "DDSketch" (2019). Sketches merge by
adding counts, so they are partially aggregated before the shuffle and do not depend on row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillbook.llm.documents import (
    annotate,
    filter_by_row_hash,
    row_hash,
    text_or_empty,
)
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
]

_GROUP_COLUMNS = ["lang", "source"]
_WINDOW_WORDS = 3

# The approximation error is at most 0.5% of (value + _BUCKET_FLOOR).
_BUCKET_WIDTH = 0.01
_BUCKET_FLOOR = 0.001


@dataclass(frozen=True)
class OutlierRule:
    """A rule that flags documents whose metric is far above their group's upper quartile.

    ``value`` defines the metric as a SQL expression over the counts from ``compute_text_stats``.
    The upper bound is ``reach`` IQRs above the quartile, but at least ``margin``, because the IQR can be zero:
    most clean texts have no symbols or repetition, and a group may be dominated by duplicates of one text.
    A ``two_sided`` rule also sets a lower bound the same distance below the lower quartile.
    """

    name: str
    value: str
    margin: float
    reach: float = 3.0
    two_sided: bool = False


RULES = (
    OutlierRule(
        "word_length", "try_divide(word_chars, n_words)", margin=1.5, two_sided=True
    ),
    OutlierRule("symbols", "try_divide(n_symbols, n_words)", margin=0.1),
    OutlierRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", margin=0.35),
    OutlierRule("repeated_words", "try_divide(n_repeat_words, n_words)", margin=0.35),
    OutlierRule("upper_case", "try_divide(n_upper_words, n_words)", margin=0.25),
)


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Compute per-document text statistics, splitting words on ASCII whitespace.

    Counts words (``n_words``), their code points (``word_chars``), characters in ``SYMBOLS``, non-blank lines
    (``n_lines``), non-blank lines that duplicate an earlier line, words covered by a repeated trigram,
    and uppercase words. A null ``lang`` or ``source`` is replaced with an empty string.
    """
    group_cols = [text_or_empty(name).alias(name) for name in _GROUP_COLUMNS]
    schema = ", ".join(f"{name} long" for name in [*COUNT_COLUMNS, "n_lines"])
    return annotate(
        documents,
        _compute_batch_stats,
        schema,
        ["doc_id", row_hash("text", *_GROUP_COLUMNS), *group_cols],
    )


def _compute_batch_stats(texts: pa.StringArray) -> list:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_ids = words.indices.to_numpy()

    def sum_per_text(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    encoded = texts.cast(pa.binary()).to_pylist()
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in encoded]
    return [
        sum_per_text(),
        sum_per_text(np.asarray(pc.utf8_length(words.dictionary))[word_ids]),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        sum_per_text(_in_repeated_window(word_ids, text_indices)),
        sum_per_text(np.asarray(pc.utf8_is_upper(words.dictionary))[word_ids]),
        [len(lines) for lines in lines_per_text],
    ]


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    window_starts = np.flatnonzero(
        text_indices[: 1 - _WINDOW_WORDS] == text_indices[_WINDOW_WORDS - 1 :]
    )
    # Dictionary-encode the window keys after each word so they fit in 64 bits without collisions.
    window_ids = text_indices[window_starts]
    for offset in range(_WINDOW_WORDS):
        window_keys = (
            window_ids.astype(np.int64) * len(word_ids)
            + word_ids[window_starts + offset]
        )
        window_ids = pa.array(window_keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        window_starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(_WINDOW_WORDS)
    ] = True
    return is_repeated


def build_quantile_sketches(
    stats: DataFrame, rules: Sequence[OutlierRule] = RULES
) -> DataFrame:
    """Build quantile sketches as rows of ``lang``, ``source``, ``rule``, ``bucket`` and ``n``.

    Texts with no words are skipped. Sketches from multiple corpora can be merged with a union.
    """
    buckets = [
        F.round(F.log1p(F.expr(rule.value) / _BUCKET_FLOOR) / _BUCKET_WIDTH).cast("int")
        for rule in rules
    ]
    bucket_by_rule = F.map_from_arrays(
        F.lit([rule.name for rule in rules]), F.array(*buckets)
    )
    entries = stats.filter("n_words > 0").select(
        *_GROUP_COLUMNS, F.explode(bucket_by_rule).alias("rule", "bucket")
    )
    return entries.groupBy(*_GROUP_COLUMNS, "rule", "bucket").agg(
        F.count("*").alias("n")
    )


def thresholds(
    sketches: DataFrame, rules: Sequence[OutlierRule] = RULES, min_documents: int = 50
) -> DataFrame:
    """Compute outlier bounds per language and source, as a ``fences`` struct with ``low`` and ``high`` per rule.

    A group with fewer than ``min_documents`` documents falls back to the bounds of its language's merged
    sketches, or to the corpus-wide bounds if the language also has too few documents.
    """
    keys = ["rule", "bucket"]
    rollup = sketches.groupingSets(
        [[*_GROUP_COLUMNS, *keys], ["lang", *keys], keys], *_GROUP_COLUMNS, *keys
    ).agg(F.sum("n").alias("n"))
    # Window partitions stay small: a sketch has fewer than 3,000 buckets regardless of document count.
    sketch_window = Window.partitionBy(*_GROUP_COLUMNS, "rule")
    cdf = rollup.repartition(*_GROUP_COLUMNS).withColumn(
        "share",
        F.sum("n").over(sketch_window.orderBy("bucket"))
        / F.sum("n").over(sketch_window),
    )
    bounds = materialize(
        cdf.groupBy(*_GROUP_COLUMNS).agg(
            F.struct(*map(_compute_outlier_bounds, rules)).alias("fences"),
            (F.sum("n") >= min_documents * len(rules)).alias("is_large"),
        )
    )

    corpus_bounds = bounds.filter("lang IS NULL").select("fences").scalar()
    lang_bounds = bounds.filter(
        "lang IS NOT NULL AND source IS NULL AND is_large"
    ).selectExpr("lang", "fences AS merged")
    group_bounds = lookup_join(
        bounds.filter("source IS NOT NULL"),
        broadcast_if_small(lang_bounds),
        "lang",
        "left",
    )
    effective_bounds = F.coalesce(
        F.when(F.col("is_large"), F.col("fences")), "merged", corpus_bounds
    )
    return group_bounds.select(*_GROUP_COLUMNS, effective_bounds.alias("fences"))


def _compute_outlier_bounds(rule: OutlierRule) -> Column:
    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(
                (F.col("rule") == rule.name) & (F.col("share") >= probability),
                F.col("bucket"),
            )
        )
        return F.expm1(bucket * _BUCKET_WIDTH) * _BUCKET_FLOOR

    q1 = estimate_quantile(0.25)
    q3 = estimate_quantile(0.75)
    distance = F.greatest(
        (q3 - q1) * rule.reach, F.lit(rule.margin), q3 * _BUCKET_WIDTH
    )
    lower_bound = q1 - distance if rule.two_sided else F.lit(0.0)
    return F.struct(lower_bound.alias("low"), (q3 + distance).alias("high")).alias(
        rule.name
    )


def evaluate_rules(
    documents: DataFrame, rules: Sequence[OutlierRule] = RULES, min_documents: int = 50
) -> DataFrame:
    """Evaluate the quality rules and return each document's counts, ``base_failed``, ``kept`` and ``broken_rules``.

    Regardless of its group, a text fails the base rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` percent of them are in repeated trigrams. Null and empty texts fail only the base
    rules. Bounds are inclusive. Documents with no language or source form their own group, and duplicate
    rows are each counted. Long texts are not truncated, other columns are not read, and empty input
    returns an empty result.
    """
    stats = materialize(compute_text_stats(documents))
    bounds = thresholds(build_quantile_sketches(stats, rules), rules, min_documents)
    rule_names = [rule.name for rule in rules]
    bound_cols = [
        F.col("fences")[name][side].alias(f"{side}_{name}")
        for name in rule_names
        for side in ("low", "high")
    ]
    joined = lookup_join(
        stats,
        broadcast_if_small(materialize(bounds.select(*_GROUP_COLUMNS, *bound_cols))),
        _GROUP_COLUMNS,
        "left",
    )

    def flag_violation(rule: OutlierRule) -> Column:
        in_bounds = F.expr(rule.value).between(
            F.col(f"low_{rule.name}"), F.col(f"high_{rule.name}")
        )
        return F.when(~in_bounds, rule.name)

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    violations = F.array_compact(F.array(*map(flag_violation, rules)))
    passed = ~base_failed & (F.size(violations) == 0)
    result_cols = [
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        violations.alias("broken_rules"),
    ]
    return joined.select("doc_id", "row_hash", *COUNT_COLUMNS, *result_cols)


def filter_by_quality(
    documents: DataFrame, rules: Sequence[OutlierRule] = RULES, min_documents: int = 50
) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``. Rows with the same id are evaluated separately."""
    rejected = evaluate_rules(documents, rules, min_documents).filter("NOT kept")
    return filter_by_row_hash(documents, rejected, ["text", *_GROUP_COLUMNS], "anti")
