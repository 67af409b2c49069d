"""Test quality metrics against brute force, and check that thresholds adapt to each language and source."""

import re
from collections import Counter

import numpy as np
import pytest

from drillbook.llm import quality_rules, queries
from drillbook.llm.quality_rules import OutlierRule
from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    kept_records,
    generate_prose,
    stored,
)
from tests.support import make_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_text_with_symbols(seed):
    return generate_prose(seed).replace(" ", "& ")


def test_counts_match_brute_force(spark, mixed_dir, mixed_texts):
    results = index_by_doc_id(queries.quality_verdicts(spark, mixed_dir))
    assert [results[n][1:7] for n in range(len(mixed_texts))] == [
        reference_counts(text or "") for text in mixed_texts
    ]
    assert not any(row.kept and row.base_failed for row in results.values())


def test_keeps_high_quality_and_drops_low_quality_documents(spark, medium_dir):
    results = index_by_doc_id(queries.quality_verdicts(spark, medium_dir))
    labels = [
        label
        for label in stored(medium_dir, "labels")
        if results[label["doc_id"]].n_words >= 50
    ]
    for quality, min_recall in ((0, 0.95), (1, 0.98)):
        correct = [
            results[label["doc_id"]].kept == quality
            for label in labels
            if label["quality"] == quality
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    baseline_rows = [(n, generate_prose(n), "en", "web") for n in range(300)]
    baseline_rows += [
        (1000 + n, make_text_with_symbols(n), "code", "forge") for n in range(60)
    ]
    groups = [
        ("en", "web"),
        ("code", "forge"),
        ("en", "new"),
        ("code", None),
        (None, None),
    ]
    probes = [
        (-1 - n, make_text_with_symbols("probe"), *group)
        for n, group in enumerate(groups)
    ]
    results = index_by_doc_id(
        quality_rules.evaluate_rules(documents(spark, baseline_rows + probes))
    )
    assert [results[probe[0]].broken_rules for probe in probes] == [
        ["symbols"],
        [],
        ["symbols"],
        [],
        ["symbols"],
    ]
    assert all(results[record[0]].kept for record in baseline_rows)


def test_merged_sketches_approximate_global_quartiles(spark):
    values = np.random.default_rng(0).lognormal(size=1001)
    metrics_df = make_df(
        spark,
        [("en", "web", 1, x) for x in values],
        "lang string, source string, n_words long, x double",
    )
    rules = [OutlierRule("x", "x", margin=0, reach=1, two_sided=True)]
    partial_sketches = [
        quality_rules.build_quantile_sketches(
            metrics_df.filter(f"pmod(hash(x), 2) = {bucket}"), rules
        )
        for bucket in (0, 1)
    ]
    q1, q3 = np.quantile(values, [0.25, 0.75])
    bounds = (
        quality_rules.thresholds(partial_sketches[0].union(partial_sketches[1]), rules)
        .first()
        .fences.x
    )
    assert bounds == pytest.approx((2 * q1 - q3, 2 * q3 - q1), abs=0.025)


def test_evaluates_rows_with_null_or_duplicate_ids_independently(spark):
    passing_rows = [
        *[(1, generate_prose(1), "en", "web")] * 2,
        (None, generate_prose(2), None, None),
        (2, generate_prose(3, 50), "", ""),
    ]
    failing_rows = [
        (1, None, "en", "web"),
        (None, "", None, None),
        (3, generate_prose(3, 49), "en", "web"),
    ]
    assert kept_records(
        quality_rules.filter_by_quality(documents(spark, passing_rows + failing_rows))
    ) == sorted(passing_rows, key=repr)
