"""Tests for word offsets and hashes, size-bounded slicing, sampling and the optimizer."""

import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from drillbook.llm.documents import slice_by_size
from drillbook.llm.fitting import sample_up_to_limit, minimize
from drillbook.llm.words import Words, hash_words, iter_text_chunks


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.text("aAbé1 ,_\n\x00😀漢", max_size=20), max_size=5))
def test_tokenization_matches_regex_and_equal_words_share_a_hash(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer("[abé1]+|漢", text.lower())
    ]
    indices = np.arange(len(words))
    assert list(zip(words.owners, *words.offsets(indices, indices))) == [
        (i, *match.span()) for i, match in expected
    ]
    tokens = [match[0] for _, match in expected]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@settings(database=None, deadline=None)
@given(strategies.text("aAé1  ,\n\x00😀漢", max_size=60))
def test_chunked_tokenization_matches_unchunked(text):
    texts = pa.array([text], pa.string())
    with mock.patch("drillbook.llm.words._STRETCH_BYTES", 3):
        assert b"".join(iter_text_chunks(text.encode())) == text.encode()
        chunked_words = hash_words(texts)
    for name, values in vars(chunked_words).items():
        assert np.array_equal(values, getattr(Words(texts), name))


def test_shingles_hash_consistently_and_do_not_cross_text_boundaries():
    start_indices, hashes = Words(pa.array(["x a b", "c A, B"])).shingles(2)
    assert start_indices.tolist() == [0, 1, 3, 4]
    assert (
        hashes[1]
        == hashes[3]
        == Words(pa.array(["a b"])).shingles(2)[1][0]
        != hashes[0]
    )


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    assert [
        (batch.start, batch.stop)
        for batch in slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    ] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_sample_respects_limit_and_is_independent_of_partitioning(spark):
    def sample_ids(n_partitions):
        return [
            row.id
            for row in sample_up_to_limit(
                spark.range(1, 900, 1, n_partitions), 800, F.col("id") % 9
            ).collect()
        ]

    sampled_ids = sample_ids(1)
    assert sampled_ids == sample_ids(5)
    assert 790 < sum(row_id % 9 for row_id in sampled_ids) <= 800


def test_minimize_solves_ridge_regression_or_raises_on_non_convergence():
    features = np.random.default_rng(0).normal(size=(50, 8))
    targets = np.arange(50.0)

    def compute_loss_and_gradient(weights):
        residuals = features @ weights - targets
        return residuals @ residuals / 2, residuals @ features

    solution = np.linalg.solve(
        features.T @ features + 2 * np.eye(8), targets @ features
    )
    assert minimize(
        compute_loss_and_gradient, np.zeros(8), 2, tolerance=1e-12
    ) == pytest.approx(solution, abs=1e-5)
    with pytest.raises(RuntimeError, match="converge"):
        minimize(compute_loss_and_gradient, np.zeros(8), 2, max_steps=2)
