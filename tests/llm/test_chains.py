"""Test linear-chain and semi-Markov CRF inference against brute-force enumeration of all labellings."""

from itertools import product

import numpy as np
import pytest

from drillbook.llm.chains import Lattice, viterbi_decode, forward_backward


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6, 2]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(0)
    chains = [rng.normal(0, 2, length) for length in lengths]
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros(4)
    log_partition = 0
    for scores in chains:
        tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        transition_ids = (
            2 * np.pad(tag_sequences, [(0, 0), (1, 0)])[:, :-1] + tag_sequences
        )
        weights = np.exp(
            tag_sequences @ scores + transitions.ravel()[transition_ids].sum(axis=1)
        )
        marginals += list(weights @ tag_sequences / weights.sum())
        transition_counts += (
            np.bincount(transition_ids.ravel(), weights.repeat(len(scores)), 4)
            / weights.sum()
        )
        log_partition += np.log(weights.sum())

    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    actual = forward_backward(np.concatenate(chains), is_first, transitions)
    assert actual[0] == pytest.approx(marginals)
    assert actual[1].ravel() == pytest.approx(transition_counts)
    assert actual[2] == pytest.approx(log_partition)


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    scores = np.tile([900.0, -900.0], 50_000)
    marginals, _, _ = forward_backward(
        scores, np.arange(len(scores)) == 0, np.array([[0.0, -9.0], [0.0, -9.0]])
    )
    assert np.allclose(marginals, scores > 0)


def segmentations(candidates, start=0):
    yield []
    for candidate in candidates:
        if candidate[0] >= start:
            yield from (
                [candidate, *rest] for rest in segmentations(candidates, candidate[1])
            )


def test_lattice_marginals_and_viterbi_match_brute_force():
    segments = [
        (seq_id, start, end)
        for seq_id, length in enumerate([5, 1, 3])
        for end in range(length + 1)
        for start in range(end)[-3:]
    ]
    scores = np.random.default_rng(0).normal(size=(len(segments), 2))
    marginals = np.zeros_like(scores)
    log_partition = 0
    for sequence_id in range(3):
        candidates = [
            (*segments[index[0]][1:], score, index)
            for index, score in np.ndenumerate(scores)
            if segments[index[0]][0] == sequence_id
        ]
        paths = [
            [index for *_, index in segmentation]
            for segmentation in segmentations(candidates)
        ]
        weights = np.exp([sum(scores[index] for index in path) for path in paths])
        log_partition += np.log(weights.sum())
        for path, weight in zip(paths, weights / weights.sum()):
            for index in path:
                marginals[index] += weight
        assert viterbi_decode(candidates) == paths[weights.argmax()]

    actual = Lattice(*np.array(segments).T).marginals(scores)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        log_partition
    )
