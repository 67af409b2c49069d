"""Batched inference for linear-chain and semi-Markov conditional random fields (CRFs)."""

from collections.abc import Iterable

import numpy as np

_MAX_SCORE = 50.0


def forward_backward(
    scores: np.ndarray, is_sequence_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a binary CRF's per-token marginals for tag 1, expected transition counts and log partition function.

    ``scores`` holds each token's log potential for tag 1 relative to tag 0. ``transitions[a, b]`` is the log
    potential of tag ``b`` following tag ``a``. ``is_sequence_start`` marks the first token of each sequence,
    which is treated as following tag 0.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2)), 0.0
    potentials = np.exp(transitions.clip(-_MAX_SCORE, _MAX_SCORE))[:, :, None].repeat(
        len(scores), axis=2
    )
    potentials[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    # A transition matrix with identical rows is independent of the previous tag, so all sequences can run as one chain.
    potentials[1][:, is_sequence_start] = potentials[0][:, is_sequence_start]

    forward = _cumulative_matmul(potentials)[0]
    prev_forward = np.column_stack([[1, 0], (forward / forward.sum(axis=0))[:, :-1]])
    backward = _cumulative_matmul(potentials.transpose(1, 0, 2)[:, :, ::-1]).sum(
        axis=0
    )[:, ::-1]
    pair_marginals = prev_forward[:, None] * potentials
    log_partition = np.log(pair_marginals.sum(axis=(0, 1))).sum()
    pair_marginals[:, :, :-1] *= backward[:, 1:]
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    boundary_counts = pair_marginals[1][:, is_sequence_start].sum(axis=1)
    return (
        pair_marginals[:, 1].sum(axis=0),
        pair_marginals.sum(axis=2) + [boundary_counts, -boundary_counts],
        log_partition,
    )


def _cumulative_matmul(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of the matrices, each up to a scale factor, in O(log n) vectorized steps."""
    products = matrices.copy()
    if (n_matrices := matrices.shape[2]) > 1:
        even_prefixes = _cumulative_matmul(
            _multiply_matrices(matrices[:, :, :-1:2], matrices[:, :, 1::2])
        )
        products[:, :, 1::2] = even_prefixes
        products[:, :, 2::2] = _multiply_matrices(
            even_prefixes[:, :, : (n_matrices - 1) // 2], matrices[:, :, 2::2]
        )
    return products


def _multiply_matrices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    product /= product[0, 0] + product[0, 1] + product[1, 0] + product[1, 1]
    return product


class Lattice:
    """Lattice of candidate segments for a batch of sequences. Tokens outside all selected segments score zero.

    Segment ``i`` spans tokens ``starts[i]`` (inclusive) to ``stops[i]`` (exclusive) of sequence ``sequence_ids[i]``.
    """

    def __init__(self, sequence_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        lengths = np.zeros(sequence_ids.max(initial=-1) + 1, np.int64)
        np.maximum.at(lengths, sequence_ids, stops)
        self._owners = sequence_ids
        self._ends = np.cumsum(lengths + 1) - 1
        offsets = self._ends - lengths
        self._sources = offsets[sequence_ids] + starts
        self._targets = offsets[sequence_ids] + stops
        self._places = [
            (
                offsets[lengths > position] + position,
                np.flatnonzero(starts == position),
                np.flatnonzero(stops == position + 1),
            )
            for position in range(lengths.max(initial=0))
        ]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, float]:
        """Compute the marginal of each (segment, type) pair and the log partition function from the log potentials."""
        segment_scores = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.zeros((2, self._ends.max(initial=-1) + 1))
        for nodes, _, incoming in self._places:
            forward[nodes + 1] = forward[nodes]
            np.logaddexp.at(
                forward,
                self._targets[incoming],
                forward[self._sources[incoming]] + segment_scores[incoming],
            )
        for nodes, outgoing, _ in reversed(self._places):
            backward[nodes] = backward[nodes + 1]
            np.logaddexp.at(
                backward,
                self._sources[outgoing],
                backward[self._targets[outgoing]] + segment_scores[outgoing],
            )
        context_scores = (
            forward[self._sources]
            + backward[self._targets]
            - forward[self._ends][self._owners]
        )
        return np.exp(scores + context_scores[:, None]), forward[self._ends].sum()


def viterbi_decode(candidates: Iterable[tuple[int, int, float, object]]) -> list:
    """Return the labels of the highest-scoring set of non-overlapping ``(start, stop, score, label)`` segments.

    Candidates must be sorted by ascending ``stop``. Ties are broken in favour of the earlier candidate.
    """
    best_scores, backpointers = [0.0], [None]
    for start, stop, score, label in candidates:
        while len(best_scores) <= stop:
            best_scores.append(best_scores[-1])
            backpointers.append(backpointers[-1])
        if best_scores[start] + score > best_scores[stop]:
            best_scores[stop], backpointers[stop] = best_scores[start] + score, (
                start,
                label,
            )
    labels, backpointer = [], backpointers[-1]
    while backpointer:
        labels.append(backpointer[1])
        backpointer = backpointers[backpointer[0]]
    return labels[::-1]
