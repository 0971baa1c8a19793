"""Inference for semi-Markov conditional random fields (Sarawagi and Cohen, 2004).

A segmentation splits a sequence into entities and single outside (O) tokens. Outside tokens score
0, and each entity contributes its segment's score for its label. An entity that directly follows
another also contributes `transitions[prev_label, label]`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_LOG_ZERO = -1e9


@dataclass(frozen=True)
class Segments:
    """Candidate entity spans, each with a start token, a length in tokens and per-label scores."""

    first: np.ndarray
    length: np.ndarray
    scores: np.ndarray


def pruning_threshold(transitions: np.ndarray) -> float:
    """Return the score at or below which a segment cannot outscore outside tokens in any context."""
    return -2 * max(float(transitions.max()), 0)


def posterior(
    segments: Segments, sequence_ids: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run forward-backward over all segmentations of a batch of sequences.

    Return each sequence's log partition function, the marginal probability of each candidate and
    label, and the expected count of each transition.
    """
    starts, lengths = segments.first, segments.length
    num_tokens = (starts + lengths).max()
    max_length = lengths.max()
    num_sequences = sequence_ids.max() + 1
    # Label 0 is an outside token. Tables are indexed [token, (length - 1,) sequence, label].
    padded_transitions = np.pad(transitions, (1, 0))
    scores = np.full(
        (num_tokens, max_length, num_sequences, len(padded_transitions)),
        _LOG_ZERO,
        segments.scores.dtype,
    )
    scores[:, 0, :, 0] = 0
    scores[starts, lengths - 1, sequence_ids, 1:] = segments.scores

    alpha_end, alpha_start, beta_start, beta_end = np.zeros(
        (4, num_tokens + 1, num_sequences, len(padded_transitions)), scores.dtype
    )
    alpha_end[0, :, 1:] = _LOG_ZERO
    for pos in range(1, num_tokens + 1):
        lookback = np.arange(min(pos, max_length))
        alpha_end[pos] = _logsumexp(
            alpha_start[pos - 1 - lookback] + scores[pos - 1 - lookback, lookback]
        )
        alpha_start[pos] = _log_matmul(alpha_end[pos], padded_transitions)
    for pos in reversed(range(num_tokens)):
        next_betas = beta_end[pos + 1 : pos + 1 + max_length]
        beta_start[pos] = _logsumexp(scores[pos, : len(next_betas)] + next_betas)
        beta_end[pos] = _log_matmul(beta_start[pos], padded_transitions.T)

    log_partition = _logsumexp(alpha_end[num_tokens].T)
    context_scores = (
        alpha_start[starts, sequence_ids, 1:]
        + beta_end[starts + lengths, sequence_ids, 1:]
    )
    pair_scores = (
        alpha_end[:-1, :, 1:, None] + transitions + beta_start[:-1, :, None, 1:]
    )
    expected_transitions = _clipped_exp(pair_scores - log_partition[:, None, None]).sum(
        axis=(0, 1)
    )
    return (
        log_partition,
        _clipped_exp(
            segments.scores + context_scores - log_partition[sequence_ids, None]
        ),
        expected_transitions,
    )


def decode(
    blocks: Iterable[Segments], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (start, end, label) for each entity in the highest-scoring segmentation.

    Uses Viterbi decoding after pruning candidates at or below `pruning_threshold`. Ties are broken
    in favour of outside tokens, then the earliest end, the earliest start and the lowest label.
    """
    candidates_by_start = defaultdict(list)
    for segments in blocks:
        rows, labels = np.nonzero(segments.scores > pruning_threshold(transitions))
        columns = (
            segments.first[rows],
            segments.length[rows],
            labels,
            segments.scores[rows, labels],
        )
        for start, length, label, score in zip(
            *(column.tolist() for column in columns)
        ):
            candidates_by_start[start].append((start + length, label, score))

    # A path is a (score, linked list of entities) pair. `outside_path` ends in an outside token.
    outside_path = (0.0, ())
    paths_by_end = defaultdict(dict)
    ends = {
        end for candidates in candidates_by_start.values() for end, _, _ in candidates
    }
    for pos in sorted(candidates_by_start.keys() | ends):
        incoming_paths = paths_by_end.pop(pos, {})
        for end, label, score in candidates_by_start.get(pos, ()):
            adjacent_paths = [
                (s + transitions[prev_label, label], path)
                for prev_label, (s, path) in incoming_paths.items()
            ]
            prefix_score, path = max([outside_path, *adjacent_paths], key=_score)
            extended_path = (prefix_score + score, ((pos, end, label), path))
            paths_by_end[end][label] = max(
                paths_by_end[end].get(label, extended_path), extended_path, key=_score
            )
        outside_path = max([outside_path, *incoming_paths.values()], key=_score)

    entities, path = [], outside_path[1]
    while path:
        entity, path = path
        entities.append(entity)
    return entities[::-1]


def _score(path: tuple) -> float:
    return path[0]


def _clipped_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate with inputs clipped from below to avoid underflow, which is slow."""
    return np.exp(np.maximum(log_values, -50))


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    max_values = log_values.max(axis=0)
    return np.log(_clipped_exp(log_values - max_values).sum(axis=0)) + max_values


def _log_matmul(log_values: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    max_values = log_values.max(axis=1, keepdims=True)
    return (
        np.log(_clipped_exp(log_values - max_values) @ np.exp(transitions)) + max_values
    )
