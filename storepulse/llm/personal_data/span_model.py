"""Training and span scoring for the semi-Markov CRF.

A span's score is the sum of a start score, an end score and a segment score. The start and end
scores account for the inside tokens through prefix sums, and each segment feature is bounded by the
maximum weight in its table. A few additions therefore give an upper bound for all spans starting at
a token, and only spans whose bound exceeds the pruning threshold are fully scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from random import Random

import numpy as np
import pyarrow as pa

from storepulse.llm.kernels.arrays import concat_ranges, accumulate_in_place
from storepulse.llm.kernels.semi_markov import (
    Segments,
    decode,
    pruning_threshold,
    posterior,
)
from storepulse.llm.personal_data.features import (
    DIGITS_FEATURE,
    LENGTH_FEATURE,
    MAX_TOKENS,
    PART_SLOTS,
    PROFILES,
    TOKEN_SLOTS,
    SEGMENT_FEATURES,
    SEGMENT_SLOTS,
    Tokens,
    size_slots,
)
from storepulse.llm.personal_data.patterns import KINDS, PiiSpan

Example = tuple[str, Sequence[PiiSpan]]

_BATCH_SIZE = 50
_LONG_EXAMPLE_CHARS = 4_096
# Small training sets run for multiple epochs to reach this many steps.
_MIN_STEPS = 200
_LEARNING_RATE = 0.35
# Training margin added to false positives' scores, because masking non-PII text destroys data.
_MARGIN = 2.0
# Penalise contexts seen this often in numeric rows but never at a span boundary of a given kind.
_COMMON_CONTEXT_THRESHOLD = 100
_NEGATIVE_CONTEXT_PENALTY = 12.0
_TOKENS_PER_CHUNK = 1 << 13
# Weights are quantised to multiples of this step, so their sums are exact in any order.
_WEIGHT_STEP = 2.0**-10


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF with token and segment weights by slot and kind, plus transition weights."""

    of_tokens: np.ndarray
    of_wholes: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> SpanModel:
        """Train with AdaGrad to maximise the conditional likelihood of the labelled segmentations.

        Inside-token weights are capped at zero, so a span can't gain score from length alone.
        """
        shapes = [
            (slots, len(KINDS)) for slots in (TOKEN_SLOTS, SEGMENT_SLOTS, len(KINDS))
        ]
        weights = [np.zeros(shape, np.float32) for shape in shapes]
        accumulators = [np.full(shape, 0.1, np.float32) for shape in shapes]
        model = cls(*weights)

        # Bucket lines by length, because forward-backward runs to the longest line in each batch.
        examples = sorted(
            (e for e in examples if e[0].strip()), key=lambda e: len(e[0]) // 64
        )
        short_examples = [
            example for example in examples if len(example[0]) < _LONG_EXAMPLE_CHARS
        ]
        batches = [
            short_examples[i : i + _BATCH_SIZE]
            for i in range(0, len(short_examples), _BATCH_SIZE)
        ]
        batches += [[example] for example in examples[len(short_examples) :]]
        negative_contexts = _find_negative_contexts(batches)
        batches *= -(-_MIN_STEPS // max(len(batches), 1))
        Random(0).shuffle(batches)
        for batch in batches:
            for table, sum_squares, (slots, gradient) in zip(
                weights, accumulators, model._gradients(batch)
            ):
                sum_squares[slots] += gradient**2
                table[slots] += _LEARNING_RATE * gradient / np.sqrt(sum_squares[slots])
            np.minimum(model.of_tokens[PART_SLOTS], 0, out=model.of_tokens[PART_SLOTS])
        model.of_tokens[negative_contexts] -= _NEGATIVE_CONTEXT_PENALTY
        return cls(*(np.rint(table / _WEIGHT_STEP) * _WEIGHT_STEP for table in weights))

    def entities(self, tokens: Tokens) -> list[tuple[int, int, int]]:
        """Decode the best segmentation and return (start token, end token, kind) per entity."""
        return decode(self.promising_spans(tokens), self.transitions)

    def all_spans(self, tokens: Tokens) -> Segments:
        """Score every candidate span without pruning."""
        first, length = _candidates(tokens)
        start_scores, end_scores = self._edge_terms(
            tokens, np.arange(len(tokens.start) - 2)
        )
        segment_scores = _sum_feature_weights(
            self.of_wholes, tokens.whole_features(first, length)
        )
        return Segments(
            first,
            length,
            start_scores[first] + end_scores[first + length - 1] + segment_scores,
        )

    def promising_spans(self, tokens: Tokens) -> Iterator[Segments]:
        """Yield the spans of `all_spans` in chunks, pruning those whose upper bound is too low."""
        num_tokens = len(tokens.start) - MAX_TOKENS - 1
        for offset in range(0, num_tokens, _TOKENS_PER_CHUNK):
            chunk = np.arange(
                offset, min(offset + _TOKENS_PER_CHUNK, num_tokens) + MAX_TOKENS - 1
            )
            start_scores, end_scores = self._edge_terms(tokens, chunk)
            first, last_offset = self._within_bound(
                tokens, chunk, start_scores, end_scores
            )
            segment_scores = _sum_feature_weights(
                self.of_wholes, tokens.whole_features(offset + first, last_offset + 1)
            )
            boundary_scores = start_scores.take(first, axis=0) + end_scores.take(
                first + last_offset, axis=0
            )
            yield Segments(
                offset + first, last_offset + 1, boundary_scores + segment_scores
            )

    def _within_bound(
        self,
        tokens: Tokens,
        chunk: np.ndarray,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk-relative start and length minus one of each span that survives pruning.

        Spans of each kind are extended token by token until no remaining end can beat the threshold.
        """
        profiles = tokens.profile[chunk]
        remaining = tokens.room[chunk]
        num_kinds = len(KINDS)
        max_end_scores = _rolling_reduce(
            np.maximum, np.pad(end_scores, ((0, MAX_TOKENS - 1), (0, 0)), "edge")
        )
        required_scores = pruning_threshold(self.transitions) - start_scores
        loose_bounds = self._ceilings.take(
            _rolling_reduce(np.bitwise_or, profiles), axis=0
        )
        end_thresholds = required_scores[: len(loose_bounds)] - loose_bounds
        flat_indices = np.flatnonzero(
            max_end_scores[: len(loose_bounds)] > end_thresholds
        )

        keep_mask = np.zeros((len(loose_bounds), MAX_TOKENS), bool)
        span_profiles = 0
        for last_offset in range(MAX_TOKENS):
            flat_indices = flat_indices[
                max_end_scores.take(flat_indices + last_offset * num_kinds)
                > end_thresholds.take(flat_indices)
            ]
            first = flat_indices // num_kinds
            span_profiles = (
                span_profiles | profiles[last_offset : last_offset + len(loose_bounds)]
            )
            bound_keys = (
                tokens.digit_counts(chunk[first], last_offset + 1) * PROFILES
                + span_profiles[first]
            )
            tight_bounds = self._sized_ceilings[last_offset].take(
                flat_indices + (bound_keys - first) * num_kinds
            )
            above_threshold = end_scores.take(
                flat_indices + last_offset * num_kinds
            ) + tight_bounds > required_scores.take(flat_indices)
            keep_mask[
                first[above_threshold & (last_offset < remaining[first])], last_offset
            ] = True
        return np.divmod(np.flatnonzero(keep_mask), MAX_TOKENS)

    @cached_property
    def _ceilings(self) -> np.ndarray:
        """Segment score upper bounds by profile and kind, covering all submasks of each profile."""
        tables = self.of_wholes.reshape(PROFILES, SEGMENT_FEATURES, -1, len(KINDS))
        bounds = tables.max(axis=2).sum(axis=1)
        profiles = np.arange(PROFILES)
        return np.array(
            [bounds[profiles & profile == profiles].max(axis=0) for profile in profiles]
        )

    @cached_property
    def _sized_ceilings(self) -> np.ndarray:
        """Segment score upper bounds by span length, digit count, profile and kind."""
        tables = self.of_wholes.reshape(PROFILES, SEGMENT_FEATURES, -1, len(KINDS))
        tables, (length_slots, digit_slots) = tables.transpose(1, 2, 0, 3), size_slots()
        other_bounds = np.delete(
            tables.max(axis=1), [LENGTH_FEATURE, DIGITS_FEATURE], axis=0
        ).sum(axis=0)
        size_bounds = tables[LENGTH_FEATURE][length_slots, None] + tables[
            DIGITS_FEATURE
        ][digit_slots].max(axis=1)
        return np.ascontiguousarray(size_bounds + other_bounds)

    def _edge_terms(
        self, tokens: Tokens, chunk: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span start and end scores for each token in a contiguous chunk."""
        start_scores, inside_scores, end_scores = (
            _sum_feature_weights(self.of_tokens, f)
            for f in tokens.token_features(chunk)
        )
        prefix_sums = np.cumsum(inside_scores, axis=0, dtype=np.float64)
        return start_scores + inside_scores - prefix_sums, end_scores + prefix_sums

    def _gradients(
        self, examples: Sequence[Example]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a batch's sparse gradient for each weight table as (slots, gradients)."""
        tokens = Tokens(pa.array([line for line, _ in examples], pa.string()))
        spans = self.all_spans(tokens)
        token_indices = np.arange(len(tokens.start) - 2)
        first = spans.first
        end = spans.first + spans.length
        labels = _label_candidates(tokens, examples, first, end)
        _, line_starts, sequence_ids = np.unique(tokens.line[first], True, True)
        scores = (spans.scores + _MARGIN * ~labels).astype(np.float32)
        line_segments = Segments(
            first - first[line_starts][sequence_ids], spans.length, scores
        )
        _, marginals, expected_transitions = posterior(
            line_segments, sequence_ids, self.transitions
        )
        errors = labels - marginals
        error_indices = np.unique(np.flatnonzero(np.abs(errors) > 1e-3) // len(KINDS))

        def sum_by_token(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(indices, v, len(token_indices)) for v in values.T]
            )

        start_errors, end_errors = (
            sum_by_token(boundary[error_indices], errors[error_indices])
            for boundary in (first, end - 1)
        )
        errors_by_role = (
            start_errors,
            np.cumsum(start_errors - end_errors, axis=0) + end_errors,
            end_errors,
        )
        features = zip(tokens.token_features(token_indices), errors_by_role)
        yield _sum_errors_by_slot(
            [
                (slots, role_errors)
                for role_slots, role_errors in features
                for slots in role_slots
            ]
        )
        segment_features = tokens.whole_features(
            first[error_indices], spans.length[error_indices]
        )
        yield _sum_errors_by_slot(
            [(slots, errors[error_indices]) for slots in segment_features]
        )
        positives = np.nonzero(labels)[0]
        observed_transitions = sum_by_token(
            end[positives], labels[positives]
        ).T @ sum_by_token(first[positives], labels[positives])
        yield np.arange(len(KINDS)), observed_transitions - expected_transitions


def _candidates(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    counts = np.minimum(tokens.room, MAX_TOKENS)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.ones_like(counts), counts
    )


def _find_negative_contexts(batches: Sequence[Sequence[Example]]) -> np.ndarray:
    """Return a (slot, kind) mask of contexts common in numeric rows but never at an entity boundary.

    Lowering their weights increases the likelihood, but AdaGrad stalls once training errors vanish,
    long before the weights are low enough for the upper bound to prune spans in numeric tables.
    """
    counts = np.zeros(TOKEN_SLOTS, np.int64)
    is_boundary = np.zeros((TOKEN_SLOTS, len(KINDS)), bool)
    for batch in batches:
        tokens = Tokens(pa.array([line for line, _ in batch], pa.string()))
        np.add.at(
            counts, np.concatenate(tokens.settings(tokens.in_rows_of_figures())), 1
        )
        first, length = _candidates(tokens)
        positives, kinds = np.nonzero(
            _label_candidates(tokens, batch, first, first + length)
        )
        is_boundary[tokens.settings(first[positives])[0], kinds] = True
        is_boundary[
            tokens.settings(first[positives] + length[positives] - 1)[1], kinds
        ] = True
    return (counts >= _COMMON_CONTEXT_THRESHOLD)[:, None] & ~is_boundary


def _label_candidates(
    tokens: Tokens, examples: Sequence[Example], first: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a boolean (candidate, kind) label matrix. Candidates must be sorted by position."""
    span_keys = tokens.start[first] << 32 | tokens.end[end - 1]
    labels = np.zeros((len(first), len(KINDS)), bool)
    for offset, (_, spans) in zip(tokens.origins.tolist(), examples):
        for span in spans:
            key = offset + span.start << 32 | offset + span.end
            low, high = np.searchsorted(span_keys, [key, key + 1])
            labels[low:high, KINDS.index(span.kind)] = True
    return labels


def _sum_feature_weights(
    weights: np.ndarray, features: Sequence[np.ndarray]
) -> np.ndarray:
    return sum(weights.take(slots, axis=0) for slots in features)


def _sum_errors_by_slot(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    slots, errors = map(np.concatenate, zip(*features))
    slots, inverse = np.unique(slots, return_inverse=True)
    return slots, np.column_stack(
        [np.bincount(inverse, kind_errors) for kind_errors in errors.T]
    )


def _rolling_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Reduce each sliding window of `MAX_TOKENS` values by repeatedly doubling the window width."""
    width = 1
    while step := min(width, MAX_TOKENS - width):
        values = ufunc(values[:-step], values[step:])
        width = width + step
    return values
