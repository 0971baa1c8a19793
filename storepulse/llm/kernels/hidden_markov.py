"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched in descending length order, so each time step is one matrix multiplication.
A sequence that exceeds the batch size is split into chunks, and both recursions carry their state
across chunk boundaries without approximation. This bounds the size of the state tables regardless
of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from storepulse.llm.kernels.arrays import lengths_to_offsets, offsets_to_group_ids, runs

_SYMBOLS_AT_A_TIME = 1 << 18
_SYMBOLS_IN_CACHE = 1 << 10

# (start offsets into the flat symbol array, lengths), with one entry per sequence in the batch.
_Chunk = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _TimeMajorBatch:
    """Sequences packed in time-major order: all symbols at step 0, then step 1, and so on."""

    symbols: np.ndarray
    lanes: np.ndarray
    steps: list[tuple[int, int]]

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> _TimeMajorBatch:
        step_offsets = lengths_to_offsets(
            len(lengths) - np.bincount(lengths).cumsum()[:-1]
        )
        time_steps = offsets_to_group_ids(step_offsets)
        sequence_ids = np.arange(step_offsets[-1]) - step_offsets[time_steps]
        packed_symbols = symbols[starts[sequence_ids] + time_steps].astype(np.intp)
        return cls(packed_symbols, sequence_ids, list(pairwise(step_offsets.tolist())))


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM probabilities or expected counts: `start[k]`, `transition[k, l]`, `emission[symbol, k]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each non-empty sequence's log10 likelihood, marginalized over all state paths."""
        log_likelihoods = np.zeros(len(offsets) - 1)
        for sequence_ids, chunks in _batch_sequences(offsets):
            prior = self.start[None]
            for chunk in chunks:
                batch = _TimeMajorBatch.of(symbols, *chunk)
                scales, prior = self._forward(batch, prior)[1:]
                log_likelihoods[sequence_ids] += np.bincount(
                    batch.lanes, np.log10(scales)
                )
        return log_likelihoods

    def add_expected_counts(
        self, counts: HiddenMarkov, symbols: np.ndarray, offsets: np.ndarray
    ) -> float:
        """Run the Baum-Welch E-step, updating `counts` in place. Return the log10 likelihood."""
        tables = (self.start, self.transition, self.emission)
        model = HiddenMarkov(*(table.astype(np.float32) for table in tables))
        log_likelihood = 0.0
        for _, chunks in _batch_sequences(offsets):
            # Checkpoint only each chunk's prior; forward values are recomputed in the backward pass.
            priors = [model.start[None]]
            for chunk in chunks[:-1]:
                priors.append(
                    model._forward(_TimeMajorBatch.of(symbols, *chunk), priors[-1])[2]
                )
            backward_message = priors[0][:0]
            for chunk, prior in zip(reversed(chunks), reversed(priors)):
                backward_message, chunk_log_likelihood = model._count(
                    counts, _TimeMajorBatch.of(symbols, *chunk), prior, backward_message
                )
                log_likelihood += chunk_log_likelihood
            counts.start[:] += (backward_message * self.start).sum(axis=0)
        return log_likelihood

    def _forward(
        self, batch: _TimeMajorBatch, prior: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized forward probabilities, scaling factors and next chunk's prior."""
        alpha = self.emission.take(batch.symbols, axis=0)
        scales = np.empty_like(alpha[:, :1])
        ones = np.ones_like(self.start[:, None])
        for start, end in batch.steps:
            alpha_t = alpha[start:end]
            alpha_t *= prior[: end - start]
            alpha_t /= alpha_t.dot(ones, out=scales[start:end])
            prior = alpha_t.dot(self.transition)
        return alpha, scales[:, 0], prior

    def _count(
        self,
        counts: HiddenMarkov,
        batch: _TimeMajorBatch,
        prior: np.ndarray,
        backward_message: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Accumulate expected transition and emission counts for one chunk.

        `backward_message` is the scaled probability of all symbols after the chunk, given the state
        at the first of them. Return the message at this chunk's start and the chunk's log10
        likelihood.
        """
        state_probs, scales, _ = self._forward(batch, prior)
        evidence = self.emission.take(batch.symbols, axis=0)
        evidence /= scales[:, None]
        transition_weights = np.zeros_like(counts.transition)
        transposed_transition = self.transition.T.copy()
        # Multiply by beta in place: `evidence` becomes backward messages, `state_probs` posteriors.
        for start, end in reversed(batch.steps):
            continuing = slice(start, start + len(backward_message))
            step_probs = state_probs[continuing]
            step_evidence = evidence[continuing]
            beta = backward_message.dot(transposed_transition)
            transition_weights += step_probs.T.dot(backward_message)
            step_evidence *= beta
            step_probs *= beta
            backward_message = evidence[start:end]
        counts.transition[:] += transition_weights * self.transition
        _scatter_add_rows(counts.emission, batch.symbols, state_probs)
        return backward_message.copy(), np.log10(scales).sum(dtype=np.float64)


def _batch_sequences(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, list[_Chunk]]]:
    """Yield (sequence IDs, chunks) per batch. Only single-sequence batches have multiple chunks."""
    lengths = np.diff(offsets)
    batch_size = _SYMBOLS_AT_A_TIME
    longest_first = np.argsort(-lengths, kind="stable")
    for run in runs(lengths_to_offsets(lengths[longest_first]), batch_size):
        sequence_ids = longest_first[run]
        chunk_starts = range(0, lengths[sequence_ids[0]], batch_size)
        yield sequence_ids, [
            (
                offsets[sequence_ids] + start,
                np.minimum(lengths[sequence_ids] - start, batch_size),
            )
            for start in chunk_starts
        ]


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add `rows` to a C-contiguous `table` at `row_indices`, in place.

    Inputs are flattened and cast because `np.add.at` is only fast on 1-D arrays of the same dtype.
    """
    flat_table = np.reshape(table, -1, copy=False)
    columns = np.arange(table.shape[1])
    for start in range(0, len(row_indices), _SYMBOLS_IN_CACHE):
        block = slice(start, start + _SYMBOLS_IN_CACHE)
        flat_indices = row_indices[block, None] * len(columns) + columns
        np.add.at(
            flat_table, flat_indices.ravel(), rows[block].astype(table.dtype).ravel()
        )
