"""Quantized HMM emission parameters for vocabularies too large to fit in a single task.

Each word is represented by its count and its shares, the fraction of its occurrences assigned to
each state. A share is quantized to one byte: the negative log2 of its ratio to the word's largest
share, in steps of 1/16. The quantized shares define the model, so emission probabilities sum to 1
and likelihoods are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from numpy.typing import DTypeLike

from storepulse.llm.kernels.hidden_markov import HiddenMarkov

SMOOTHING = 0.5

_STEPS_PER_OCTAVE = 16
_QUANTIZATION_LEVELS = 2.0 ** (-np.arange(256) / _STEPS_PER_OCTAVE)
# Pseudocount added to each word, split across states in proportion to the overall state totals.
_PRIOR_COUNT = 2.0
_INITIAL_SELF_TRANSITION_PROB = 0.9


def encode(weights: np.ndarray) -> np.ndarray:
    """Quantize each word's row of non-negative weights to one byte per state."""
    ratios = np.maximum(
        weights / weights.max(axis=1, keepdims=True),
        _QUANTIZATION_LEVELS[-1],
        dtype=np.float32,
    )
    return np.rint(-_STEPS_PER_OCTAVE * np.log2(ratios)).astype(np.uint8)


def decode(
    shares: np.ndarray, totals: np.ndarray, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """Distribute each word's total across states according to its quantized shares."""
    weights = _QUANTIZATION_LEVELS.astype(dtype)[shares]
    weights *= (totals / weights.dot(np.ones(shares.shape[1], dtype))).astype(dtype)[
        :, None
    ]
    return weights


@dataclass(frozen=True)
class ChainParameters:
    """HMM parameters whose size is independent of the vocabulary.

    `masses` holds the total smoothed word count for each state. `unknown` is the emission
    probability of an out-of-vocabulary word, which is the same in every state.
    """

    start: np.ndarray
    transition: np.ndarray
    masses: np.ndarray
    unknown: float

    @classmethod
    def initial(cls, masses: np.ndarray) -> ChainParameters:
        """Initialize with a uniform start distribution and a high self-transition probability."""
        num_states = len(masses)
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        unknown_prob = SMOOTHING / (masses.sum() + SMOOTHING)
        return cls(
            np.full(num_states, 1 / num_states), transition, masses, unknown_prob
        )

    @property
    def states(self) -> int:
        """The number of hidden states."""
        return len(self.start)

    def over(
        self, counts: np.ndarray, shares: np.ndarray, dtype: DTypeLike
    ) -> HiddenMarkov:
        """Build an HMM for the given words, treating zero-count words as out-of-vocabulary."""
        emission = decode(shares, counts + SMOOTHING, dtype)
        emission *= (
            (1 - self.unknown) / np.where(self.masses > 0, self.masses, 1)
        ).astype(dtype)
        emission[counts == 0] = self.unknown
        return HiddenMarkov(self.start, self.transition, emission)

    def smoothed_shares(self, expected_counts: np.ndarray) -> np.ndarray:
        """Compute smoothed, quantized shares from expected word counts per state (M-step)."""
        return encode(expected_counts + _PRIOR_COUNT * self.masses / self.masses.sum())

    def maximised(
        self, start: np.ndarray, transition: np.ndarray, masses: np.ndarray
    ) -> ChainParameters:
        """Re-estimate the chain parameters (M-step), smoothed so no text has zero probability."""
        start = start + SMOOTHING
        transition = transition + SMOOTHING
        transition /= transition.sum(axis=1, keepdims=True)
        return replace(
            self, start=start / start.sum(), transition=transition, masses=masses
        )
