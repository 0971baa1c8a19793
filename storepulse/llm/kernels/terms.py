"""Term-count vectors for texts and their projection into a latent space.

Each word contributes two terms: a spelling hash, which captures topic, and a word shape, which
captures style. A shape combines the classes of the first and last characters with a length class.
Words that repeat either of the previous two words share a dedicated shape term.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from storepulse.llm.kernels.arrays import offsets_to_group_ids
from storepulse.llm.kernels.strings import strings_to_bytes, hash_words, split_words

# Class 0 covers all other bytes, including lowercase and non-ASCII letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'`()[]{}",
    "-_/\\|",
    "#$%&*+<=>@^~",
)
_BYTE_TO_CHAR_CLASS = np.zeros(256, np.int64)
for _kind, _characters in enumerate(_CHAR_CLASSES, start=1):
    _BYTE_TO_CHAR_CLASS[list(_characters.encode())] = _kind

_LENGTH_CLASSES = (4, 8, 16)
_WORD_SHAPE_DIMS = (
    len(_CHAR_CLASSES) + 1,
    len(_CHAR_CLASSES) + 1,
    len(_LENGTH_CLASSES) + 1,
)
_REPEAT_TERM_ID = int(np.prod(_WORD_SHAPE_DIMS))
_NUM_SHAPE_TERMS = _REPEAT_TERM_ID + 1
_NUM_SPELLING_TERMS = 1536
_SPELLING_WEIGHT = 0.5

NUM_TERMS = _NUM_SHAPE_TERMS + _NUM_SPELLING_TERMS


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix with one row of `NUM_TERMS` counts per full text."""
    words, word_offsets = split_words(texts)
    data, offsets = strings_to_bytes(words)
    hashes = hash_words(words)
    text_ids = offsets_to_group_ids(word_offsets)
    is_repeat = np.zeros(len(words), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
    first = _BYTE_TO_CHAR_CLASS[data[offsets[:-1]]]
    last = _BYTE_TO_CHAR_CLASS[data[offsets[1:] - 1]]
    length_classes = sum(np.diff(offsets) >= threshold for threshold in _LENGTH_CLASSES)
    shape_ids = np.where(
        is_repeat,
        _REPEAT_TERM_ID,
        np.ravel_multi_index((first, last, length_classes), _WORD_SHAPE_DIMS),
    )
    spelling_ids = _NUM_SHAPE_TERMS + (hashes % _NUM_SPELLING_TERMS).astype(np.int64)
    flat_indices = (text_ids * NUM_TERMS + [shape_ids, spelling_ids]).ravel()
    return (
        np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS)
        .astype(np.float32)
        .reshape(-1, NUM_TERMS)
    )


@dataclass(frozen=True)
class LatentSpace:
    """Latent semantic analysis: projects weighted term vectors onto the top singular vectors."""

    term_weights: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, counts: np.ndarray, term_weights: np.ndarray, dimensions: int
    ) -> LatentSpace:
        """Fit a truncated SVD by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
        matrix = _apply_term_weights(counts, term_weights.astype(np.float32))
        basis = np.random.default_rng(0).standard_normal(
            (NUM_TERMS, 2 * dimensions), np.float32
        )
        for _ in range(3):
            basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
        components = np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions]
        return cls(term_weights, (basis @ components.T).astype(np.float64))

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Project term counts to unit vectors. A text with no words maps to the zero vector."""
        return _normalize_rows(
            _apply_term_weights(counts, self.term_weights) @ self.directions
        )


def _apply_term_weights(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * term_weights
    _normalize_rows(weighted[:, :_NUM_SHAPE_TERMS])
    _normalize_rows(weighted[:, _NUM_SHAPE_TERMS:], _SPELLING_WEIGHT)
    return weighted


def _normalize_rows(matrix: np.ndarray, target_norm: float = 1.0) -> np.ndarray:
    """Scale each row in place to the given L2 norm."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix *= (target_norm / np.maximum(norms, 1e-6))[:, None]
    return matrix
