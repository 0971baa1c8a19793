"""Paragraph splitting and word n-gram feature extraction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storepulse.llm.kernels.arrays import offsets_to_group_ids
from storepulse.llm.kernels.strings import (
    strings_to_bytes,
    split_normalized_words,
    bytes_to_strings,
    lookup_word_ids,
)

_MAX_LINE_WIDTH = 132


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into contiguous paragraphs, and return them with each text's paragraph offsets.

    Wrapped lines are joined. A line continues the previous one if both contain words and either it
    starts with a lowercase letter (after any comment markers), or the previous line ends
    mid-sentence and has at most `_MAX_LINE_WIDTH` characters.
    """
    data, text_offsets = strings_to_bytes(texts)
    offsets = np.union1d(np.flatnonzero(data == 0x0A) + 1, text_offsets)
    lines = bytes_to_strings(data, offsets)
    starts_lowercase, has_words, ends_sentence = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (r"^[ \t#*/;%-]*\p{Ll}", r"[\pL\pN]", r"[.!?。][^\pL\pN]*$")
    )
    is_wrapped = ~ends_sentence & (pc.utf8_length(lines).to_numpy() <= _MAX_LINE_WIDTH)
    is_continuation = (
        np.roll(has_words, 1) & has_words & (starts_lowercase | np.roll(is_wrapped, 1))
    )
    starts = offsets[:-1][~is_continuation]
    offsets = np.union1d(starts, text_offsets)
    return bytes_to_strings(data, offsets), np.searchsorted(offsets, text_offsets)


def tokenize_notices(paragraphs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split paragraphs into normalized words, replacing "licence" with "license"."""
    return split_normalized_words(pc.replace_substring(paragraphs, "icence", "icense"))


@dataclass(frozen=True)
class NGramVocabulary:
    """A vocabulary of unigrams and sorted bigram codes. Feature indices follow that order."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, paragraphs: pa.Array, min_count: int = 2) -> NGramVocabulary:
        """Build a vocabulary of unigrams and bigrams found in at least `min_count` paragraphs."""
        words, offsets = tokenize_notices(paragraphs)
        paragraph_ids = offsets_to_group_ids(offsets)
        encoded = words.dictionary_encode()
        unigrams = encoded.dictionary.take(
            _common(encoded.indices.to_numpy(), paragraph_ids, min_count)
        )
        positions, codes = _encode_bigrams(
            lookup_word_ids(words, unigrams), paragraph_ids, len(unigrams)
        )
        return cls(unigrams, _common(codes, paragraph_ids[positions], min_count))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's sorted, distinct feature indices as a flat array and offsets."""
        words, offsets = tokenize_notices(paragraphs)
        word_ids = lookup_word_ids(words, self.words)
        paragraph_ids = offsets_to_group_ids(offsets)
        unigram_positions = np.flatnonzero(word_ids)
        bigram_positions, codes = _encode_bigrams(
            word_ids, paragraph_ids, len(self.words)
        )
        bigram_ids = np.searchsorted(self.pairs, codes)
        is_known = np.append(self.pairs, -1)[bigram_ids] == codes
        packed_keys = np.sort(
            np.append(
                paragraph_ids[unigram_positions],
                paragraph_ids[bigram_positions[is_known]],
            )
            << 32
            | np.append(
                word_ids[unigram_positions] - 1, len(self.words) + bigram_ids[is_known]
            )
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        return packed_keys & 0xFFFFFFFF, np.searchsorted(
            packed_keys >> 32, np.arange(len(offsets))
        )


def _encode_bigrams(
    word_ids: np.ndarray, paragraph_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(
        (word_ids[:-1] > 0)
        & (word_ids[1:] > 0)
        & (paragraph_ids[:-1] == paragraph_ids[1:])
    )
    return (
        positions,
        word_ids[positions].astype(np.int64) * (vocab_size + 1)
        + word_ids[positions + 1],
    )


def _common(
    values: np.ndarray, paragraph_ids: np.ndarray, min_count: int
) -> np.ndarray:
    distinct, value_ids = np.unique(values, return_inverse=True)
    return distinct[
        np.bincount(np.unique(value_ids << 32 | paragraph_ids) >> 32) >= min_count
    ]
