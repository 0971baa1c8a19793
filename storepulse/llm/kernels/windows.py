"""Hash keys for item-sized word windows of items and texts, and verification of candidate matches.

Words are represented as 64-bit hashes, with 0 as padding for positions outside a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    mix,
    offsets_to_group_ids,
    concat_ranges,
)
from storepulse.llm.kernels.edit_distance import banded_alignments, hash_keys
from storepulse.llm.kernels.strings import (
    strings_to_bytes,
    split_normalized_words,
    word_digests,
)

# Longer items are split into several windows for lookup, then verified in full.
MAX_WINDOW_WORDS = 128
# N-gram sizes used to prefilter windows before they are embedded.
FILTER_SPANS = (3, 2, 4)

# Scripts written without spaces between words. All use at least three UTF-8 bytes per character.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Items whose lengths are within this factor share a window size.
_SIZE_RATIO = 1.25
_WALKS_PER_BATCH = 4
_MAX_WALKS = 1_024
_TRIALS = 1_000
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Sequences:
    """Flattened word hashes for a batch of texts, with per-text offsets."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sequences:
        """Tokenize, ignoring case and punctuation. Unspaced scripts get one token per character."""
        if strings_to_bytes(texts)[0].max(initial=0) >= 0xE0:
            texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        words, offsets = split_normalized_words(texts)
        return cls(word_digests(words), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(
        self, texts: np.ndarray, starts: np.ndarray | int, width: int
    ) -> np.ndarray:
        """Return a zero-padded window of `width` words at each text-relative start position."""
        low = self.bounds[texts, None]
        high = self.bounds[texts + 1, None]
        positions = low + np.reshape(starts, (-1, 1)) + np.arange(width)
        return self.words.take(positions, mode="clip") * (
            (positions >= low) & (positions < high)
        )

    def grams(self, span: int) -> np.ndarray:
        """Hash each `span`-word n-gram. Those that overrun their text get 0 and match no item."""
        padded = np.append(self.words, np.zeros(span, np.uint64))
        keys = mix(
            *(padded[offset:][: len(self.words)] for offset in range(span)), span
        )
        tail_lengths = np.minimum(self.lengths, span - 1)
        keys[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = 0
        return keys


@dataclass(frozen=True)
class KeyFilter:
    """Bitmap membership filter indexed by a key's leading bits. False positives are possible."""

    cells: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the filter."""
        bit_indices = (keys >> 59 - len(self.cells).bit_length()).view(np.int64)
        return (self.cells[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def allowed_edits(lengths: np.ndarray | int, edit_ratio: float) -> np.ndarray:
    """Return the maximum edit distance allowed for each item length."""
    return np.floor(lengths * edit_ratio + 1e-9).astype(np.int64)


def assign_size_classes(lengths: np.ndarray) -> np.ndarray:
    """Return the size class number for each length."""
    return (np.log(lengths) / np.log(_SIZE_RATIO)).astype(np.int64)


def split_into_windows(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into the fewest near-equal windows and return (item ids, starts, lengths)."""
    counts = -(-lengths // MAX_WINDOW_WORDS)
    item_ids = offsets_to_group_ids(lengths_to_offsets(counts))
    window_indices = concat_ranges(np.zeros_like(counts), counts)
    starts, ends = (
        lengths[item_ids] * (window_indices + side) // counts[item_ids]
        for side in (0, 1)
    )
    return item_ids, starts, ends - starts


@dataclass(frozen=True)
class SizeClass:
    """Hashing parameters for items of similar length, and the recall measured in calibration."""

    number: int
    width: int
    max_edits: int
    walks: int
    recall: float

    @classmethod
    @cache
    def calibrated(
        cls, number: int, edit_ratio: float, target_recall: float
    ) -> SizeClass:
        """Add walks until `target_recall` is met on synthetic copies with the maximum edits."""
        lengths = np.arange(1, MAX_WINDOW_WORDS + 1)
        lengths = lengths[assign_size_classes(lengths) == number]
        width = int(lengths[0])
        max_edits = int(allowed_edits(lengths[-1], edit_ratio))
        if not max_edits:
            return cls(number, width, 0, 0, 1.0)

        rng = np.random.default_rng(number)
        trial_lengths = rng.choice(lengths, _TRIALS)
        originals = rng.integers(1, 1 << 62, (_TRIALS, width + max_edits))
        originals *= np.arange(width + max_edits) < trial_lengths[:, None]
        copies = _apply_random_edits(
            originals, trial_lengths, allowed_edits(trial_lengths, edit_ratio), rng
        )
        # Aim two standard errors above the target to allow for sampling error.
        expected_misses = (1 - target_recall) * _TRIALS
        missed, num_walks = np.arange(_TRIALS), 0
        while len(missed) > max(expected_misses - 2 * np.sqrt(expected_misses), 0):
            if num_walks >= _MAX_WALKS:
                raise ValueError(
                    f"items of {width} words need fewer edits or a lower recall"
                )
            new_walks, num_walks = (
                range(num_walks, num_walks + _WALKS_PER_BATCH),
                num_walks + _WALKS_PER_BATCH,
            )
            original_keys, copy_keys = (
                hash_keys(rows[missed, :width], new_walks)
                for rows in (originals, copies)
            )
            missed = missed[~(original_keys == copy_keys).any(axis=0)]
        return cls(number, width, max_edits, num_walks, 1 - len(missed) / _TRIALS)

    def least_known(self, span: int) -> int:
        """Return the minimum intact n-grams in a matching window. An edit breaks at most `span`."""
        return self.width - span + 1 - span * self.max_edits

    def keys(
        self, sequences: Sequences, texts: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text ids, starts, keys), with one key per window and hash table.

        With no edits allowed, walks stay aligned, so a single table hashes the whole window.
        """
        for batch in _batch_slices(len(texts), self.width * max(self.walks, 1)):
            windows = sequences.windows(texts[batch], starts[batch], self.width)
            keys = (
                hash_keys(windows, range(self.walks))
                if self.walks
                else mix(*windows.T)[None]
            )
            locations = (
                np.tile(values[batch], len(keys)) for values in (texts, starts)
            )
            yield *locations, mix(keys.ravel(), self.width)


@dataclass(frozen=True)
class ProbeKeyGenerator:
    """Generates prefiltered lookup keys for texts. Its size doesn't scale with the item set.

    `runs` holds the items' short n-grams, `filed` the keys that items are indexed under, and
    `crowded` the keys of hot buckets that were split. `reach` is the length of the longest item in
    a hot bucket.
    """

    size_classes: list[SizeClass]
    runs: KeyFilter
    filed: KeyFilter
    crowded: KeyFilter
    reach: int

    def probes(
        self, sequences: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text ids, start positions, probe keys)."""
        offsets = sequences.bounds
        word_text_ids = offsets_to_group_ids(sequences.bounds)
        prefix_sums_by_span = {
            span: self._known_before(sequences, span) for span in FILTER_SPANS
        }
        hot_range_deltas = np.zeros(len(word_text_ids) + 1, np.int32)
        for size_class in self.size_classes:
            span, prefix_sums = next(iter(prefix_sums_by_span.items()))
            counts = (
                prefix_sums[max(size_class.width - span + 1, 0) :][: len(word_text_ids)]
                - prefix_sums[: len(word_text_ids)]
            )
            positions = np.flatnonzero(counts >= size_class.least_known(span))
            for span, prefix_sums in prefix_sums_by_span.items():
                ends = np.clip(
                    positions + size_class.width - span + 1,
                    positions,
                    offsets[word_text_ids[positions] + 1],
                )
                positions = positions[
                    prefix_sums[ends] - prefix_sums[positions]
                    >= size_class.least_known(span)
                ]
            texts = word_text_ids[positions]
            starts = positions - offsets[word_text_ids[positions]]
            for *locations, keys in size_class.keys(sequences, texts, starts):
                yield self._filed(*locations, keys)
                hot_texts, hot_starts = (
                    values[self.crowded.holds(keys)] for values in locations
                )
                for side in (-1, 1):
                    endpoints = np.clip(
                        offsets[hot_texts] + hot_starts + side * self.reach,
                        *offsets[[hot_texts, hot_texts + 1]],
                    )
                    np.add.at(hot_range_deltas, endpoints, np.int32(-side))
        if len(positions := np.flatnonzero(np.cumsum(hot_range_deltas))):
            texts = word_text_ids[positions]
            for span in (1, 2):
                yield self._filed(
                    texts, positions - offsets[texts], sequences.grams(span)[positions]
                )

    def _known_before(self, sequences: Sequences, span: int) -> np.ndarray:
        """Return exclusive prefix sums of item n-gram hits, padded one window past the end."""
        prefix_sums = lengths_to_offsets(self.runs.holds(sequences.grams(span))).astype(
            np.int32
        )
        return np.pad(prefix_sums, (0, MAX_WINDOW_WORDS), "edge")

    def _filed(
        self, texts: np.ndarray, starts: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        maybe_indexed = self.filed.holds(keys)
        return (
            texts[maybe_indexed],
            starts[maybe_indexed],
            keys[maybe_indexed].view(np.int64),
        )


def verify_candidates(
    sequences: Sequences,
    texts: np.ndarray,
    candidate_starts: np.ndarray,
    patterns: Sequences,
    item_ids: np.ndarray,
    edit_ratio: float,
) -> np.ndarray:
    """Verify candidates by aligning each full item against the text near its candidate start.

    Returns four rows: the indices of candidates within the edit limit, their edit distances, and
    the start and end word offsets of each match. A candidate start covers its own position plus
    one following position per allowed edit.
    """
    lengths = patterns.lengths[item_ids]
    matches = [np.zeros((4, 0), np.int64)]
    edit_limits = allowed_edits(lengths, edit_ratio)
    for max_edits in np.unique(edit_limits).tolist():
        group_indices = np.flatnonzero(edit_limits == max_edits)
        band_width = 5 * max_edits + 1
        max_length = lengths[group_indices].max()
        for batch in _batch_slices(len(group_indices), max_length + band_width):
            rows = group_indices[batch]
            starts = candidate_starts[rows] - 2 * max_edits
            text_windows = sequences.windows(
                texts[rows], starts, max_length + band_width - 1
            )
            item_windows = patterns.windows(item_ids[rows], 0, max_length)
            edits, *span = banded_alignments(
                item_windows, lengths[rows], text_windows, max_edits
            )
            span = np.clip(span + starts, 0, sequences.lengths[texts[rows]])
            matches.append(np.array([rows, edits, *span])[:, edits <= max_edits])
    return np.hstack(matches)


def _batch_slices(rows: int, cells_per_row: int) -> Iterator[slice]:
    batch_size = max(1, _CELLS_PER_BATCH // cells_per_row)
    return (slice(start, start + batch_size) for start in range(0, rows, batch_size))


def _apply_random_edits(
    rows: np.ndarray,
    lengths: np.ndarray,
    num_edits: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Apply `num_edits` random word insertions, deletions or substitutions to each row."""
    rows, positions = np.pad(rows, ((0, 0), (0, 1))), np.arange(rows.shape[1] + 1)
    for step in range(num_edits.max()):
        edit_pos = np.where(step < num_edits, rng.integers(lengths), len(positions))[
            :, None
        ]
        shift = rng.integers(-1, 2, edit_pos.shape)
        source = np.where(
            positions < edit_pos,
            positions,
            np.clip(positions + shift, 0, positions[-1]),
        )
        rows = np.take_along_axis(rows, source, axis=1) * (
            (positions != edit_pos) | (shift == 1)
        )
    return rows
