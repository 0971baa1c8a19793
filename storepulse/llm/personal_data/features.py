"""Vectorised tokenisation and span feature extraction, with no Python object per token or feature.

A token is an alphanumeric run, a run of uncased letters, a newline, or any other non-whitespace
character. Every sequence of up to `MAX_TOKENS` tokens within a line is a candidate span. A span has
start features for its first token, inside features for every token, end features for its last
token, and segment-level features. Each feature is hashed to a slot in the model's weight tables.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    mix,
    offsets_to_group_ids,
    accumulate_in_place,
)
from storepulse.llm.kernels.strings import strings_to_bytes, span_digests
from storepulse.llm.personal_data.lexicon import GIVEN_NAMES, STREETS, TITLES
from storepulse.llm.personal_data.patterns import LUHN_DOUBLED

MAX_TOKENS = 16

# A span's profile is a bitmask: has a digit, has an at sign or opening bracket, has a capital. Each
# profile gets its own weight table per segment feature, which keeps the score upper bounds tight.
PROFILES = 8
SEGMENT_FEATURES = 8
# Indices of the two size features: token count, and digit count with checksum validity.
LENGTH_FEATURE, DIGITS_FEATURE = 0, 5
_MIN_CARD_DIGITS = 13
_MAX_DIGITS = 20
_SEGMENT_BITS = 12
SEGMENT_SLOTS = PROFILES * SEGMENT_FEATURES << _SEGMENT_BITS
# Start, inside and end features each have their own slot range. These are followed by two dedicated
# slots per token context: one for span starts and one for span ends.
_TOKEN_BITS = 17
_CONTEXT_SLOTS = 1 << 15
TOKEN_SLOTS = (3 << _TOKEN_BITS) + 2 * _CONTEXT_SLOTS
PART_SLOTS = slice(1 << _TOKEN_BITS, 2 << _TOKEN_BITS)

_CharClass = IntEnum(
    "_Sort",
    "LOWER UPPER DIGIT CAPITAL MIXED LONG UNCASED AT OPEN CLOSE DOT DASH PLUS COLON UNDERSCORE "
    "OTHER BREAK SPACE",
    start=0,
)
_PUNCTUATION_CLASSES = {
    "@": "AT",
    "([": "OPEN",
    ")]": "CLOSE",
    ".": "DOT",
    "-": "DASH",
    "+": "PLUS",
}
_PUNCTUATION_CLASSES |= {":": "COLON", "_": "UNDERSCORE", "\n": "BREAK"}
_LONG_TOKEN_CHARS = 16


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to case-folded byte."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    char_classes = np.full(len(code_points), _CharClass.OTHER, np.uint8)
    char_classes[np.strings.isalnum(characters)] = _CharClass.UNCASED
    char_classes[np.strings.islower(characters)] = _CharClass.LOWER
    char_classes[is_upper := np.strings.isupper(characters)] = _CharClass.UPPER
    char_classes[np.strings.isspace(characters)] = _CharClass.SPACE
    char_classes[ord("0") : ord("9") + 1] = _CharClass.DIGIT
    for symbols, name in _PUNCTUATION_CLASSES.items():
        char_classes[list(map(ord, symbols))] = _CharClass[name]
    code_points[is_upper] = [
        ord(character.lower()[0]) for character in characters[is_upper]
    ]
    return char_classes, np.where(
        code_points < 128, code_points, 128 + code_points % 127
    ).astype(np.uint8)


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their category IDs, which start at 2."""
    categories = {
        word: n
        for n, words in enumerate((TITLES, GIVEN_NAMES, STREETS), 2)
        for word in words
    }
    folded = _build_char_tables()[1][list(map(ord, "".join(categories)))]
    offsets = lengths_to_offsets([*map(len, categories)])
    digests = span_digests(folded, offsets[:-1], np.diff(offsets))
    return np.sort(digests), np.array(list(categories.values()))[np.argsort(digests)]


class Tokens:
    """A batch of texts tokenised as one sequence, with a newline before and after each text.

    `start` and `end` are code point offsets into that sequence; `origins` holds each text's offset.
    """

    def __init__(self, texts: pa.Array):
        self.origins = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        joined = (
            "\n"
            + strings_to_bytes(terminated)[0].tobytes().decode()
            + "\n" * MAX_TOKENS
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        char_classes, folded = (
            table.take(code_points) for table in _build_char_tables()
        )

        run_classes = np.maximum(char_classes, np.uint8(_CharClass.DIGIT))
        is_boundary = (run_classes[1:] != run_classes[:-1]) | (
            run_classes[1:] > _CharClass.UNCASED
        )
        boundaries = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        non_space = np.flatnonzero(char_classes[boundaries[:-1]] != _CharClass.SPACE)
        self.start = boundaries[non_space]
        self.end = boundaries[non_space + 1]
        self._word = span_digests(folded, self.start, self.end - self.start)
        self._spaced = self.start > np.roll(self.end, 1)

        digit_positions = np.flatnonzero(char_classes == _CharClass.DIGIT)
        self._digits_before = lengths_to_offsets(self._counts(digit_positions))
        self._digits = np.append(code_points[digit_positions] - ord("0"), 0)
        is_odd = np.arange(len(digit_positions) + 1) % 2
        doubled = np.take(LUHN_DOUBLED, self._digits)
        prefix_sums = [
            lengths_to_offsets(np.where(is_odd == parity, doubled, self._digits))
            for parity in (0, 1)
        ]
        self._luhn_before = np.array(prefix_sums)
        self._describe(char_classes, folded)

    def _counts(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the character `positions` fall within each token."""
        return np.bincount(
            np.searchsorted(self.end, positions, "right"), minlength=len(self.start)
        )

    def _describe(self, char_classes: np.ndarray, folded: np.ndarray) -> None:
        length = self.end - self.start
        num_digits = np.diff(self._digits_before)
        token_class = char_classes[self.start]
        token_class[
            (token_class == _CharClass.UPPER)
            & (char_classes[self.end - 1] == _CharClass.LOWER)
        ] = _CharClass.CAPITAL
        is_mixed = (0 < num_digits) & (num_digits < length)
        token_class[is_mixed] = np.where(
            length[is_mixed] < _LONG_TOKEN_CHARS, _CharClass.MIXED, _CharClass.LONG
        )
        self._sort = token_class.astype(np.int64)
        # Shape is the token class plus a symbol, digit count, lexicon ID or single-letter flag.
        detail = np.where(
            token_class == _CharClass.DIGIT, np.minimum(length, 20), length == 1
        )
        capitalised, (digests, categories) = (
            np.flatnonzero(token_class == _CharClass.CAPITAL),
            _build_lexicon(),
        )
        entries = np.searchsorted(digests, self._word[capitalised]) % len(digests)
        detail[capitalised] = categories[entries] * (
            digests[entries] == self._word[capitalised]
        )
        self._shape = (
            np.where(token_class == _CharClass.OTHER, folded[self.start], detail) << 5
            | token_class
        )

        has_at = (token_class == _CharClass.AT) | (token_class == _CharClass.OPEN)
        has_capital = (token_class == _CharClass.CAPITAL) | (
            token_class == _CharClass.UPPER
        )
        self.profile = ((num_digits > 0) | has_at << 1 | has_capital << 2).astype(
            np.uint8
        )

        indices = np.arange(len(token_class))
        is_break = token_class == _CharClass.BREAK
        self.line = np.cumsum(is_break)
        # Number of tokens remaining in the line, including the current token.
        self.room = np.flatnonzero(is_break)[self.line - is_break] - indices
        is_word_or_break = (token_class <= _CharClass.UNCASED) | is_break
        word_indices = np.flatnonzero(is_word_or_break)
        word_ranks = np.cumsum(is_word_or_break)
        self._word_before = np.where(
            is_break, indices, word_indices[word_ranks - is_word_or_break - 1]
        )
        self._word_after = word_indices.take(word_ranks, mode="clip")

    def in_rows_of_figures(self) -> np.ndarray:
        """Return the indices of tokens on lines that contain only numbers and punctuation."""
        is_word = (self._sort <= _CharClass.UNCASED) & (self._sort != _CharClass.DIGIT)
        return np.flatnonzero(
            (np.bincount(self.line, is_word)[self.line] == 0) & (self.room > 0)
        )

    def settings(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end context slots, based on each token's class and its neighbours."""
        left = self._sort[indices - 1] << 1 | self._spaced[indices]
        right = self._sort[indices + 1] << 1 | self._spaced[indices + 1]
        context = left * 2 * len(_CharClass) + right
        slots = (3 << _TOKEN_BITS) + context * len(_CharClass) + self._sort[indices]
        return slots, slots + _CONTEXT_SLOTS

    def token_features(self, indices: np.ndarray) -> tuple[list[np.ndarray], ...]:
        """Return the start, inside and end feature slots for the tokens at `indices`."""
        token_class = self._sort[indices]
        shape = self._shape[indices]
        word = self._word[indices]
        left = self._shape[indices - 1] << 1 | self._spaced[indices]
        right = self._shape[indices + 1] << 1 | self._spaced[indices + 1]
        left2 = self._shape[indices - 2] << 1 | self._spaced[indices - 1]
        right2 = self._shape[indices + 2] << 1 | self._spaced[indices + 2]
        left2[self.room[indices - 1] == 0] = right2[self.room[indices + 1] == 0] = 0
        # The words just before a span often indicate its entity type.
        prev_index = self._word_before[indices]
        prev_word = self._word[prev_index]
        prev_word2 = self._word[self._word_before[prev_index]]
        start_features = [
            0 * token_class,
            token_class,
            shape,
            word,
            left << 5 | token_class,
            left << 14 | left2,
        ]
        start_features += [
            right << 14 | shape,
            prev_word,
            prev_word2,
            prev_word + 3 * prev_word2,
        ]
        inside_features = [
            token_class << 1 | self._spaced[indices],
            left << 14 | shape,
            right << 14 | shape,
        ]
        end_features = [
            token_class,
            shape,
            word,
            right << 5 | token_class,
            right << 14 | right2,
        ]
        end_features += [self._word[self._word_after[indices]]]
        start_features, inside_features, end_features = (
            [
                role << _TOKEN_BITS | _hash_to_slots(f, n, _TOKEN_BITS)
                for n, f in enumerate(features)
            ]
            for role, features in enumerate(
                (start_features, inside_features, end_features)
            )
        )
        start_context, end_context = self.settings(indices)
        return (
            [*start_features, start_context],
            inside_features,
            [*end_features, end_context],
        )

    def digit_counts(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Count the digits in each span, capped at one more than the longest card number."""
        counts = self._digits_before[first + length] - self._digits_before[first]
        return np.minimum(counts, _MAX_DIGITS)

    def whole_features(self, first: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
        """Return the segment-level feature slots of each span: shape, digits and Luhn checksum."""
        run_offsets = find_run_offsets(first)
        starts = first[run_offsets[:-1]]
        windows = starts + np.arange(length.max(initial=1))[:, None]
        flat_indices = (length - 1) * len(starts) + offsets_to_group_ids(run_offsets)
        has_space = self._spaced[windows] & (windows > starts)
        positional_shapes = (
            (self._shape[windows] << 1 | has_space) * MAX_TOKENS + windows - starts
        )
        shapes = (
            accumulate_in_place(np.add, mix(positional_shapes))
            .take(flat_indices)
            .view(np.int64)
        )
        class_mask = accumulate_in_place(np.bitwise_or, 1 << self._sort[windows]).take(
            flat_indices
        )
        profile = (
            accumulate_in_place(np.bitwise_or, self.profile[windows])
            .take(flat_indices)
            .astype(np.int64)
        )
        num_spaces = np.minimum(
            accumulate_in_place(np.add, has_space.astype(np.int64)).take(flat_indices),
            5,
        )

        low = self._digits_before[first]
        high = self._digits_before[first + length]
        checksum = self._luhn_before[high % 2, high] - self._luhn_before[high % 2, low]
        num_digits = self.digit_counts(first, length)
        is_valid = (num_digits >= _MIN_CARD_DIGITS) & (checksum % 10 == 0)
        leading_digit = np.where(num_digits > 0, self._digits[low], 10)
        features = [
            length,
            shapes,
            class_mask,
            class_mask << 3 | num_spaces,
            class_mask << 5 | num_digits,
        ]
        features += [
            num_digits << 1 | is_valid,
            shapes + is_valid,
            shapes + leading_digit,
        ]
        return [
            profile * SEGMENT_FEATURES + n << _SEGMENT_BITS
            | _hash_to_slots(values, n, _SEGMENT_BITS)
            for n, values in enumerate(features)
        ]


def size_slots() -> tuple[np.ndarray, np.ndarray]:
    """Return table-relative slots: one per span length and two per digit count (Luhn fail/pass)."""
    digit_counts = np.arange(_MAX_DIGITS + 1)
    digit_features = np.column_stack(
        [digit_counts << 1, digit_counts << 1 | (digit_counts >= _MIN_CARD_DIGITS)]
    )
    length_slots = _hash_to_slots(
        np.arange(1, MAX_TOKENS + 1), LENGTH_FEATURE, _SEGMENT_BITS
    )
    return length_slots, _hash_to_slots(digit_features, DIGITS_FEATURE, _SEGMENT_BITS)


def _hash_to_slots(values: np.ndarray, feature_index: int, bits: int) -> np.ndarray:
    offset, factor = mix(np.array([0, 1]), feature_index, 0) | np.uint64(1)
    return ((values.view(np.uint64) + offset) * factor >> 64 - bits).view(np.int64)
