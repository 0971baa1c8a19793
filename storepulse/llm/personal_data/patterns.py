"""Rule-based PII detection using regex patterns and validators, independent of the model.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded
entirely. Every pattern runs in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from storepulse.llm.kernels.arrays import lengths_to_offsets

KINDS = ("email", "ip", "card", "phone", "secret", "ssn", "name", "address")

# Luhn checksum values for the doubled digits (every second digit from the right).
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_DIGITS = b"0123456789"
_NOT_DIGITS = bytes(range(256)).translate(None, _DIGITS)
_AS_VALUES, _AS_DOUBLED = (
    bytes.maketrans(_DIGITS, bytes(values)) for values in (range(10), LUHN_DOUBLED)
)


class PiiSpan(NamedTuple):
    """A PII span with code point offsets (`end` is exclusive) and an entity type from `KINDS`."""

    start: int
    end: int
    kind: str


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return text.encode().translate(None, _NOT_DIGITS).decode()


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    encoded = digits.encode()
    return sum(
        encoded[::-2].translate(_AS_VALUES) + encoded[-2::-2].translate(_AS_DOUBLED)
    )


def _is_email(match: str) -> bool:
    return "@" in match


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    return (
        14 <= len(digits := extract_digits(match)) <= 19
        and luhn_checksum(digits) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15


# The email pattern also consumes runs with no domain, and the IP pattern only matches from the start
# of a digit run. Otherwise a long run would be rescanned from every position.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9]){13,}"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
_REQUIRED_CHARS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

PATTERN_KINDS = tuple(_PATTERNS)

# Every valid match also matches this prefilter, which Arrow evaluates much faster than Python.
_PREFILTER_REGEX = (
    r"@|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){13}|\+[0-9][ ().0-9-]{9}"
)


def find_pattern_spans(text: str) -> Iterator[PiiSpan]:
    """Yield spans of emails, IPv4 addresses, valid card numbers and international phone numbers."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        for match in pattern.finditer(text) if _REQUIRED_CHARS[kind] in text else ():
            if is_valid(match[0]):
                yield PiiSpan(*match.span(), kind)


def find_pattern_spans_batch(texts: pa.Array) -> Iterator[tuple[int, PiiSpan]]:
    """Run `find_pattern_spans` on a batch and yield (row index, span). Spans never cross lines."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    rows = pc.list_parent_indices(split).to_numpy()
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_offsets = starts[:-1] - starts[split.offsets.to_numpy()[rows]]
    for line_index in pc.indices_nonzero(
        pc.match_substring_regex(lines, _PREFILTER_REGEX)
    ).to_pylist():
        offset = int(line_offsets[line_index])
        for start, end, kind in find_pattern_spans(lines[line_index].as_py()):
            yield int(rows[line_index]), PiiSpan(offset + start, offset + end, kind)
