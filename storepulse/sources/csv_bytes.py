"""Vectorized CSV parsing of Arrow batches, using the `csv_text` rules without regexes or row loops.

Only runs of consecutive quotes change the quoting state. An even-length run leaves it unchanged.
An odd-length run closes an open quoted field, or otherwise opens one if it is at a field's start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _CR = b'",\r'


def find_record_ends(lines: pa.Array, starts_in_quotes: bool) -> np.ndarray:
    """Return the exclusive end line index of each record that ends within `lines`."""
    data, ends = _join_with_commas(lines)
    run_starts, _, _, in_quotes = _find_quote_runs(data, starts_in_quotes)
    return np.flatnonzero(~in_quotes[np.searchsorted(run_starts, ends)]) + 1


def fields(records: pa.Array, is_utf8: bool) -> pa.ListArray:
    """Parse complete records into decoded fields, removing enclosing quotes and any trailing CR."""
    data, ends = _join_with_commas(records)
    if not is_utf8:
        ends = ends + np.searchsorted(np.flatnonzero(data > 127), ends)
        data = np.frombuffer(data.tobytes().decode("latin-1").encode(), np.uint8)
    run_starts, run_lengths, starts_field, in_quotes = _find_quote_runs(data, False)
    commas = np.flatnonzero(data == _COMMA)
    commas_per_segment = np.diff(
        np.searchsorted(commas, run_starts), prepend=0, append=len(commas)
    )
    commas = commas[np.repeat(~in_quotes, commas_per_segment)]

    n_literal = np.where(starts_field, (run_lengths - 1) // 2, run_lengths)
    n_strip = run_lengths - np.where(in_quotes[:-1], run_lengths // 2, n_literal)
    quotes = np.repeat(run_starts + n_strip - np.cumsum(n_strip), n_strip) + np.arange(
        n_strip.sum()
    )
    drop_indices = np.append(quotes, ends[data[ends - 1] == _CR] - 1)
    keep_mask = np.ones(len(data), bool)
    keep_mask[commas] = keep_mask[drop_indices] = False

    dropped_per_field = np.bincount(
        np.searchsorted(commas, drop_indices), minlength=len(commas)
    )
    offsets = np.append(0, commas + 1 - np.cumsum(dropped_per_field + 1)).astype(
        np.int32
    )
    values = pa.StringArray.from_buffers(
        len(commas), *map(pa.py_buffer, (offsets, data[keep_mask]))
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.searchsorted(commas, ends) + 1), values
    )


def _join_with_commas(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `texts` with a comma after each; return the bytes and those commas' offsets."""
    _, offsets, data = pc.binary_join_element_wise(texts, b"", b",").buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets[1:] - 1


def _find_quote_runs(
    data: np.ndarray, starts_in_quotes: bool
) -> tuple[np.ndarray, ...]:
    """Return each quote run's offset, length and whether it follows a comma, plus quoting states.

    The states array holds the initial state followed by the state after each run.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    start_indices = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    run_starts = quotes[start_indices]
    run_lengths = np.diff(start_indices, append=len(quotes))
    # At offset 0 the index wraps around to the last byte, which is always a comma.
    starts_field = data[run_starts - 1] == _COMMA
    is_odd = run_lengths % 2 == 1
    toggles = np.cumsum(is_odd & starts_field) + starts_in_quotes
    toggles_at_reset = np.maximum.accumulate(
        np.where(is_odd & ~starts_field, toggles, 0)
    )
    return (
        run_starts,
        run_lengths,
        starts_field,
        np.append(starts_in_quotes, (toggles - toggles_at_reset) % 2 == 1),
    )
