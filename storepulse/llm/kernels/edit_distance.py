"""Edit distance between sequences of word ids: LSH for candidate search, and exact alignment."""

from __future__ import annotations

import numpy as np

from storepulse.llm.kernels.arrays import mix

# Number of hash tables per walk, and number of walk steps sampled per table.
TABLES_PER_WALK = 4
_SAMPLED_STEPS = 4

_CHECK_INTERVAL_WORDS = 8


def cgk_embed(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) as [step, walk, window].

    At each step a walk emits the word at its pointer, and a pseudorandom bit derived from the step
    and that word decides whether the pointer advances. Walks over similar windows resynchronize
    after each edit, so a small edit distance becomes a small Hamming distance. Past the end of the
    window a walk emits 0. Reading n words takes 2n steps on average, so walks stop after 2n steps.
    """
    num_windows, width = windows.shape
    padded = np.zeros((num_windows, 2 * width + 1), np.uint32)
    padded[:, :width] = mix(windows, 0) | np.uint64(1)
    multipliers = mix(
        np.arange(2 * width)[:, None, None], np.array(walks)[:, None], 0
    ).astype(np.uint32)
    pointers = np.tile(np.arange(num_windows) * padded.shape[1], (len(walks), 1))
    embedded = np.empty((2 * width, len(walks), num_windows), np.uint32)
    for step_output, multiplier in zip(embedded, multipliers | 1):
        padded.take(pointers, out=step_output, mode="clip")
        pointers += (step_output * multiplier) >> 31
    return embedded


def hash_keys(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute bit-sampling LSH keys of the embedded windows, as [hash table, window]."""
    embedded = cgk_embed(windows, walks)
    tables = np.arange(walks.start * TABLES_PER_WALK, walks.stop * TABLES_PER_WALK)
    steps = mix(np.arange(_SAMPLED_STEPS)[:, None], tables, 1) % np.uint64(
        len(embedded)
    )
    sampled = embedded[steps.astype(np.intp), tables // TABLES_PER_WALK - walks.start]
    return mix(tables[:, None], *sampled)


def banded_alignments(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of the text span closest to each row's pattern.

    This is Sellers' dynamic programming algorithm, vectorized over rows and restricted to the band
    of diagonals where a row of `patterns` fits within a row of `texts`. Patterns are padded beyond
    `lengths`. Ties go to the earliest span, then the shortest. A row that can no longer finish
    within `max_edits` is terminated early and reports some distance above that limit.
    """
    # Each cell encodes edits * `band_width` + the alignment's start position. It is stored minus
    # `gap_costs`, so that any number of insertions reduces to a running minimum.
    band_width = texts.shape[1] - patterns.shape[1] + 1
    edit_cost = np.min_scalar_type(-(texts.shape[1] + 3) * band_width).type(band_width)
    gap_costs, active_rows = np.arange(
        band_width, dtype=edit_cost.dtype
    ) * edit_cost, np.arange(len(texts))
    cells = np.tile(
        np.arange(band_width, dtype=edit_cost.dtype) - gap_costs, (len(texts), 1)
    )
    final_cells = np.full(cells.shape, (max_edits + 1) * band_width)
    distinct_lengths = set(lengths.tolist())
    for prefix_len in range(1, patterns.shape[1] + 1):
        deletion_costs = cells[:, 1:] + 2 * edit_cost
        cells += edit_cost * (
            texts[:, prefix_len - 1 : prefix_len - 1 + band_width]
            != patterns[:, prefix_len - 1, None]
        )
        np.minimum(cells[:, :-1], deletion_costs, out=cells[:, :-1])
        np.minimum.accumulate(cells, axis=1, out=cells)
        if prefix_len in distinct_lengths or prefix_len % _CHECK_INTERVAL_WORDS == 0:
            is_done = lengths[active_rows] == prefix_len
            final_cells[active_rows[is_done]] = cells[is_done] + gap_costs
            is_active = ~is_done & (
                (cells + gap_costs).min(axis=1) // edit_cost <= max_edits
            )
            active_rows, cells, texts, patterns = (
                arr[is_active] for arr in (active_rows, cells, texts, patterns)
            )
            if not len(active_rows):
                break
    edits, starts = np.divmod(final_cells.min(axis=1), band_width)
    return edits, starts, final_cells.argmin(axis=1) + lengths
