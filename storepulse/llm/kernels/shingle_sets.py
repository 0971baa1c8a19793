"""Build sorted sets of hashed word shingles and link near-duplicate sets within a tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    mix,
    offsets_to_group_ids,
    concat_ranges,
)
from storepulse.llm.kernels.strings import split_words, word_digests

_BITS_PER_SHINGLE = 2


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with the offsets of each set."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    # Zero-pad each text so that a non-empty text shorter than `width` still yields one shingle.
    padded = np.insert(word_digests(words), np.repeat(word_offsets[1:], width), 0)
    hashes = mix(*(padded[i : len(padded) - width + i] for i in range(width)))
    hashes = hashes[
        concat_ranges(word_offsets[:-1] + width * np.arange(len(texts)), counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


class Tile:
    """Shingle sets of similar size, each with an XOR bitmap in which every shingle flips one bit.

    Each bit that differs between two bitmaps implies a shingle found in only one of the sets, so
    the Hamming distance gives an upper bound on their overlap (Sandes, Teodoro and Melo, 2020).
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self._shingles = shingles
        self._bounds = offsets
        self.sizes = np.diff(offsets)
        words_per_bitmap = -(-int(self.sizes.max()) * _BITS_PER_SHINGLE // 64)
        self._bitmaps = np.zeros((len(self.sizes), words_per_bitmap), np.uint64)
        flat_indices = offsets_to_group_ids(offsets) * words_per_bitmap + (
            (shingles >> 6) % words_per_bitmap
        ).astype(np.int64)
        np.bitwise_xor.at(self._bitmaps.reshape(-1), flat_indices, 1 << (shingles & 63))

    def overlap_bounds(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of the query set with each candidate."""
        differing_bits = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query_idx]
        )
        query_size = self.sizes[query_idx]
        candidate_sizes = self.sizes[candidates]
        min_symmetric_diff = np.maximum(
            differing_bits.sum(axis=1, dtype=np.int64),
            np.abs(candidate_sizes - query_size),
        )
        return (query_size + candidate_sizes - min_symmetric_diff) // 2

    def overlaps(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the sorted query set with each candidate."""
        query_shingles = self._shingles[
            self._bounds[query_idx] : self._bounds[query_idx + 1]
        ]
        candidate_shingles = self._shingles[
            concat_ranges(self._bounds[candidates], self.sizes[candidates])
        ]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        return np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(self.sizes[candidates])]
        )

    def spanning_links(
        self, components: np.ndarray, sides: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (set index, set index, overlap) for similar pairs that merge two `components`.

        A pair is similar if its Jaccard similarity is at least `threshold_pct` percent. Sets on
        side 0 are compared with each other, and sets on side -1 with those on side 1. Sets that
        are already connected are skipped, so each near-duplicate costs one comparison.
        """
        components = components.copy()
        right = np.flatnonzero(sides >= 0)
        for query_idx in np.flatnonzero(sides <= 0).tolist():
            candidates = right if sides[query_idx] else right[right > query_idx]
            if not len(
                candidates := candidates[
                    components[candidates] != components[query_idx]
                ]
            ):
                continue
            slack = self.overlap_bounds(query_idx, candidates) - self._needed(
                query_idx, candidates, threshold_pct
            )
            candidates = candidates[slack >= 0][
                np.argsort(-slack[slack >= 0], kind="stable")
            ]
            # One match merges a whole component, so verify likely matches first, in growing batches.
            batch_size = 1
            while len(candidates):
                batch, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    4 * batch_size,
                )
                overlaps = self.overlaps(query_idx, batch)
                matches = np.flatnonzero(
                    overlaps >= self._needed(query_idx, batch, threshold_pct)
                )
                matched_components, first_indices = np.unique(
                    components[batch[matches]], return_index=True
                )
                yield from (
                    (query_idx, batch[i], overlaps[i]) for i in matches[first_indices]
                )
                components[np.isin(components, matched_components)] = components[
                    query_idx
                ]
                candidates = candidates[components[candidates] != components[query_idx]]

    def _needed(
        self, query_idx: int, candidates: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        return -(
            -threshold_pct
            * (self.sizes[query_idx] + self.sizes[candidates])
            // (100 + threshold_pct)
        )
