"""Binary vector quantization and exact search for codes within a Hamming radius."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from storepulse.llm.kernels.arrays import lengths_to_offsets, concat_ranges

MAX_BITS = 64

_ROTATION_STEPS = 30
_MAX_SUFFIX_BITS = 16


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer with one sign bit per learned orthogonal hyperplane through the mean."""

    mean: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> Quantizer:
        """Fit the hyperplanes using iterative quantization (Gong and Lazebnik, 2011).

        Rotate the principal components so the projected sample lies near the hypercube's vertices.
        """
        scale = np.abs(sample).max()
        mean = (sample / scale).mean(axis=0)
        centred = sample / scale - mean
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :bits]
        projected = centred @ components
        bits = components.shape[1]
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((bits, bits))
        ).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        return cls(mean * scale, components @ rotation)

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.planes.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector into the low bits of an unsigned 64-bit integer."""
        sign_bits = ((vectors - self.mean) @ self.planes > 0).astype(np.uint64)
        return np.bitwise_or.reduce(
            sign_bits << np.arange(self.bits, dtype=np.uint64), axis=1
        )


@dataclass(frozen=True)
class MultiIndexHasher:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) with tables sharded across a cluster.

    Codes are split into substrings, each with its own hash table. If the sum of (probe radius + 1)
    over all tables exceeds r, every code within Hamming distance r is found in at least one table.
    Each table is partitioned into shards (sections) by the leading `prefix_bits` of its substring.
    Shard IDs are assigned table by table, and a query only probes shards whose prefix is within
    that table's radius.
    """

    widths: np.ndarray
    prefix_bits: int

    @classmethod
    def plan(cls, bits: int, num_rows: int, sections: int) -> MultiIndexHasher:
        """Choose substrings of about log2(num_rows) bits and about `sections` shards per table."""
        prefix_bits = (sections - 1).bit_length()
        num_tables = math.ceil(
            bits / min(max(num_rows, 1).bit_length(), prefix_bits + _MAX_SUFFIX_BITS)
        )
        widths = (bits + np.arange(num_tables)) // num_tables
        return cls(widths, min(prefix_bits, int(widths.min())))

    @property
    def count(self) -> int:
        """The total number of shards across all tables."""
        return len(self.widths) << self.prefix_bits

    def radii(self, radius: int) -> np.ndarray:
        """Return the probe radius for each table, or -1 if the table can be skipped."""
        return (radius + 1 + np.arange(len(self.widths))) // len(self.widths) - 1

    def split(self, codes: np.ndarray) -> np.ndarray:
        """Split codes into substrings, indexed as [table, code]."""
        shifts = lengths_to_offsets(self.widths)[:-1, None]
        widths = self.widths[:, None]
        return codes.view(np.int64) >> shifts & (1 << widths) - 1

    def sections(self, codes: np.ndarray) -> np.ndarray:
        """Return the IDs of the shards that store each code, indexed as [table, code]."""
        prefixes = self.split(codes) >> self.widths[:, None] - self.prefix_bits
        return np.arange(len(self.widths))[:, None] << self.prefix_bits | prefixes

    def probed_sections(self, codes: np.ndarray, radius: int) -> np.ndarray:
        """Return the shard IDs to probe for each query code at the given Hamming radius."""
        flip_masks = [
            _bit_flip_masks(self.prefix_bits, table_radius)
            for table_radius in self.radii(radius).tolist()
        ]
        shard_ids = np.repeat(
            self.sections(codes).T, list(map(len, flip_masks)), axis=1
        )
        return shard_ids ^ np.concatenate(flip_masks)


class HashTableShard:
    """One hash table shard, bucketed by the substring bits that follow the prefix."""

    def __init__(self, hasher: MultiIndexHasher, number: int, codes: np.ndarray):
        self._substrings, self._codes = hasher, codes
        self._table, self._prefix = divmod(number, 1 << hasher.prefix_bits)
        self._bits = int(hasher.widths[self._table]) - hasher.prefix_bits
        keys = hasher.split(codes)[self._table] & (1 << self._bits) - 1
        self._rows = np.argsort(keys, kind="stable")
        self._buckets = lengths_to_offsets(np.bincount(keys, minlength=1 << self._bits))

    def within_radius(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return sorted indices of rows found within `radius`, excluding earlier tables' matches."""
        radii = self._substrings.radii(radius)
        substring = int(self._substrings.split(np.array([code]))[self._table, 0])
        prefix, key = divmod(substring, 1 << self._bits)
        remaining_radius = int(radii[self._table]) - (prefix ^ self._prefix).bit_count()
        probe_keys = key ^ _bit_flip_masks(self._bits, remaining_radius)
        starts = self._buckets[probe_keys]
        rows = self._rows[concat_ranges(starts, self._buckets[probe_keys + 1] - starts)]
        rows = rows[np.bitwise_count(self._codes[rows] ^ code) <= radius]
        exceeds_radius = (
            np.bitwise_count(self._substrings.split(self._codes[rows] ^ code)).T > radii
        )
        return np.sort(rows[exceeds_radius[:, : self._table].all(axis=1)])


@cache
def _bit_flip_masks(bits: int, most: int) -> np.ndarray:
    return np.flatnonzero(
        np.bitwise_count(np.arange(1 << bits)).astype(np.int64) <= most
    )
