"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over strings represented by prefix hashes.

A path is the concatenation of the 16-byte hashes of all prefixes of a string. A compacted node
covers the prefix lengths in (`top`, `bottom`] and is indexed by its handle: the hash of the prefix
whose length is two-fattest, i.e. has the most trailing zero bits. A binary search that always
probes the two-fattest remaining length finds a path's exit point in log(length) probes.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

HASH_BYTES = 16


def two_fattest(low: int, high: int) -> int:
    """Return the integer in (`low`, `high`] with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


def prefix_hash(path: bytes, length: int) -> bytes:
    """Return the hash of a path's first `length` symbols."""
    return path[(length - 1) * HASH_BYTES : length * HASH_BYTES]


@dataclass(slots=True, eq=False)
class Node:
    """A non-branching trie segment. `path` may come from any string that passes through it."""

    path: bytes
    top: int
    bottom: int
    parent: Node | None


class ZFastTrie:
    """A compacted trie with nodes indexed by handle. Every string ends at a node's `bottom`."""

    def __init__(self) -> None:
        self.root = Node(b"", 0, 0, None)
        self.by_handle: dict[bytes, Node] = {}
        self._by_first_prefix: dict[bytes, Node] = {}

    def exit_point(self, path: bytes) -> tuple[Node, int]:
        """Return the exit node and the length of the longest prefix of `path` in the trie."""
        node, high = self.root, len(path) // HASH_BYTES
        while node.bottom < high:
            probe = two_fattest(node.bottom, high)
            if match := self.by_handle.get(prefix_hash(path, probe)):
                node = match
            else:
                high = probe - 1
        # If the path diverges before a node's handle, the search only reaches that node's parent.
        child = self._by_first_prefix.get(prefix_hash(path, node.bottom + 1))
        node = child or node
        lengths = range(node.top + 1, node.bottom + 1)
        num_matched = bisect_left(
            lengths,
            True,
            key=lambda n: prefix_hash(path, n) != prefix_hash(node.path, n),
        )
        return node, node.top + num_matched

    def branching_lengths(self, path: bytes) -> list[int]:
        """Return the depths at which `path` enters each node, in order, then its exit depth."""
        node, prefix_length = self.exit_point(path)
        lengths = [prefix_length]
        while node.parent:
            lengths.append(node.top)
            node = node.parent
        return lengths[::-1]

    def insert(self, paths: list[bytes]) -> list[Node]:
        """Insert a batch of strings and return the terminal node of each."""
        return [self._insert_one(path) for path in paths]

    def _insert_one(self, path: bytes) -> Node:
        node, prefix_length = self.exit_point(path)
        if prefix_length < node.bottom:
            child = node
            node = Node(node.path, node.top, prefix_length, node.parent)
            child.top, child.parent = prefix_length, node
            # One half of the split keeps the old two-fattest length, so no stale handle remains.
            self._file(child)
            self._file(node)
        if prefix_length < (length := len(path) // HASH_BYTES):
            node = Node(path, prefix_length, length, node)
            self._file(node)
        return node

    def _file(self, node: Node) -> None:
        self.by_handle[prefix_hash(node.path, two_fattest(node.top, node.bottom))] = (
            node
        )
        self._by_first_prefix[prefix_hash(node.path, node.top + 1)] = node
