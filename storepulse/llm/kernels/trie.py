"""Hamming-distance self-join over a binary trie of 64-bit keys.

The trie is implicit: its keys are sorted, so a node is the range of keys that share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

KEY_BITS = 64

_PAIRS_AT_A_TIME = 1 << 15


def error_budget(depth: int, max_distance: int) -> int:
    """Return the Hamming distance allowed at `depth`, halved within the key's upper 32 bits."""
    return max_distance // 2 if depth <= KEY_BITS // 2 else max_distance


def find_close_leaf_pairs(
    keys: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of `keys` within the error budget, as arrays of shape (2, n).

    `keys` holds the sorted, distinct leaves of either one node at `depth` (a self-join) or two
    nodes (joined with each other). Traversal is depth-first over bounded batches of node pairs.
    """
    prefixes = keys >> (KEY_BITS - depth)
    right_start = int(np.searchsorted(prefixes, prefixes[-1]))
    distance = int(np.bitwise_count(prefixes[0] ^ prefixes[-1]))
    stack = [
        (
            depth,
            np.array(
                [[0, right_start or len(keys), right_start, len(keys), distance]]
            ).T,
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        # Single-leaf nodes don't branch further, so compare all their remaining bits in one step.
        a, b = leaf_pairs = pairs[[0, 2]][:, is_leaf_pair]
        yield leaf_pairs[
            :, (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_distance)
        ]
        if not is_leaf_pair.all():
            children = _child_pairs(keys, pairs[:, ~is_leaf_pair], depth)
            children = children[:, children[4] <= error_budget(depth + 1, max_distance)]
            for start in range(0, children.shape[1], _PAIRS_AT_A_TIME):
                stack.append((depth + 1, children[:, start : start + _PAIRS_AT_A_TIME]))


def _child_pairs(keys: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    a_low, a_high, b_low, b_high, distance = pairs
    shift = KEY_BITS - 1 - depth
    a_mid, b_mid = np.searchsorted(keys, (keys[[a_low, b_low]] >> shift | 1) << shift)
    children = np.hstack(
        [
            [a_low, a_mid, b_low, b_mid, distance],
            [a_mid, a_high, b_mid, b_high, distance],
            [a_low, a_mid, b_mid, b_high, distance + 1],
            np.array([a_mid, a_high, b_low, b_mid, distance + 1])[:, a_low != b_low],
        ]
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]


def find_component_roots(size: int, edges: Iterable[np.ndarray]) -> np.ndarray:
    """Label each of `size` nodes with the lowest index in its connected component."""
    roots = np.arange(size)
    for a, b in edges:
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
