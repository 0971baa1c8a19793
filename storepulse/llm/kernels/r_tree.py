"""R-tree over labelled integer points, with top-k inner product search within score ranges.

A point's first coordinate is its label, and the remaining coordinates are its vector.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

from storepulse.llm.kernels.arrays import find_run_offsets

_LEAF_POINTS = 256
_FAN_OUT = 16


@dataclass(frozen=True)
class Tiling:
    """Sort-Tile-Recursive partitioning (Leutenegger, Lopez and Edgington, 1997).

    Points are sorted along one axis and split into slabs of equal count, then each slab is split
    along the next axis. Each point has a fractional tiebreaker that orders equal coordinates, so
    even duplicate points are spread across tiles.
    """

    axes: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, tiebreakers: np.ndarray, min_tiles: int) -> Tiling:
        """Fit at least `min_tiles` tiles, splitting by label and then by highest-variance axes."""
        axes = np.append(0, 1 + np.argsort(-points[:, 1:].std(axis=0), kind="stable"))
        num_slabs = max(2, math.ceil(min_tiles ** (1 / len(axes)) + 1e-9))
        tiling = cls(axes, [])
        tile_ids = np.zeros(len(points), np.int64)
        while (num_tiles := num_slabs ** len(tiling.cuts)) < min_tiles:
            values = points[:, axes[len(tiling.cuts)]] + tiebreakers
            order = np.lexsort((values, tile_ids))
            offsets = np.searchsorted(tile_ids[order], np.arange(num_tiles + 1))
            ranks = (
                offsets[:-1, None]
                + np.diff(offsets)[:, None] * np.arange(1, num_slabs) // num_slabs
            )
            tiling.cuts.append(values[order].take(ranks, mode="clip"))
            tile_ids = _assign_slabs(tile_ids, values, tiling.cuts[-1])
        return tiling

    @property
    def count(self) -> int:
        """The number of tiles."""
        return math.prod(cuts.shape[1] + 1 for cuts in self.cuts)

    def tiles(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Return each point's tile ID. Tiles in the same slab have consecutive IDs."""
        tile_ids = np.zeros(len(points), np.int64)
        for axis, cuts in zip(self.axes, self.cuts):
            tile_ids = _assign_slabs(tile_ids, points[:, axis] + tiebreakers, cuts)
        return tile_ids


def _assign_slabs(
    tile_ids: np.ndarray, values: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    return tile_ids * (cuts.shape[1] + 1) + (values[:, None] >= cuts[tile_ids]).sum(
        axis=1
    )


@dataclass(frozen=True)
class Probe:
    """A query for rows in inclusive score ranges whose label matches or differs from a point's."""

    vec_id: int
    point: np.ndarray
    same_label: bool
    floors: np.ndarray
    ceilings: np.ndarray


@dataclass(frozen=True)
class BoundingBoxes:
    """Minimum bounding boxes, each covering the child entries in the range [`first`, `end`)."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def __getitem__(self, indices: np.ndarray | slice) -> BoundingBoxes:
        return BoundingBoxes(
            self.low[indices],
            self.high[indices],
            self.first[indices],
            self.end[indices],
        )

    def promising(self, probe: Probe) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and lower and upper score bounds of boxes that may contain a match.

        Each coordinate's contribution to the inner product is bounded by its values at the box faces.
        """
        label, vector = probe.point[0], probe.point[1:]
        low_products = self.low[:, 1:] * vector
        high_products = self.high[:, 1:] * vector
        min_scores = np.minimum(low_products, high_products).sum(1)
        max_scores = np.maximum(low_products, high_products).sum(1)
        if probe.same_label:
            label_mask = (self.low[:, 0] <= label) & (label <= self.high[:, 0])
        else:
            label_mask = (self.low[:, 0] != label) | (label != self.high[:, 0])
        lower_bounds = np.maximum(min_scores[:, None], probe.floors)
        overlaps = lower_bounds <= np.minimum(max_scores[:, None], probe.ceilings)
        candidates = np.flatnonzero(label_mask & overlaps.any(axis=1))
        return candidates, min_scores[candidates], max_scores[candidates]


class RTree:
    """R-tree bulk-loaded with `Tiling`, packing points into leaves and boxes by their centres."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order, leaves = _pack_tiles(points, points, _LEAF_POINTS)
        self._ids = ids[order]
        self._points = points[order]
        self._levels = [leaves]
        self.opened_leaves = 0
        while len((level := self._levels[-1]).low) > _FAN_OUT:
            order, parents = _pack_tiles(level.low, level.high, _FAN_OUT)
            self._levels[-1:] = level[order], parents

    def best(self, probe: Probe, k: int) -> list[list[tuple[int, int]]]:
        """Return the top `k` (score, ID) pairs per score range, breaking ties by smallest ID.

        Uses best-first search. Once a range has `k` results, its lower bound rises to the k-th
        score. Boxes strictly below that bound are pruned; boxes that could tie are still visited.
        """
        lower_bounds = probe.floors.copy()
        upper_bounds = probe.ceilings
        probe = Probe(
            probe.vec_id, probe.point, probe.same_label, lower_bounds, upper_bounds
        )
        results, queue = [[] for _ in lower_bounds], []

        def push_candidates(level: int, boxes: BoundingBoxes) -> None:
            candidates, min_scores, max_scores = boxes.promising(probe)
            for box in np.array(
                [
                    -max_scores,
                    min_scores,
                    boxes.first[candidates],
                    boxes.end[candidates],
                ]
            ).T.tolist():
                heapq.heappush(queue, (*box, level))

        push_candidates(len(self._levels) - 1, self._levels[-1])
        while queue:
            neg_max_score, min_score, start, end, level = heapq.heappop(queue)
            if not (
                (lower_bounds <= -neg_max_score) & (min_score <= upper_bounds)
            ).any():
                continue
            if level:
                push_candidates(level - 1, self._levels[level - 1][start:end])
                continue
            self.opened_leaves += 1
            ids = self._ids[start:end]
            points = self._points[start:end]
            scores = points[:, 1:] @ probe.point[1:]
            is_eligible = ((points[:, 0] == probe.point[0]) == probe.same_label) & (
                ids != probe.vec_id
            )
            in_range = (
                is_eligible
                & (lower_bounds[:, None] <= scores)
                & (scores <= upper_bounds[:, None])
            )
            for range_idx in np.flatnonzero(in_range.any(axis=1)).tolist():
                rows = zip(
                    (-scores[in_range[range_idx]]).tolist(),
                    ids[in_range[range_idx]].tolist(),
                )
                results[range_idx] = top_k = sorted([*results[range_idx], *rows])[:k]
                if len(top_k) == k:
                    lower_bounds[range_idx] = -top_k[-1][0]
        return [
            [(-neg_score, vec_id) for neg_score, vec_id in rows] for rows in results
        ]


def _pack_tiles(
    low: np.ndarray, high: np.ndarray, capacity: int
) -> tuple[np.ndarray, BoundingBoxes]:
    """Return the permutation that sorts entries by tile, and each tile's bounding box."""
    centres = (low + high.astype(np.float64)) / 2
    tiebreakers = np.arange(len(low)) / (2 * len(low))
    tile_ids = Tiling.fit(centres, tiebreakers, -(-len(low) // capacity)).tiles(
        centres, tiebreakers
    )
    order = np.argsort(tile_ids, kind="stable")
    offsets = find_run_offsets(tile_ids[order])
    starts, ends = offsets[:-1], offsets[1:]
    corners = np.minimum.reduceat(low[order], starts), np.maximum.reduceat(
        high[order], starts
    )
    return order, BoundingBoxes(*corners, starts, ends)
