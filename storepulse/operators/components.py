"""Connected components of a large graph.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration maps every node to the node with the lowest hash among itself
and its neighbours, then drops self-loops. The graph shrinks by a constant factor each time, so a
chain of n nodes takes about log n iterations rather than n, each cheaper than the last. Tasks also
contract their own partition's edges locally. Once the remaining edges fit in a single task, they
are resolved there, which avoids a long tail of iterations that make little progress.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.skew import HotKeys, get_hot_key_threshold
from storepulse.storage.scratch import materialize

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, given undirected edges with bigint columns `a`, `b`.

    A component's ID is the ID of one of its nodes. Self-loops are ignored.
    """
    contractions: list[tuple[DataFrame, HotKeys]] = []
    for iteration in count():
        edges = materialize(
            _contract_edges(_normalize_edges(edges), iteration, _BATCHES_IN_MEMORY)
        )
        if edges.count() <= get_hot_key_threshold(edges.sparkSession):
            break
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "b AS candidate")
        hot_keys = HotKeys.find(endpoints, ["node"])
        min_hash_node = F.expr(
            f"min_by(candidate, xxhash64(candidate, {iteration})) AS target"
        )
        mapping = materialize(endpoints.groupBy("node").agg(min_hash_node))
        contractions.append((mapping, hot_keys))
        for endpoint in ("a", "b"):
            joined = hot_keys.join(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)

    star_edges = _contract_edges(edges.coalesce(1), iteration, batches_at_a_time=None)
    components = star_edges.selectExpr(
        "explode(array(a, b)) AS node", "b AS component"
    ).distinct()
    for mapping, hot_keys in reversed(contractions):
        target_components = components.withColumnRenamed("node", "target")
        components = hot_keys.join(
            mapping, target_components, ["target"], "left"
        ).selectExpr("node", "coalesce(component, target) AS component")
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(
    edges: DataFrame, seed: int, batches_at_a_time: int | None
) -> DataFrame:
    """Link each node `a` to its local component's lowest-hash node `b`, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_at_a_time)):
            a, b, a_hash, b_hash = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            nodes, index, inverse = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            by_hash = np.argsort(np.r_[a_hash, b_hash][index])
            nodes, (left, right) = nodes[by_hash], np.argsort(by_hash)[inverse].reshape(
                2, -1
            )

            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                low, high = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = nodes != nodes[root]
            yield pa.record_batch({"a": nodes[is_leaf], "b": nodes[root][is_leaf]})

    hashed = edges.selectExpr(
        "a", "b", *(f"xxhash64({col}, {seed}) AS {col}_hash" for col in "ab")
    )
    return hashed.mapInArrow(contract_partition, "a bigint, b bigint")
