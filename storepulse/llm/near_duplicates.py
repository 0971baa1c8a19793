"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

The join traverses pairs of trie nodes top-down, accumulates their Hamming distance, and prunes a
pair once it exceeds the error budget. Two fingerprints within `max_bits` differ by at most half
that many bits in one of their halves. The join therefore uses two tries, one with each half as the
prefix, and traverses the dense upper levels with half the budget.

Spark traverses the top levels by joining node counts until both nodes of a pair are small. A single
task then processes that pair. Skewed subtrees are expanded to a greater depth first, so no task
receives more than two small nodes and no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.llm.kernels.trie import (
    KEY_BITS,
    find_close_leaf_pairs,
    error_budget,
    find_component_roots,
)
from storepulse.llm.rows import ROW_KEY, row_key
from storepulse.llm.tasks import map_texts, prepare_session
from storepulse.operators.components import connected_components
from storepulse.operators.skew import (
    balanced_join,
    join_lookup,
    get_target_partitions,
    union_all,
)
from storepulse.storage.scratch import materialize, stage

SHINGLE_WORDS = 3
MAX_BITS = 3
MAX_NODE_LEAVES = 100_000

_HASH_SEED = 42
_LEVELS_PER_JOIN = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    max_node_leaves: int = MAX_NODE_LEAVES,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's smallest id.

    Fingerprints are connected if their Hamming distance is at most `max_bits`. Texts are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null, empty and blank texts have fingerprint 0 and are matched like any
    other. Long texts are not truncated, and a tied SimHash bit is set to 0.

    Each input row produces one output row, including duplicates. Rows with a null id are grouped,
    but ignored when choosing the component id. Other columns are ignored, and empty input produces
    an empty result.
    """
    fingerprints = stage(
        docs.select("doc_id", _fingerprint(docs, shingle_words)), "fingerprints"
    )
    grouped = _with_group_representative(
        fingerprints, F.col("doc_id"), max_bits, max_node_leaves
    )
    return grouped.selectExpr("doc_id", "fingerprint", "first AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    max_node_leaves: int = MAX_NODE_LEAVES,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row hash, and
    identical rows are deduplicated.
    """
    fingerprints = docs.select("doc_id", *row_key(), _fingerprint(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    grouped = _with_group_representative(
        stage(fingerprints, "fingerprints"), sort_key, max_bits, max_node_leaves
    )
    key_counts = grouped.groupBy(
        *ROW_KEY, (sort_key == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))

    rows = docs.select(*row_key(), F.struct("*").alias("row"))
    deduped = join_lookup(rows, duplicate_keys.select(*ROW_KEY), ROW_KEY, "left_anti")
    if not (retained_keys := duplicate_keys.filter("stays").select(*ROW_KEY)).isEmpty():
        copies = join_lookup(rows, retained_keys, ROW_KEY, "left_semi").groupBy(
            *ROW_KEY
        )
        deduped = deduped.unionByName(
            copies.agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))
        )
    return deduped.select("row.*")


def hamming_links(
    fingerprints: DataFrame,
    max_bits: int = MAX_BITS,
    max_node_leaves: int = MAX_NODE_LEAVES,
) -> DataFrame:
    """Return edges `a`, `b` that preserve the connected components of distinct fingerprints.

    Each task returns a spanning forest of its matches, so a dense group never emits all its pairs.
    `max_node_leaves` limits the size of the nodes sent to a task and doesn't affect the groups.
    """
    spark = fingerprints.sparkSession
    prepare_session(spark)

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for swapped, depth, leaves in zip(*batch.columns):
                keys = np.unique(leaves.values.to_numpy().view(np.uint64))
                roots = find_component_roots(
                    len(keys), find_close_leaf_pairs(keys, depth.as_py(), max_bits)
                )
                simhashes = (keys << 32 | keys >> 32 if swapped.as_py() else keys).view(
                    np.int64
                )
                non_roots = np.flatnonzero(roots != np.arange(len(keys)))
                yield pa.record_batch(
                    {"a": simhashes[non_roots], "b": simhashes[roots[non_roots]]}
                )

    small_pairs = union_all(_walk_top_levels(fingerprints, max_bits, max_node_leaves))
    return small_pairs.repartition(get_target_partitions(spark)).mapInArrow(
        find_spanning_edges, "a long, b long"
    )


def _walk_top_levels(
    fingerprints: DataFrame, max_bits: int, max_node_leaves: int
) -> Iterator[DataFrame]:
    """Yield, per depth, the node pairs that first fit in `max_node_leaves`, with their leaves."""
    halves_swapped = "shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)"
    keys = fingerprints.selectExpr(
        f"posexplode(array(fingerprint, {halves_swapped})) AS (swapped, key)"
    )
    pairs = fingerprints.sparkSession.sql(
        "VALUES (0, 0L, 0L), (1, 0L, 0L) AS roots(swapped, a, b)"
    )

    def get_leaf_keys(node_pairs: DataFrame) -> DataFrame:
        nodes = node_pairs.selectExpr(
            "swapped", "explode(array(a, b)) AS node"
        ).distinct()
        return join_lookup(keys, nodes, ["swapped", "node"], "left_semi")

    for depth in range(_LEVELS_PER_JOIN, KEY_BITS + 1, _LEVELS_PER_JOIN):
        keys = keys.withColumn("node", F.shiftrightunsigned("key", KEY_BITS - depth))
        pairs = materialize(_child_pairs(pairs, keys, error_budget(depth, max_bits)))
        is_small = F.col("leaves") <= max_node_leaves
        small_pairs = pairs.filter(is_small)
        pairs = pairs.filter(~is_small)
        nodes = (
            get_leaf_keys(small_pairs)
            .groupBy("swapped", "node")
            .agg(F.collect_list("key"))
        )
        for side in "ab":
            small_pairs = small_pairs.join(
                nodes.toDF("swapped", side, f"{side}_keys"), ["swapped", side]
            )
        yield small_pairs.selectExpr(
            "swapped",
            f"{depth} AS depth",
            "if(a = b, a_keys, concat(a_keys, b_keys)) AS keys",
        )
        if pairs.isEmpty():
            return
        keys = materialize(get_leaf_keys(pairs))


def _child_pairs(pairs: DataFrame, keys: DataFrame, budget: int) -> DataFrame:
    """Expand `pairs` into the child pairs within `budget`. Each node has at most 16 children."""
    nodes = keys.groupBy(
        "swapped", F.shiftrightunsigned("node", _LEVELS_PER_JOIN), "node"
    ).count()
    for side in "ab":
        children = nodes.toDF("swapped", side, f"{side}_child", f"{side}_leaves")
        pairs = pairs.join(children, ["swapped", side])
    condition = (
        f"(a != b OR a_child <= b_child) AND bit_count(a_child ^ b_child) <= {budget}"
    )
    return pairs.filter(condition).selectExpr(
        "swapped",
        "a_child AS a",
        "b_child AS b",
        "greatest(a_leaves, b_leaves) AS leaves",
    )


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, max_bits: int, max_node_leaves: int
) -> DataFrame:
    """Add `first`, the group's minimum `sort_key`. Matching runs on deduplicated fingerprints."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    components = connected_components(
        hamming_links(distinct, max_bits, max_node_leaves)
    )
    matched = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = matched.groupBy("component").agg(
        F.min("first").alias("linked_first")
    )
    members = balanced_join(matched.drop("first"), representatives, ["component"])
    groups = distinct.join(members, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(linked_first, first) AS first"
    )
    return balanced_join(fingerprints, groups, ["fingerprint"])


def _fingerprint(docs: DataFrame, shingle_words: int) -> Column:
    kernel = partial(_simhashes, shingle_words=shingle_words)
    return map_texts(docs.sparkSession, kernel, "long").alias("fingerprint")


def _simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprints[row] = np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]
    return pa.array(fingerprints)
