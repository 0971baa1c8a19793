"""Prefix trie over conversation turns, built in batches as z-fast tries.

Every prefix gets a 128-bit hash, and conversations are split into path segments with a bounded
number of turns. A bounded sample of segments forms the top trie, which is broadcast. Each segment's
exit node in the top trie is found by fat binary search, and the segment is split there and at the
branching nodes above. The top trie covers the common prefixes, so the remainder partitions into
small subtrees.

Identical subpaths are merged. Each task inserts a batch of complete subtrees into a local trie and
expands the compacted edges into one row per turn. Finally, each subtree's totals are propagated to
its ancestors. The top trie only affects how the work is partitioned, never the result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storepulse.llm.conversations.turns import number_turns
from storepulse.llm.kernels.z_fast_trie import HASH_BYTES, ZFastTrie, prefix_hash
from storepulse.llm.tasks import bounded_sample, map_shards, share
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import balanced_join, get_target_partitions
from storepulse.storage.scratch import stage

_STAT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("node", "parent"), pa.binary())
    | dict.fromkeys(("conv_id", "depth", "parent_conv_id", *_STAT_COLUMNS), pa.int64())
)
_HASH_LANES = ("high", "low")
_TOP_TRIE_SEGMENTS_PER_BATCH = 16
_IDS_PER_RUN_BITS = 14
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """Trie with one node per distinct conversation prefix, rooted at the empty prefix (depth 0).

    `nodes` holds the `node` and `parent` hashes, the `depth`, the minimum `conv_id` sharing the
    prefix, the parent's minimum as `parent_conv_id`, and the counts `n_convs` and `n_children`. It
    also holds the subtree totals `n_leaves` and `saved_tokens`, the sum of each turn's word count
    times its `n_convs - 1`. `prefixes` maps every numbered turn to the `node` it leads to.
    """

    nodes: DataFrame
    prefixes: DataFrame

    @classmethod
    def of(
        cls, conversations: DataFrame, with_texts: bool = False, **sizes: int
    ) -> PrefixTrie:
        """Build the trie from `conv_id`, `turn`, `role` and `text`; see `number_turns` for details.

        Identical conversations share all their nodes. Empty input yields no nodes, not even a root.
        """
        return cls.of_turns(number_turns(conversations, with_texts), **sizes)

    @classmethod
    def of_turns(
        cls,
        turns: DataFrame,
        strand_turns: int = 64,
        batch_turns: int = 200_000,
        max_crown_strands: int = 1 << 16,
    ) -> PrefixTrie:
        """Build the trie from numbered turns. Sizes bound task memory and don't affect results."""
        prefixes = stage(_hash_prefixes(turns), "prefixes")
        segments = stage(_build_path_segments(prefixes, strand_turns), "strands")
        num_shards = max(
            get_target_partitions(turns.sparkSession), prefixes.count() // batch_turns
        )
        subpaths = _split_at_top_trie(
            segments, min(_TOP_TRIE_SEGMENTS_PER_BATCH * num_shards, max_crown_strands)
        )
        distinct_subpaths = subpaths.groupBy("depth", "parent", "path", "words").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
        )
        subtree_hash = F.xxhash64(F.substring("path", 1, HASH_BYTES))
        sharded = distinct_subpaths.withColumn(
            "shard", F.pmod(subtree_hash, num_shards)
        )
        subtrees = stage(
            map_shards(sharded, _build_subtree_nodes, from_arrow_schema(_NODE_SCHEMA)),
            "subtrees",
        )
        return cls(_merge_subtrees(subtrees, prefixes), prefixes)

    def endings(self) -> DataFrame:
        """Return the terminal `node` of each `conv_id`."""
        return self.prefixes.groupBy("conv_id").agg(
            F.max_by("node", "depth").alias("node")
        )

    def with_last_turns(self) -> DataFrame:
        """Join each node to its last turn's `role` and `text`. Requires `with_texts=True`."""
        turns = self.prefixes.select("conv_id", "depth", "role", "text")
        return self.nodes.join(turns, ["conv_id", "depth"])

    def with_ending_digests(self) -> DataFrame:
        """Add `ends_sha256`, the hash of the ascending, comma-joined IDs that end at each node.

        ID ranges are sorted and concatenated in parallel, then streamed through one hash per node.
        """
        run = F.shiftright("conv_id", _IDS_PER_RUN_BITS).alias("run")
        ids = F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids")
        runs = self.endings().groupBy("node", run).agg(ids)
        sorted_runs = (
            runs.repartition("node").sortWithinPartitions("node", "run").drop("run")
        )
        digests = sorted_runs.mapInArrow(
            _digest_runs, "node binary, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, "node", "left").fillna(
            empty_digest, ["ends_sha256"]
        )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Add `node` and `parent` hashes, using running sums so long conversations can span tasks."""
    turn_hashes = {
        lane: f"CAST(xxhash64('{lane}', depth, digest) AS decimal(20))"
        for lane in _HASH_LANES
    }
    running_sums = OrderedGroups.of(turns, ["conv_id"], ["depth"])
    for lane, hash_sql in turn_hashes.items():
        running_sums = running_sums.running_sum(lane, hash_sql)
    parent_sums_sql = ", ".join(
        f"{lane} - {hash_sql}" for lane, hash_sql in turn_hashes.items()
    )
    return running_sums.result().selectExpr(
        *(column for column in turns.columns if column != "digest"),
        f"unhex(md5(concat_ws(' ', {', '.join(_HASH_LANES)}))) AS node",
        f"if(depth > 0, unhex(md5(concat_ws(' ', {parent_sums_sql}))), NULL) AS parent",
    )


def _build_path_segments(prefixes: DataFrame, strand_turns: int) -> DataFrame:
    """Group turns into segments with `path`, `words` and the first turn's `depth` and `parent`."""
    by_segment = prefixes.groupBy("conv_id", F.expr(f"depth div {strand_turns}"))
    turns = F.expr(
        "sort_array(collect_list(struct(depth, parent, node, words))) AS turns"
    )
    return by_segment.agg(turns).selectExpr(
        "conv_id",
        "turns[0].depth AS depth",
        "turns[0].parent AS parent",
        "aggregate(turns.node, X'', (path, node) -> concat(path, node)) AS path",
        "turns.words AS words",
    )


def _split_at_top_trie(segments: DataFrame, sample_size: int) -> DataFrame:
    """Split each segment into one subpath per top trie node it enters, plus the remainder."""
    top_trie = ZFastTrie()
    sample = bounded_sample(segments, sample_size, "conv_id", "depth")
    top_trie.insert(sample.toArrow()["path"].to_pylist())
    broadcast_trie = share(segments.sparkSession, top_trie)

    @F.arrow_udf("array<int>")
    def find_split_points(paths: pa.Array) -> pa.Array:
        lengths = map(broadcast_trie.value.branching_lengths, paths.to_pylist())
        return pa.array(lengths, pa.list_(pa.int32()))

    with_splits = segments.withColumn(
        "cuts", find_split_points.asNondeterministic()("path")
    )
    hash_size = HASH_BYTES
    starts = with_splits.selectExpr("*", "posexplode(cuts) AS (number, start)")
    subpaths = starts.selectExpr(
        "*", "coalesce(get(cuts, number + 1), size(words)) - start AS turns"
    )
    return subpaths.where("turns > 0").selectExpr(
        "conv_id",
        "depth + start AS depth",
        f"if(start > 0, substr(path, (start - 1) * {hash_size} + 1, {hash_size}), parent) AS parent",
        f"substr(path, start * {hash_size} + 1, turns * {hash_size}) AS path",
        "slice(words, start + 1, turns) AS words",
    )


@dataclass(slots=True)
class _Subtree:
    """Aggregate statistics for a subtree. `piece` is its subpath with the minimum `conv_id`."""

    piece: dict | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def add_members(self, subpath: dict, n_convs: int) -> None:
        self.n_convs += n_convs
        if self.piece is None or subpath["conv_id"] < self.piece["conv_id"]:
            self.piece = subpath


def _build_subtree_nodes(batch: pa.Table) -> Iterator[pa.RecordBatch]:
    """Build a trie from a batch of subpaths and emit one row per turn of each compacted edge."""
    trie = ZFastTrie()
    stats_by_node = defaultdict(_Subtree)
    subpaths = batch.to_pylist()
    for subpath, end_node in zip(
        subpaths, trie.insert([subpath["path"] for subpath in subpaths])
    ):
        stats_by_node[end_node].add_members(subpath, subpath["n_convs"])
    bottom_up_nodes = sorted(
        trie.by_handle.values(), key=attrgetter("top"), reverse=True
    )
    for node in bottom_up_nodes:
        stats, parent_stats = stats_by_node[node], stats_by_node[node.parent]
        stats.n_leaves = stats.n_leaves or 1
        stats.saved_tokens += (stats.n_convs - 1) * sum(
            stats.piece["words"][node.top : node.bottom]
        )
        parent_stats.add_members(stats.piece, stats.n_convs)
        parent_stats.n_children += 1
        parent_stats.n_leaves += stats.n_leaves
        parent_stats.saved_tokens += stats.saved_tokens

    def generate_rows() -> Iterator[tuple]:
        for node in bottom_up_nodes:
            stats = stats_by_node[node]
            subpath = stats.piece
            saved_tokens = stats.saved_tokens
            parent_hash = (
                prefix_hash(node.path, node.top) if node.top else subpath["parent"]
            )
            parent_conv_id = (
                stats_by_node[node.parent].piece["conv_id"] if node.top else None
            )
            for pos in range(node.top, node.bottom):
                node_hash = prefix_hash(node.path, pos + 1)
                n_children = 1 if pos + 1 < node.bottom else stats.n_children
                stat_values = stats.n_convs, n_children, stats.n_leaves, saved_tokens
                yield node_hash, parent_hash, subpath["conv_id"], subpath[
                    "depth"
                ] + pos, parent_conv_id, *stat_values
                saved_tokens -= (stats.n_convs - 1) * subpath["words"][pos]
                parent_hash = node_hash
                parent_conv_id = subpath["conv_id"]

    return _to_record_batches(generate_rows(), _NODE_SCHEMA)


def _merge_subtrees(subtrees: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Attach each subtree to its parent and propagate its totals to all ancestors."""
    is_detached_root = F.expr("parent_conv_id IS NULL AND depth > 0")
    detached_roots = subtrees.where(is_detached_root).drop("parent_conv_id")
    child_totals = detached_roots.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"),
        F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"),
    )
    # A node with no children in its own subtree was counted there as a leaf, so subtract it.
    attachment_nodes = child_totals.join(subtrees, "node").selectExpr(
        "node",
        "conv_id",
        "depth",
        "children",
        "leaves - int(n_children = 0) AS leaves",
        "saved",
    )
    attachment_nodes = stage(attachment_nodes, "joints")

    # An attachment node's ancestors are the shorter prefixes of its minimum `conv_id`.
    max_depths = attachment_nodes.groupBy("conv_id").agg(
        F.max("depth").alias("deepest")
    )
    paths = balanced_join(
        prefixes.select("conv_id", "depth", "node"), max_depths, ["conv_id"]
    )
    paths = paths.where("depth <= deepest").join(
        attachment_nodes.drop("node"), ["conv_id", "depth"], "left"
    )
    paths = stage(paths.fillna(0).withColumn("height", -F.col("depth")), "paths")
    bottom_up = OrderedGroups.of(paths, ["conv_id"], ["height"])
    bottom_up = bottom_up.running_sum("all_leaves", "leaves").running_sum(
        "all_saved", "saved"
    )
    delta_cols = {
        "n_children": "children",
        "n_leaves": "all_leaves",
        "saved_tokens": "all_saved",
    }
    deltas = (
        bottom_up.result()
        .groupBy("node")
        .agg(*(F.sum(c).alias(c) for c in delta_cols.values()))
    )

    parents = attachment_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    nodes = subtrees.where(~is_detached_root).unionByName(
        balanced_join(detached_roots, parents, ["parent"])
    )
    totals = {
        name: F.expr(f"{name} + coalesce({delta_col}, 0)")
        for name, delta_col in delta_cols.items()
    }
    return (
        nodes.join(deltas, "node", "left")
        .withColumns(totals)
        .select(*_NODE_SCHEMA.names)
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_digests() -> Iterator[tuple[bytes, str]]:
        runs = (run for batch in batches for run in zip(*batch.to_pydict().values()))
        for node, node_runs in groupby(runs, itemgetter(0)):
            digest = hashlib.sha256(next(node_runs)[1].encode())
            for _, ids in node_runs:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    return _to_record_batches(
        generate_digests(), pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
