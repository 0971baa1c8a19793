"""Partition documents into byte-balanced shards, using a k-d tree to colocate similar ones.

A node covering n shards is split along its widest metadata dimension at the weighted median, or
for odd n at the quantile that leaves n // 2 shards' worth of bytes on the left. All nodes in a
level are split together. Medians are exact: each pass aggregates bytes into a histogram per node,
and the next pass refines only the bin containing the median. Nothing is sorted, tasks shuffle only
their histograms, and only the tree itself, one split per shard, is collected to the driver.

Only built-in DataFrame operations are used.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import HotKeys, union_all
from storepulse.storage.scratch import stage

# The default dimensions are whichever of these columns exist, plus text length.
_CATEGORIES = ("lang", "source")

# Each tree level is broadcast, so its size is capped. At 256 MB per shard, this allows 512 TB.
MAX_SHARDS = 1 << 21
# Up to this node id, a level is inlined in the plan as a literal. Above it, it is joined as a table.
_MAX_CONSTANT_NODE = 1 << 12
_NODES_PER_TASK = 1 << 15

# Each dimension's sort key packs the coordinate and a hash tie-breaker into one bigint.
_COORDINATE_BITS = 16
_TIE_BITS = 46
_BINS = 1024
_ROWS_PER_BUCKET = 10_000


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] | None = None,
    carry: Sequence[Column | str] = ("doc_id",),
    row_overhead: int = 16,
) -> DataFrame:
    """Return each row's `carry` columns with its `size`, `shard` and `slot` within the shard.

    Specify either the number of `shards` or `target_bytes` per shard. A row's size is its UTF-8
    text length plus `row_overhead`; null text counts as zero bytes. `dimensions` are SQL
    expressions. Numeric ones are min-max scaled, with null and non-finite values lowest. All other
    types are categorical, with null as a category, and their width is the fraction of distinct
    values in a node. A hash breaks ties, so a heavily skewed source is split like any other.

    Identical texts are colocated unless their total size exceeds a shard, which `group_split`
    flags. A shard deviates from the mean size by at most the largest text or colocated group, so
    very long or very few texts may leave a shard empty. Slots are contiguous from 0, in a
    deterministic pseudorandom order. Each input row produces one output row regardless of its id,
    including duplicates. Columns not used in `carry` or `dimensions` are ignored, and empty input
    produces empty output.
    """
    assignments = _assign_shards_and_slots(
        docs, shards, target_bytes, dimensions, carry, row_overhead
    )
    return assignments.select("carried.*", "size", "shard", "slot", "group_split")


def write_shards(
    docs: DataFrame,
    path: str,
    target_bytes: int,
    dimensions: Sequence[str] | None = None,
) -> None:
    """Write each shard as one Parquet file containing `slot` and the full `row`, sorted by slot.

    Files are written to `<path>/shard=<n>`. `path` must not already exist.
    """
    assignments = _assign_shards_and_slots(
        docs, None, target_bytes, dimensions, ["*"], row_overhead=16
    )
    rows = assignments.selectExpr("shard", "slot", "carried AS row").repartition(
        "shard"
    )
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_shards_and_slots(
    docs: DataFrame,
    shards: int | None,
    target_bytes: int | None,
    dimensions: Sequence[str] | None,
    carry: Sequence[Column | str],
    row_overhead: int,
) -> DataFrame:
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    if dimensions is None:
        length_expr = "n_chars" if "n_chars" in docs.columns else "length(text)"
        dimensions = [
            *(name for name in _CATEGORIES if name in docs.columns),
            f"log1p({length_expr})",
        ]
    if row_overhead < 1 or not dimensions:
        raise ValueError("rows need a positive overhead and at least one dimension")
    fields = docs.selectExpr(*dimensions).schema
    is_category = [not isinstance(field.dataType, NumericType) for field in fields]
    rows = docs.select(
        F.struct(*carry).alias("carried"),
        F.expr(f"coalesce(octet_length(text), 0) + {row_overhead}L AS size"),
        F.expr("xxhash64(coalesce(text, '')) AS text_hash"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.monotonically_increasing_id().alias("row_number"),
        F.array(*map(_dimension_value, dimensions, is_category)).alias("position"),
    )
    rows = stage(rows, "shard-rows")
    axes = range(len(dimensions))
    stats = rows.agg(
        F.count("*").alias("rows"), *_size_and_bounds_aggs("position", axes)
    ).first()
    total_bytes = stats.bytes or 0
    if shards is None:
        shards = max(1, math.ceil(total_bytes / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
        )

    rows = _with_colocation_key(rows, total_bytes / shards)
    units = rows.groupBy("unit").agg(
        F.sum("size").alias("size"), F.min("position").alias("at")
    )
    point = F.array(
        *(_coordinate(F.col("at")[i], stats.low[i], stats.high[i]) for i in axes)
    )
    points = stage(units.select("unit", "size", point.alias("point")), "shard-points")
    leaves = _build_kd_tree(points, shards, is_category).selectExpr(
        "unit", "node AS shard"
    )
    assignments = HotKeys.find(rows, ["unit"]).join(rows, leaves, ["unit"])
    return _with_slots(assignments, stats.rows // shards)


def _dimension_value(dimension: str, is_category: bool) -> Column:
    value = F.expr(dimension)
    if is_category:
        return F.xxhash64(value).cast("double")
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def _size_and_bounds_aggs(vector_col: str, axes: range) -> list[Column]:
    return [
        F.sum("size").alias("bytes"),
        F.array(*(F.min(F.col(vector_col)[i]) for i in axes)).alias("low"),
        F.array(*(F.max(F.col(vector_col)[i]) for i in axes)).alias("high"),
    ]


def _with_colocation_key(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """Add the colocation key `unit`: the text hash, or if oversized the row hash, then a unique key."""
    rows = rows.withColumns({"unit": F.col("text_hash"), "group_split": F.lit(False)})
    if (
        text_group_oversized := _in_oversized_group(rows, "text_hash", shard_bytes)
    ) is None:
        return rows
    rows = rows.withColumn("group_split", text_group_oversized)
    rows = rows.withColumn("unit", F.expr("if(group_split, row_hash, text_hash)"))
    if (
        row_group_oversized := _in_oversized_group(rows, "row_hash", shard_bytes)
    ) is None:
        return rows
    # Number each row's duplicates from 1 across partitions so input order cannot affect the splits.
    duplicates = OrderedGroups.of(
        rows.filter(row_group_oversized), ["unit"], ["row_number"]
    ).numbered("copy")
    duplicates = (
        duplicates.result().withColumn("unit", F.xxhash64("unit", "copy")).drop("copy")
    )
    return rows.filter(~row_group_oversized).unionByName(
        stage(duplicates, "shard-copies")
    )


def _in_oversized_group(rows: DataFrame, key: str, shard_bytes: float) -> Column | None:
    """Return a predicate for multi-row `key` groups larger than a shard, or None if none exist."""
    is_oversized = ((F.sum("size") > shard_bytes) & (F.count("*") > 1)).alias(
        "is_heavy"
    )
    # Safe to collect: there are fewer oversized groups than shards.
    hot_keys = [
        row[key]
        for row in rows.groupBy(key).agg(is_oversized).filter("is_heavy").collect()
    ]
    return (
        F.expr(f"{key} IN ({', '.join(f'{value}L' for value in hot_keys)})")
        if hot_keys
        else None
    )


def _coordinate(position: Column, low: float | None, high: float | None) -> Column:
    scaled = (
        F.lit(0) if low == high else (position / 2 - low / 2) / (high / 2 - low / 2)
    )
    quantized = F.coalesce(
        F.floor(scaled * ((1 << _COORDINATE_BITS) - 1)), F.lit(0)
    ).cast("long")
    return F.shiftleft(quantized, _TIE_BITS) + F.shiftrightunsigned(
        "unit", 64 - _TIE_BITS
    )


def _build_kd_tree(
    points: DataFrame, shards: int, is_category: Sequence[bool]
) -> DataFrame:
    """Assign each point to a leaf `node`. A node's id is the id of the first shard it covers."""
    points, shard_counts, root_widths = (
        points.withColumn("node", F.lit(0)),
        {0: shards},
        None,
    )
    axes = range(len(is_category))
    widths = F.array(*map(_axis_width, axes, is_category)).alias("widths")
    while shard_counts := {
        node: count for node, count in shard_counts.items() if count > 1
    }:
        if not (
            node_stats := points.groupBy("node")
            .agg(*_size_and_bounds_aggs("point", axes), widths)
            .collect()
        ):
            break
        root_widths = root_widths or node_stats[0].widths
        searches = {
            stats.node: _search(stats, shard_counts[stats.node], root_widths)
            for stats in node_stats
            if stats.node in shard_counts
        }
        splits = {
            node: {
                "axis": searches[node]["axis"],
                "last": threshold,
                "skip": shard_counts[node] // 2,
            }
            for node, threshold in _weighted_medians(points, searches).items()
        }
        points = _with_node_lookup(
            points, "cut", splits, "axis int, last long, skip int"
        )
        points = points.withColumn(
            "node", F.expr("node + if(point[cut.axis] > cut.last, cut.skip, 0)")
        ).drop("cut")
        left_counts = {node: split["skip"] for node, split in splits.items()}
        shard_counts = left_counts | {
            node + count: shard_counts[node] - count
            for node, count in left_counts.items()
        }
    return points


def _axis_width(axis: int, is_category: bool) -> Column:
    """Return a node's quantized coordinate range, or for unordered categories their count minus 1.

    Quantization limits the number of distinct values, so the collected set is bounded.
    """
    quantized = F.shiftright(F.col("point")[axis], _TIE_BITS)
    return (
        F.size(F.collect_set(quantized)) - 1
        if is_category
        else F.max(quantized) - F.min(quantized)
    )


def _search(stats: Row, shards: int, root_widths: Sequence[int]) -> dict:
    """Return a node's split axis, search range and target byte count for its left child."""
    widths = [
        width / max(root_width, 1)
        for width, root_width in zip(stats.widths, root_widths)
    ]
    axis = widths.index(max(widths))
    left_bytes = max(1, stats.bytes * (shards // 2) // shards)
    return {
        "axis": axis,
        "low": stats.low[axis],
        "high": stats.high[axis],
        "goal": left_bytes,
    }


def _weighted_medians(
    points: DataFrame, searches: Mapping[int, dict]
) -> dict[int, int]:
    """Find each node's split closest to its byte target, as the left side's inclusive upper bound."""
    thresholds = {}
    while searches:
        binned = _with_node_lookup(
            points, "s", searches, "axis int, low long, high long, goal long"
        )
        binned = binned.withColumn("at", F.expr("point[s.axis]"))
        bin_number = F.expr(
            f"CASE WHEN at < s.low THEN -1 WHEN at > s.high THEN {_BINS} "
            f"ELSE (at - s.low) div ((s.high - s.low) div {_BINS} + 1) END AS bin"
        )
        histogram = binned.groupBy("node", "s.goal", bin_number).agg(
            F.sum("size").alias("bytes"),
            F.min("at").alias("low"),
            F.max("at").alias("high"),
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("node").orderBy("bin")
        )
        excess = histogram.withColumn("excess", cumulative_bytes - F.col("goal"))
        next_searches = {}
        for median_bin in excess.filter("excess >= 0 AND excess < bytes").collect():
            if median_bin.low == median_bin.high:
                thresholds[median_bin.node] = median_bin.low - (
                    2 * median_bin.excess > median_bin.bytes
                )
            else:
                bin_range = {"low": median_bin.low, "high": median_bin.high}
                next_searches[median_bin.node] = searches[median_bin.node] | bin_range
        searches = next_searches
    return thresholds


def _with_node_lookup(
    points: DataFrame, name: str, entries: Mapping[int, dict], schema: str
) -> DataFrame:
    """Add column `name` containing the entry for each point's node, or null if there is none."""

    def array_literal(values: list, element_schema: str) -> Column:
        return F.from_json(
            F.lit(json.dumps(values)), f"array<struct<{element_schema}>>"
        )

    if (max_node := max(entries, default=0)) <= _MAX_CONSTANT_NODE:
        node_entries = [entries.get(node) for node in range(max_node + 1)]
        return points.withColumn(
            name, F.get(array_literal(node_entries, schema), "node")
        )
    rows = [{"node": node, name: entry} for node, entry in entries.items()]
    one_row = points.sparkSession.range(0, 1, 1, 1)
    lookup_schema = f"node int, {name} struct<{schema}>"
    lookup_df = union_all(
        one_row.select(
            F.inline(array_literal(rows[i : i + _NODES_PER_TASK], lookup_schema))
        )
        for i in range(0, len(rows), _NODES_PER_TASK)
    )
    return points.join(F.broadcast(stage(lookup_df, "shard-nodes")), "node", "left")


def _with_slots(assignments: DataFrame, rows_per_shard: int) -> DataFrame:
    """Number each shard's rows in hash order, using hash-range buckets small enough for one task."""
    bucket_bits = max(6, (rows_per_shard // _ROWS_PER_BUCKET).bit_length())
    assignments = assignments.withColumn(
        "lane", F.shiftright("row_hash", 64 - bucket_bits)
    )
    columns = "carried", "size", "shard", "group_split", "lane", "row_hash"
    assignments = stage(assignments.select(*columns), "shard-lanes")
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    buckets = (
        assignments.groupBy("shard", "lane")
        .count()
        .withColumn("earlier", bucket_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("row_hash")
    )
    return assignments.join(buckets, ["shard", "lane"]).withColumn(
        "slot", F.col("earlier") + row_number - 1
    )
