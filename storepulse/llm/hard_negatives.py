"""Exact hard negative mining for contrastive training, using an STR-packed R-tree.

Vectors are quantized to integers, so scores are exact and reproducible across machines. The top of
the tree partitions all rows into shards of bounded size, and a limited number of bounding boxes
around them is broadcast. An anchor is routed only to shards whose boxes could contain a row with
the right label and a score in one of its score windows. Each task builds an R-tree for its shard
once and streams the anchors through it.

The rows are therefore shuffled once for positives and once for negatives, regardless of the number
of anchors, and only each shard's top-k rows are merged. Pruning works well on clustered or
low-dimensional vectors. On uniformly distributed high-dimensional vectors, most leaves are scanned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storepulse.llm.kernels.arrays import flatten_lists, concat_ranges
from storepulse.llm.kernels.r_tree import BoundingBoxes, Probe, RTree, Tiling
from storepulse.llm.tasks import BatchHandler, bounded_sample, probe_shards, share
from storepulse.storage.scratch import stage

_HIT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor", "window", "score", "vec_id"), pa.int64())
)
_MAX_SCORE = 2**63 - 1
# Limits on values held by the driver, for the shard boundary sample and the top-level boxes.
_MAX_SAMPLE_VALUES = 1 << 23
_MAX_BOX_VALUES = 1 << 20
_SAMPLED_ROWS_PER_SHARD = 64


@dataclass(frozen=True)
class NegativeMiner:
    """A search index over rows of `vec_id`, `embedding` and an integer `label`.

    Each component x is quantized to floor(`scale` * x), and a row's score is its inner product with
    the anchor. Results are ranked by descending score, then ascending id. A row is excluded if its
    id, label or vector is null, or a component is null or not finite. Shorter vectors are
    zero-padded. Duplicate rows are each returned once. Other columns are ignored, and an empty
    table gives no results. Raises ValueError if a score could overflow 64 bits.
    """

    rows: DataFrame
    top_boxes: BoundingBoxes
    dimensions: int
    scale: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, scale: int = 256, shard_bytes: int = 32 << 20
    ) -> NegativeMiner:
        """Index every valid row. A bounded sample is used only to choose shard boundaries."""
        spark = embeddings.sparkSession
        shape_exprs = "count(*)", "greatest(max(size(embedding)), 1)"
        row_count, dimensions = (
            _filter_valid_embeddings(embeddings).selectExpr(*shape_exprs).first()
        )
        rows = _points(_filter_valid_embeddings(embeddings), dimensions, scale)
        width = dimensions + 1
        rows = rows.withColumn(
            "fraction", F.pmod(F.xxhash64("row"), 1 << 30) / (1 << 30)
        )

        parallelism = spark.sparkContext.defaultParallelism
        num_shards = max(parallelism, math.ceil(row_count * width * 8 / shard_bytes))
        sample_size = max(
            1, min(_SAMPLED_ROWS_PER_SHARD * num_shards, _MAX_SAMPLE_VALUES // width)
        )
        sample = bounded_sample(rows, sample_size, "row").toArrow()
        num_tiles = min(num_shards, -(-sample_size // _SAMPLED_ROWS_PER_SHARD))
        tiling = Tiling(np.zeros(0), [])
        if row_count:
            tiling = Tiling.fit(
                _to_matrix(sample["point"]), sample["fraction"].to_numpy(), num_tiles
            )
        broadcast_tiling = share(spark, tiling)

        @F.arrow_udf("long")
        def assign_tile(points: pa.Array, fractions: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_tiling.value.tiles(_to_matrix(points), fractions.to_numpy())
            )

        # Split each tile into several shards if the sample is too small to give one tile per shard.
        shards_per_tile = -(-num_shards // tiling.count)
        shard = assign_tile("point", "fraction") * shards_per_tile + F.pmod(
            F.hash("row"), shards_per_tile
        )
        rows = stage(
            rows.select(shard.alias("shard"), "vec_id", "point"), "tiled-points"
        )
        shards_per_box = math.ceil(
            tiling.count * shards_per_tile * width / _MAX_BOX_VALUES
        )
        return cls(
            rows, _build_top_level_boxes(rows, width, shards_per_box), dimensions, scale
        )

    def positives(self, anchors: DataFrame, k: int = 5) -> DataFrame:
        """Return the top `k` rows per anchor that have the same label and a different id.

        The columns are `anchor_id`, `rank`, `positive_id` and `positive_score`. Duplicate anchors
        count once.
        """
        anchors = self._anchors(anchors)
        hits = self._positives(anchors, k).join(anchors, "anchor")
        return hits.selectExpr(
            "anchor_id", "rank", "vec_id AS positive_id", "score AS positive_score"
        )

    def mine(
        self,
        anchors: DataFrame,
        positives: int = 5,
        negatives: int = 10,
        percents: tuple[int, int] = (30, 90),
    ) -> DataFrame:
        """Return the top `negatives` rows with a different label for each anchor-positive pair.

        Scores must lie within the inclusive `percents` range of the positive's score: hard enough
        to be useful for training, but not so high that the row is likely a mislabeled positive.
        A positive with a score below 0 gets no negatives. The columns are `anchor_id`,
        `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.
        """
        anchors = self._anchors(anchors)
        low, high = (f"CAST(score AS decimal(24)) * {percent}" for percent in percents)
        windows = self._positives(anchors, positives).selectExpr(
            "*",
            f"bigint(ceil({low} / 100)) AS floor",
            f"bigint(floor({high} / 100)) AS ceiling",
        )
        sorted_windows = F.expr(
            "sort_array(collect_list(struct(rank, vec_id, score, floor, ceiling)))"
        )
        windows = (
            windows.where("floor <= ceiling")
            .groupBy("anchor")
            .agg(sorted_windows.alias("windows"))
        )
        anchor_windows = stage(anchors.join(windows, "anchor"), "windows")
        probes = anchor_windows.selectExpr(
            *anchors.columns, "windows.floor AS floors", "windows.ceiling AS ceilings"
        )
        hits = self._search(probes, negatives, same_label=False)
        return hits.join(anchor_windows.drop("point"), "anchor").selectExpr(
            "anchor_id",
            "windows[int(window)].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "windows[int(window)].score AS positive_score",
            "score AS negative_score",
        )

    def _anchors(self, anchors: DataFrame) -> DataFrame:
        points = _points(
            _filter_valid_embeddings(anchors).distinct(), self.dimensions, self.scale
        )
        return points.withColumnsRenamed({"row": "anchor", "vec_id": "anchor_id"})

    def _positives(self, anchors: DataFrame, k: int) -> DataFrame:
        full_score_range = (
            f"array(-{_MAX_SCORE}) AS floors",
            f"array({_MAX_SCORE}) AS ceilings",
        )
        return self._search(
            anchors.selectExpr("*", *full_score_range), k, same_label=True
        )

    def _search(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return `rank`, `vec_id` and `score` of the top `k` rows per `anchor` and `window`."""
        broadcast_boxes = share(probes.sparkSession, self.top_boxes)

        @F.arrow_udf("array<long>")
        def find_candidate_shards(rows: pa.Array) -> pa.Array:
            boxes = broadcast_boxes.value
            probes = _iter_probes(pa.RecordBatch.from_struct_array(rows), same_label)
            candidate_boxes = (boxes.promising(probe)[0] for probe in probes)
            shards = [
                concat_ranges(boxes.first[idx], (boxes.end - boxes.first)[idx])
                for idx in candidate_boxes
            ]
            return pa.array(shards, pa.list_(pa.int64()))

        shards = find_candidate_shards.asNondeterministic()(F.struct("*"))
        routed_probes = probes.withColumn("shard", F.explode(shards))
        load_shard = partial(_load_shard, k=k, same_label=same_label)
        hits = probe_shards(
            self.rows, routed_probes, load_shard, from_arrow_schema(_HIT_SCHEMA)
        )
        rank_window = Window.partitionBy("anchor", "window").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).where(
            f"rank <= {k}"
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", "embedding"
    )
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return rows.dropna().where(all_finite)


def _points(valid_embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Stage a `row` id, `vec_id` and `point`, which is the label then the quantized vector."""
    quantized = f"transform(embedding, x -> floor({scale} * double(x)))"
    padded = f"concat(array(label), {quantized}, array_repeat(0L, {dimensions}))"
    point = f"slice({padded}, 1, {dimensions + 1})"
    rows = valid_embeddings.selectExpr(
        "monotonically_increasing_id() AS row", "vec_id", f"{point} AS point"
    )
    rows = stage(rows, "points")
    limit = math.isqrt(_MAX_SCORE // dimensions)
    may_overflow = f"exists(slice(point, 2, {dimensions}), x -> x NOT BETWEEN -{limit} AND {limit})"
    if overflow_row := rows.where(may_overflow).select("vec_id").first():
        raise ValueError(
            f"scores of vector {overflow_row.vec_id} could exceed 64 bits; lower the scale"
        )
    return rows


def _build_top_level_boxes(
    rows: DataFrame, width: int, shards_per_box: int
) -> BoundingBoxes:
    coordinates = rows.selectExpr(
        f"shard div {shards_per_box} AS box", "posexplode(point) AS (axis, x)"
    )
    bounds = coordinates.groupBy("box", "axis").agg(
        F.min("x").alias("low"), F.max("x").alias("high")
    )
    bounds = bounds.toArrow().sort_by([("box", "ascending"), ("axis", "ascending")])
    box, low, high = (
        bounds[c].to_numpy().reshape(-1, width) for c in ("box", "low", "high")
    )
    return BoundingBoxes(
        low, high, box[:, 0] * shards_per_box, (box[:, 0] + 1) * shards_per_box
    )


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(points)[0].reshape(len(points), -1)


def _iter_probes(rows: pa.RecordBatch, same_label: bool) -> Iterator[Probe]:
    windows = (
        map(np.array, rows[column].to_pylist()) for column in ("floors", "ceilings")
    )
    ids = rows["anchor_id"].to_pylist()
    points = _to_matrix(rows["point"])
    for vec_id, point, *score_bounds in zip(ids, points, *windows):
        yield Probe(vec_id, point, same_label, *score_bounds)


def _load_shard(rows: pa.Table, k: int, same_label: bool) -> BatchHandler:
    tree = RTree(rows["vec_id"].to_numpy(), _to_matrix(rows["point"]))

    def search_batch(probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hits = [
            (anchor, window, *hit)
            for anchor, probe in zip(
                probes["anchor"].to_pylist(), _iter_probes(probes, same_label)
            )
            for window, top_hits in enumerate(tree.best(probe, k))
            for hit in top_hits
        ]
        yield pa.record_batch(
            list(np.array(hits, np.int64).reshape(-1, 4).T), schema=_HIT_SCHEMA
        )

    return search_batch
