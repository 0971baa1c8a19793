"""Exact Jaccard similarity self-join, partitioned into tiles by size band.

Similar sets have similar sizes and share one of their rarest shingles. Sets are therefore grouped
into candidate buckets (the `circle` column), keyed by a size band and the first set in that band
with the same rare shingle. Each bucket is split into tiles of bounded weight. Within a tile,
popcounts of hashed bitmaps give an upper bound on each overlap, and only the pairs that pass this
filter are intersected as sorted arrays.

A bucket with several tiles is usually one cluster of near-duplicates. Two different tilings connect
such a cluster at linear cost. Only the sets outside the bucket's largest component are then
compared with all other tiles. Tasks return spanning forests, which avoids comparing or writing
every pair in a cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.jaccard.rarest import select_rarest_shingles
from storepulse.llm.kernels.shingle_sets import Tile, shingle_sets
from storepulse.llm.kernels.strings import pack_values, unpack_values
from storepulse.llm.tasks import map_shards, map_texts, text_digest
from storepulse.operators.components import connected_components
from storepulse.operators.skew import balanced_join, join_lookup
from storepulse.storage.scratch import stage

# Fixed overhead added to each set's weight, in shingles, to bound the number of sets per tile.
_SET_WEIGHT = 128
# Small tiles connect a near-duplicate cluster just as well, and spread it over more tasks.
_FIRST_TILE_SETS = 128
_MIN_BAND_RATIO = 1.05


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A shingle is `shingle_words` consecutive words. Words are split on ASCII whitespace, with A to Z
    lowercased, and shingles are compared by 64-bit hashes. `tile_shingles` bounds the data a task
    holds in memory and doesn't affect the groups.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent in (0, 100]")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the connected component's smallest id.

        A text with fewer words than a shingle counts as one shingle. Null, empty and blank texts
        have no shingles and are never linked. Long texts are not truncated, and the threshold is
        inclusive. Every input row gives one output row, including duplicates. Rows with a null id
        can be linked but never supply the component id. Other columns are ignored, and empty input
        gives an empty result.
        """
        doc_digests, texts = self._rows_and_texts(docs)
        _, components = self._graph(docs, texts)
        linked = stage(texts.select("node", "first").join(components, "node"), "linked")
        component_ids = linked.groupBy("component").agg(
            F.min("first").alias("linked_first")
        )
        members = balanced_join(linked.drop("first"), component_ids, ["component"])
        labeled_texts = texts.drop("marks").join(members, "node", "left")
        return balanced_join(doc_digests, labeled_texts, ["digest"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, coalesce(linked_first, first)) AS component_id",
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return enough edges to connect the distinct texts of each component in `groups`.

        Each edge has the smallest id of each of its two texts, as `doc_id` and `other_id`, and the
        sizes of the `intersection` and `union` of their shingle sets.
        """
        _, texts = self._rows_and_texts(docs)
        edges = self._graph(docs, texts)[0].distinct()
        for endpoint in "ab":
            endpoint_texts = texts.selectExpr(
                f"node AS {endpoint}", f"struct(first, size) AS {endpoint}_text"
            )
            edges = balanced_join(stage(edges, "links"), endpoint_texts, [endpoint])
        return edges.selectExpr(
            "a_text.first AS doc_id",
            "b_text.first AS other_id",
            "intersection",
            "a_text.size + b_text.size - intersection AS union",
        )

    def _rows_and_texts(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's `digest`, and a `node` per distinct text with its min id as `first`."""
        doc_digests = docs.select(
            "doc_id", text_digest(), F.octet_length("text").alias("bytes")
        )
        doc_digests = stage(doc_digests, "digests")
        text_bytes = doc_digests.selectExpr("coalesce(sum(bytes), 0)").first()[0]
        texts = select_rarest_shingles(
            docs, text_bytes, self.shingle_words, self.percent
        )
        texts = texts.join(
            doc_digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest"
        )
        nodes = texts.withColumn("node", F.monotonically_increasing_id())
        return doc_digests.drop("bytes"), stage(nodes, "texts")

    def _graph(self, docs: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the spanning edges (`a`, `b`) and the `component` of each linked `node`."""
        members = stage(self._circles(texts), "circles")
        candidate_nodes = texts.select("digest", "node").join(
            members.select("node"), "node", "left_semi"
        )
        candidate_texts = join_lookup(
            docs.select(text_digest(), "text"), candidate_nodes, ["digest"]
        )
        shingles = map_texts(docs.sparkSession, self._packed_sets, "binary").alias(
            "shingles"
        )
        sets = stage(
            candidate_texts.dropDuplicates(["node"]).select("node", shingles), "sets"
        )

        num_tiles = F.greatest(
            self._tiles("sum(weight)"), F.ceil(F.count("*") / _FIRST_TILE_SETS)
        )
        buckets = members.groupBy("circle").agg(num_tiles.alias("tiles"))
        members = stage(balanced_join(members, buckets, ["circle"]), "tiled")
        tilings = members.selectExpr(
            "*", "explode(sequence(1L, least(tiles, 2))) AS tiling"
        )
        tiles = tilings.selectExpr(
            "xxhash64(circle, tiling, pmod(xxhash64(node, tiling), tiles)) AS shard",
            "node",
            "node AS component",
            "0 AS side",
        )
        edges = self._tile_links(tiles, sets)
        components = connected_components(edges)
        multi_tile_members = members.filter("tiles > 1")
        if multi_tile_members.isEmpty():
            return edges, components
        labeled = multi_tile_members.join(components, "node", "left")
        labeled = labeled.withColumn("component", F.coalesce("component", "node"))
        extra_edges = self._tile_links(
            self._stray_tile_pairs(stage(labeled, "crowded")), sets
        )
        edges = edges.union(extra_edges)
        return edges, (
            components if extra_edges.isEmpty() else connected_components(edges)
        )

    def _circles(self, texts: DataFrame) -> DataFrame:
        """Return bucket members (`circle`, `node`, `weight`). Similar sets always share a bucket."""
        band_ratio = max((100 / self.percent) ** 3, _MIN_BAND_RATIO)

        def band_expr(size: str) -> str:
            return f"floor(ln({size}) / {math.log(band_ratio)}D)"

        min_match_size = f"(size * {self.percent} + 99) div 100"
        banded = texts.filter("size(marks) > 0").selectExpr(
            "*",
            f"explode(sequence({band_expr(min_match_size)}, {band_expr('size')})) AS band",
        )
        postings = banded.selectExpr("node", "size", "band", "explode(marks) AS mark")
        node_bounds = F.min("node").alias("host"), F.max("node").alias("last")
        representatives = postings.groupBy("band", "mark").agg(*node_bounds)
        members = balanced_join(
            postings,
            representatives.filter("host != last").drop("last"),
            ["band", "mark"],
        )
        return members.selectExpr(
            "xxhash64(band, host) AS circle", "node", f"size + {_SET_WEIGHT} AS weight"
        ).distinct()

    def _stray_tile_pairs(self, members: DataFrame) -> DataFrame:
        """Within each bucket, pair each tile outside the largest component with every tile."""
        component_weights = members.groupBy("circle", "component").agg(
            F.sum("weight").alias("weight")
        )
        buckets = component_weights.groupBy("circle").agg(
            F.expr("max(struct(weight, component)).component AS main"),
            self._tiles("max(weight)").alias("main_tiles"),
            self._tiles("sum(weight) - max(weight)").alias("strays"),
        )
        tiled = balanced_join(
            members, buckets.filter("strays > 0"), ["circle"]
        ).selectExpr(
            "*",
            "if(component = main, strays + pmod(xxhash64(node), main_tiles),"
            " pmod(xxhash64(node), strays)) AS tile",
            "explode(sequence(0L, strays - 1 + if(component = main, 0, main_tiles))) AS other",
        )
        return tiled.selectExpr(
            "xxhash64(circle, least(tile, other), greatest(tile, other)) AS shard",
            "node",
            "component",
            "int(sign(tile - other)) AS side",
        )

    def _tiles(self, weight_expr: str) -> Column:
        return F.expr(
            f"({weight_expr} + {self.tile_shingles - 1}) div {self.tile_shingles}"
        )

    def _packed_sets(self, texts: pa.Array) -> pa.Array:
        return pack_values(*shingle_sets(texts, self.shingle_words))

    def _tile_links(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        schema = "a long, b long, intersection long"
        return stage(
            map_shards(tiles.join(sets, "node"), self._link_tile, schema), "links"
        )

    def _link_tile(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        tile = Tile(*unpack_values(rows["shingles"], np.uint64))
        components = rows["component"].to_numpy()
        sides = rows["side"].to_numpy()
        if edges := list(tile.spanning_links(components, sides, self.percent)):
            *endpoints, intersection_sizes = np.transpose(edges)
            a, b = np.sort(rows["node"].to_numpy()[endpoints], axis=0)
            yield pa.record_batch({"a": a, "b": b, "intersection": intersection_sizes})
