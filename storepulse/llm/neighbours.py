"""Approximate nearest neighbour search using multi-index hashing.

Each vector is quantized to a learned binary code. The hash tables for the code substrings store
only row ids and codes, and are partitioned by key. A query probes the sections that can contain a
code within its Hamming radius. Candidates are then re-ranked by exact distance in the task that
holds their page of vectors, so a search shuffles each vector once regardless of the query count.

The radius is calibrated on the data: it is the smallest that reaches the target recall for sampled
queries, measured against their exact neighbours among all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    flatten_lists,
    list_array,
    concat_ranges,
)
from storepulse.llm.kernels.multi_index import (
    MAX_BITS,
    Quantizer,
    HashTableShard,
    MultiIndexHasher,
)
from storepulse.llm.kernels.strings import pack_values, unpack_values
from storepulse.llm.tasks import BatchHandler, bounded_sample, probe_shards, share
from storepulse.operators.skew import union_all
from storepulse.storage.scratch import stage

_QUERY_COLUMNS = ("query", "vec_id", "embedding", "code")
_HIT_SCHEMA = "query long, query_id long, vec_id long, score double, bits int"
_ENTRY_BYTES = 64
_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class VectorIndex:
    """An index of quantized `vec_id` and `embedding` rows, searched by Euclidean distance.

    A row is excluded, both as a query and as a neighbour, if its id is null or its vector is null,
    all zeros, or contains a null or non-finite value. Codes are learned for the most common
    dimension. Vectors of any other dimension use exact search among vectors of that dimension.
    Duplicate rows count as separate neighbours. Other columns are ignored, and an empty index
    returns no results.
    """

    rows: DataFrame
    size: int
    pages: int
    quantizer: Quantizer
    radius: int
    shard_bytes: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 10,
        target_recall: float = 0.98,
        sample_rows: int = 10_000,
        sample_queries: int = 200,
        shard_bytes: int = 32 << 20,
    ) -> VectorIndex:
        """Index all valid rows, fitting the quantizer on at most `sample_rows` of them.

        The radius is calibrated to reach `target_recall` at `k` on `sample_queries` sampled rows.
        """
        vectors = _filter_valid_embeddings(embeddings)
        dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        most_common, total_values = dim_counts.selectExpr(
            "max(struct(count, length))", "coalesce(sum(count * (length + 8)), 0)"
        ).first()
        size, dim = most_common or (0, 1)
        matches_dim = F.size("embedding") == dim
        sample = bounded_sample(
            vectors.filter(matches_dim), sample_rows, "vec_id", "embedding"
        )
        quantizer = Quantizer.fit(
            _to_matrix(sample.toArrow()) if size else np.ones((1, 1)), MAX_BITS
        )

        parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
        rows = _quantize_vectors(vectors, quantizer)
        num_pages = max(parallelism, math.ceil(8 * total_values / shard_bytes))
        rows = rows.withColumn("page", F.pmod(F.xxhash64("row"), num_pages))
        index = cls(rows, size, num_pages, quantizer, quantizer.bits, shard_bytes)
        calibration_queries = bounded_sample(
            rows.filter(matches_dim), sample_queries, "vec_id", "code"
        )
        distances = (
            index.exact_search(calibration_queries, k)
            .select("bits")
            .toArrow()["bits"]
            .to_numpy()
        )
        if not len(distances):
            return index
        return replace(
            index, radius=int(np.quantile(distances, target_recall, method="higher"))
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id`, the Euclidean `score` and Hamming distance `bits`.

        Each distinct query returns its `k` nearest candidates, ordered by distance and then by id.
        Rows with the query's own id are excluded. If a query has fewer than `k` candidates, its
        radius is expanded until it has enough or the radius covers all rows.
        """
        pending = self._prepared(queries)
        radius = self.radius
        results = []
        has_code = F.isnotnull("code")
        while radius < self.quantizer.bits and not pending.filter(has_code).isEmpty():
            hits = self._ranked(
                self._candidates(pending.filter(has_code), k, radius), k
            )
            hits = stage(hits, "neighbours")
            completed = hits.filter(F.col("rank") == k).select("query")
            pending = stage(pending.join(completed, "query", "left_anti"), "queries")
            results.append(hits.join(completed, "query", "left_semi"))
            radius += 1 << len(results)
        if not results or not pending.isEmpty():
            results.append(self._ranked(self._whole_pages(pending), k))
        return union_all(results).drop("query")

    def exact_search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run a brute-force search over all rows, with the same output schema as `search`."""
        return self._ranked(self._whole_pages(self._prepared(queries)), k).drop("query")

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall at `k` of `search`, or 1 if there are no true neighbours."""
        ground_truth, retrieved = (
            search(queries, k).select("query_id", "vec_id").distinct()
            for search in (self.exact_search, self.search)
        )
        joined = ground_truth.join(
            retrieved.withColumn("found", F.lit(1)), ground_truth.columns, "left"
        )
        return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1D)").first()[0]

    def _prepared(self, queries: DataFrame) -> DataFrame:
        return _quantize_vectors(
            _filter_valid_embeddings(queries).distinct(), self.quantizer
        ).withColumnRenamed("row", "query")

    def _candidates(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return one row per query, page and section, with the packed `rows` within `radius`."""
        spark = queries.sparkSession
        rows_per_shard = max(1, self.shard_bytes // _ENTRY_BYTES)
        num_sections = max(2, math.ceil(self.size / rows_per_shard))
        substrings = MultiIndexHasher.plan(self.quantizer.bits, self.size, num_sections)
        entries = stage(self._entries(substrings, k), "hash-tables")

        # Salt skewed sections across several shards; a probe must then visit all of them.
        counts = entries.groupBy("section").count().toArrow()
        shard_counts = np.zeros(substrings.count, np.int64)
        shard_counts[counts["section"].to_numpy()] = -(
            -counts["count"].to_numpy() // rows_per_shard
        )
        shard_ranges = share(spark, (lengths_to_offsets(shard_counts), shard_counts))

        @F.arrow_udf("long")
        def assign_shard(sections: pa.Array, salts: pa.Array) -> pa.Array:
            first_shard, num_shards = (
                values[sections.to_numpy()] for values in shard_ranges.value
            )
            return pa.array(first_shard + salts.to_numpy() % num_shards)

        @F.arrow_udf("array<long>")
        def get_shards_to_probe(codes: pa.Array) -> pa.Array:
            sections = substrings.probed_sections(codes.to_numpy(), radius)
            first_shard, num_shards = (
                values[sections] for values in shard_ranges.value
            )
            return list_array(
                lengths_to_offsets(num_shards.sum(axis=1)),
                concat_ranges(first_shard.ravel(), num_shards.ravel()),
            )

        sharded_entries = entries.withColumn(
            "shard", assign_shard("section", F.hash("row"))
        )
        shard = F.explode(get_shards_to_probe.asNondeterministic()("code")).alias(
            "shard"
        )
        probes = queries.select(*_QUERY_COLUMNS, shard)
        output_schema = probes.withColumn(
            "rows", F.lit(None).cast("binary")
        ).schema.toNullable()
        return probe_shards(
            sharded_entries,
            probes,
            partial(_load_hash_table_shard, substrings, radius),
            output_schema,
        )

    def _entries(self, substrings: MultiIndexHasher, k: int) -> DataFrame:
        """Return `row`, `page`, `code` and `section`, with one entry per row and hash table.

        Ties are broken by id, so only the k + 1 smallest ids among identical vectors can be
        neighbours. The rest are dropped.
        """

        @F.arrow_udf("array<long>")
        def assign_sections(codes: pa.Array) -> pa.Array:
            sections = substrings.sections(codes.to_numpy()).T
            return list_array(
                np.arange(len(sections) + 1) * sections.shape[1], sections.ravel()
            )

        quantized = self.rows.filter("code IS NOT NULL").withColumn(
            "embedding", F.xxhash64("embedding")
        )
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy("code", "embedding").orderBy("vec_id")
        )
        eligible = quantized.withColumn("copy", duplicate_rank).filter(
            f"copy <= {k + 1}"
        )
        section = F.explode(assign_sections.asNondeterministic()("code")).alias(
            "section"
        )
        return eligible.select("row", "page", "code", section)

    def _whole_pages(self, queries: DataFrame) -> DataFrame:
        page_expr = f"explode(sequence(0L, {self.pages - 1}L)) AS shard"
        return queries.selectExpr(*_QUERY_COLUMNS, page_expr, "X'' AS rows")

    def _ranked(self, candidates: DataFrame, k: int) -> DataFrame:
        """Return each query's `k` nearest candidates. An empty `rows` selects the entire page."""
        pages = self.rows.withColumnRenamed("page", "shard")
        hits = probe_shards(pages, candidates, partial(_load_page, k), _HIT_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy("score", "vec_id")
        )
        ranked = hits.withColumn("rank", rank).filter(f"rank <= {k}")
        return ranked.select("query", "query_id", "rank", "vec_id", "score", "bits")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)


def _quantize_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Stage the vectors with a `row` id and a binary `code`, null on a dimension mismatch."""
    shared_quantizer = share(vectors.sparkSession, quantizer)
    dim = len(quantizer.mean)

    @F.arrow_udf("long")
    def quantize(embeddings: pa.Array) -> pa.Array:
        matches_dim = pc.list_value_length(embeddings).to_numpy() == dim
        codes = np.zeros(len(embeddings), np.uint64)
        codes[matches_dim] = shared_quantizer.value.codes(
            flatten_lists(embeddings.filter(matches_dim))[0].reshape(-1, dim)
        )
        return pa.array(codes.view(np.int64), mask=~matches_dim)

    columns = {"code": quantize("embedding"), "row": F.monotonically_increasing_id()}
    return stage(vectors.withColumns(columns), "coded-vectors")


def _load_hash_table_shard(
    substrings: MultiIndexHasher, radius: int, entries: pa.Table
) -> BatchHandler:
    entries = entries.sort_by("page")
    row_ids, pages, codes = (
        entries[name].to_numpy() for name in ("row", "page", "code")
    )
    shard = HashTableShard(
        substrings, entries["section"][0].as_py(), codes.view(np.uint64)
    )

    def find_candidates(probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(probes), _QUERIES_PER_BATCH):
            queries = probes.slice(start, _QUERIES_PER_BATCH).select(_QUERY_COLUMNS)
            query_codes = queries["code"].to_numpy().view(np.uint64)
            matches = [shard.within_radius(code, radius) for code in query_codes]
            query_indices = np.repeat(
                np.arange(len(query_codes)), list(map(len, matches))
            )
            matches = np.concatenate(matches)
            offsets = find_run_offsets(
                pages[matches] * len(query_codes) + query_indices
            )
            columns = (
                *queries.take(query_indices[offsets[:-1]]).columns,
                pages[matches[offsets[:-1]]],
            )
            yield pa.record_batch(
                [*columns, pack_values(row_ids[matches], offsets)],
                [*_QUERY_COLUMNS, "shard", "rows"],
            )

    return find_candidates


def _load_page(k: int, page: pa.Table) -> BatchHandler:
    page = page.sort_by("row").combine_chunks()
    dims = pc.list_value_length(page["embedding"]).to_numpy()
    ids = page["vec_id"].to_numpy()

    @cache
    def get_vectors_by_dim(dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = np.flatnonzero(dims == dim)
        vectors = (
            _to_matrix(page.take(positions)) if len(positions) else np.zeros((0, dim))
        )
        return positions, page["row"].to_numpy()[positions], vectors

    def rank_candidates(queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors, candidate_rows = flatten_lists(queries["embedding"]), unpack_values(
            queries["rows"], np.int64
        )
        vectors, candidate_rows = (
            np.split(values, offsets[1:-1])
            for values, offsets in (vectors, candidate_rows)
        )
        hits = []
        for i, query_id in enumerate(queries["vec_id"].to_pylist()):
            positions, row_ids, matrix = get_vectors_by_dim(len(vectors[i]))
            candidates = np.searchsorted(
                row_ids, candidate_rows[i] if len(candidate_rows[i]) else row_ids
            )
            candidates = candidates[ids[positions[candidates]] != query_id]
            scores = np.sqrt(np.square(matrix[candidates] - vectors[i]).sum(axis=1))
            top_k = _smallest_k_indices(scores, ids[positions[candidates]], k)
            hits.append(
                (np.full(len(top_k), i), positions[candidates[top_k]], scores[top_k])
            )
        query_indices, positions, scores = map(np.concatenate, zip(*hits))
        hit_queries = queries.drop_columns("embedding").take(query_indices)
        xor_codes = pc.bit_wise_xor(
            hit_queries["code"], page["code"].take(positions)
        ).fill_null(0)
        columns = {
            "query": hit_queries["query"],
            "query_id": hit_queries["vec_id"],
            "vec_id": ids[positions],
        }
        hamming_distances = np.bitwise_count(
            xor_codes.to_numpy().view(np.uint64)
        ).astype(np.int32)
        yield pa.record_batch(columns | {"score": scores, "bits": hamming_distances})

    return rank_candidates


def _smallest_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest scores, breaking ties by smallest id."""
    threshold = np.partition(scores, k - 1)[k - 1] if len(scores) > k else np.inf
    candidates = np.flatnonzero(scores <= threshold)
    return candidates[np.lexsort((ids[candidates], scores[candidates]))[:k]]
