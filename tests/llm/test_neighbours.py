"""Test hash-based nearest neighbour search against a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import neighbours, queries
from storepulse.llm.kernels.multi_index import (
    Quantizer,
    HashTableShard,
    MultiIndexHasher,
)
from storepulse.llm.neighbours import VectorIndex
from storepulse.llm.tasks import probe_shards
from tests.llm import by_hand
from tests.support.compare import assert_same_rows, read_table, records, to_tuples


def make_embeddings_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["row", "code", "query", "score", "shard", "length"], F.lit("clash")
    )
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumns(conflicting_columns)


@pytest.mark.parametrize("bits, rows", [(64, 1), (64, 3_000), (13, 500), (1, 9)])
def test_probing_finds_exactly_the_codes_within_the_radius(bits, rows):
    codes = np.random.default_rng(0).integers(2**bits, size=rows, dtype=np.uint64)
    hasher = MultiIndexHasher.plan(bits, rows, sections=8)
    query_codes = codes[:10] ^ np.uint64(1)
    shard_rows = [
        np.nonzero(hasher.sections(codes) == n)[1] for n in range(hasher.count)
    ]
    shards = [
        HashTableShard(hasher, n, codes[indices])
        for n, indices in enumerate(shard_rows)
    ]
    assert hasher.probed_sections(query_codes, 0).shape[1] == 1
    for radius in {0, 1, 5, bits // 3, bits // 2, bits}:
        for code, shard_ids in zip(
            query_codes, hasher.probed_sections(query_codes, radius)
        ):
            matches = np.hstack(
                [
                    shard_rows[n][shards[n].within_radius(code, radius)]
                    for n in shard_ids
                ]
            )
            assert sorted(matches) == list(
                np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            )


def test_learned_rotation_assigns_each_cluster_a_distinct_code():
    rng = np.random.default_rng(0)
    centres = np.array([[3, 0], [0, 3], [-3, 0], [0, -3]]) + 50
    points = np.repeat(centres, 100, axis=0) + rng.normal(0, 0.4, (400, 2))
    codes = Quantizer.fit(points, 64).codes(points).reshape(4, 100)
    assert sorted(map(sorted, map(set, codes.tolist()))) == [[0], [1], [2], [3]]


def test_search_handles_invalid_vectors_ties_and_radius_expansion(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [0.0, 1.0]),
        (4, [0.0, -1.0]),
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(edge_cases, start=20), (None, [1.0, 0.1])]
    )
    index = VectorIndex.build(df, k=1, target_recall=0.1)
    assert index.radius == 0
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, query in valid_rows[:4]
        for rank, (score, vec_id) in enumerate(
            by_hand.nearest_neighbours(valid_rows, query_id, query, 4), start=1
        )
    ]
    assert_same_rows(to_tuples(index.search(df, k=4).drop("bits")), expected)


def test_search_only_matches_vectors_of_the_same_dimension(spark):
    rows_2d = [(n, [1.0, float(n)]) for n in range(5)]
    rows_3d = [(n, [1.0, 0.0, float(n * n)]) for n in range(5, 8)]
    df = make_embeddings_df(spark, rows_2d + rows_3d)
    expected = [
        (query_id, rank, vec_id, score)
        for rows in (rows_2d, rows_3d)
        for query_id, query in rows
        for rank, (score, vec_id) in enumerate(
            by_hand.nearest_neighbours(rows, query_id, query, 4), start=1
        )
    ]
    assert_same_rows(
        to_tuples(VectorIndex.build(df, 4).search(df, 4).drop("bits")), expected
    )


def test_vectors_are_shuffled_once_regardless_of_query_count(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(300, 32)), 30, axis=0)
    df = make_embeddings_df(spark, list(enumerate(rng.normal(vectors, 1e-9).tolist())))
    index = VectorIndex.build(df, shard_bytes=1 << 16)
    shuffle_stats = []

    def probe_shards_spy(indexed_df, probes_df, *args):
        shuffle_stats.append(
            ("embedding" in indexed_df.columns, indexed_df.count(), probes_df.count())
        )
        return probe_shards(indexed_df, probes_df, *args)

    monkeypatch.setattr(neighbours, "probe_shards", probe_shards_spy)
    hits = to_tuples(index.search(df))
    assert len(hits) == 90_000 and all(hit[0] // 30 == hit[2] // 30 for hit in hits)
    (tables_have_vectors, _, probe_count), (_, fetched_count, _) = shuffle_stats
    assert (
        not tables_have_vectors and probe_count <= 2 * 9_000 and fetched_count == 9_000
    )


def test_recall_across_shards_with_skewed_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 80))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, rows)
    index = VectorIndex.build(
        df, sample_rows=500, sample_queries=60, shard_bytes=1 << 19
    )
    assert index.radius < 32
    assert index.recall(df.filter("vec_id % 100 = 0")) >= 0.9


def test_empty_index_returns_no_results(spark):
    index = VectorIndex.build(make_embeddings_df(spark, []))
    assert to_tuples(index.search(make_embeddings_df(spark, [(0, [1.0])]))) == []


def test_nearest_neighbours_query_on_sample_embeddings(spark, data_root):
    folder = str(data_root / "sf0.1")
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_table(folder, "embeddings")
    }
    query_ids = [vec_id for vec_id in embeddings if vec_id % 100 == 0]
    expected = {
        (q, n)
        for q in query_ids
        for _, n in by_hand.nearest_neighbours(embeddings.items(), q, embeddings[q], 10)
    }
    hits = records(queries.nearest_neighbours(spark, folder))
    assert len(hits) == len(expected)
    assert sum(
        (hit["query_id"], hit["vec_id"]) in expected for hit in hits
    ) >= 0.9 * len(expected)
    for hit in hits:
        distance = math.dist(embeddings[hit["query_id"]], embeddings[hit["vec_id"]])
        assert hit["score"] == pytest.approx(distance, rel=1e-14)
