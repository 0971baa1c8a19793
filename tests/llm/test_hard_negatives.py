"""Test hard negative mining against a brute-force ranking of synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm.hard_negatives import NegativeMiner
from storepulse.llm.kernels.r_tree import Probe, RTree, Tiling
from tests.llm import by_hand
from tests.support.compare import assert_same_rows, read_table, to_tuples


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    conflicting_columns = (
        "row point shard fraction anchor anchor_id score rank windows floors".split()
    )
    return df.coalesce(3).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("clash"))
    )


def assert_matches_brute_force(spark, rows, every, **options):
    df = make_embeddings_df(spark, rows)
    actual = to_tuples(
        NegativeMiner.build(df, **options).mine(df.filter(f"vec_id % {every} = 0"))
    )
    assert actual
    assert_same_rows(
        actual, by_hand.hard_negatives(rows, lambda vec_id: vec_id % every == 0)
    )


@pytest.mark.parametrize("dimensions", [1, 2, 40])
def test_tiles_are_balanced_when_half_the_points_are_identical(dimensions):
    rng = np.random.default_rng(0)
    points = rng.integers(-9, 9, (4_000, dimensions + 1))
    fractions = rng.random(4_000)
    points[::2] = 0
    tiling = Tiling.fit(points, fractions, 30)
    counts = np.bincount(tiling.tiles(points, fractions))
    assert len(counts) == tiling.count >= 30 and counts.max() - counts.min() <= 1


@pytest.mark.parametrize("same_label", [False, True])
def test_rtree_finds_top_k_per_score_range_and_prunes_most_leaves(same_label):
    rng = np.random.default_rng(1)
    points = rng.integers([0, -40, -40], [4, 40, 40], (60_000, 3))
    ids = rng.permutation(len(points))
    tree = RTree(ids, points)
    score_ranges = [(100, 900), (-(10**6), 10**6), (5, 4), (10**6, 10**7)]
    for i in range(20):
        results = tree.best(
            Probe(ids[i], points[i], same_label, *np.transpose(score_ranges)), 7
        )
        scores = points[:, 1:] @ points[i, 1:]
        eligible = ((points[:, 0] == points[i, 0]) == same_label) & (ids != ids[i])
        for (min_score, max_score), actual in zip(score_ranges, results, strict=True):
            in_range = np.flatnonzero(
                eligible & (min_score <= scores) & (scores <= max_score)
            )
            top_k = in_range[np.lexsort((ids[in_range], -scores[in_range]))][:7]
            assert actual == list(zip(scores[top_k], ids[top_k]))
    assert tree.opened_leaves < 0.25 * 20 * len(points) / 256


def test_handles_edge_cases_ties_and_skew_across_shards(spark):
    rng = np.random.default_rng(2)
    rows = [(n, (rng.integers(-3, 4, 3) / 8).tolist(), n % 4) for n in range(1, 240)]
    rows += [(n, [0.25, 0.25, -0.001], n % 3) for n in range(240, 360)]
    rows += [
        *rows[8:12],
        (400, None, 1),
        (410, [0.5, None, 0.5], 1),
        (420, [math.nan, 0.5, 0.5], 2),
        (430, [0.5, -math.inf, 0.5], 2),
        (440, [0.5, 0.5, 0.5], None),
        (None, [0.5, 0.5, 0.5], 1),
        (450, [0.0, 0.0, 0.0], 1),
        (460, [], 2),
        (470, [0.3], 3),
        (480, [0.3, 0.3, 0.3, 9.0], 3),
        (490, [0.3, 0.1, 0.2], 77),
        (500, [0.3, 0.1, 0.2], -8),
        (510, [-0.3, -0.1, -0.2], -8),
    ]
    assert_matches_brute_force(spark, rows, every=10, shard_bytes=500)


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: (100, 0), 2: (91, 1), 3: (90, 1), 4: (30, 1), 5: (29, 1), 0: (1, 0)}
    df = make_embeddings_df(
        spark, [(n, [x / 256], label) for n, (x, label) in scores.items()]
    )
    miner = NegativeMiner.build(df)
    anchor_df = df.filter("vec_id = 0")
    assert to_tuples(miner.positives(anchor_df)) == [(0, 1, 1, 100)]
    assert_same_rows(
        to_tuples(miner.mine(anchor_df)), [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 30)]
    )


def test_handles_empty_input_and_rejects_int64_score_overflow(spark):
    empty_df = make_embeddings_df(spark, [])
    anchor_df = make_embeddings_df(spark, [(1, [1.0], 0)])
    assert to_tuples(NegativeMiner.build(empty_df).mine(anchor_df)) == []
    with pytest.raises(ValueError, match="vector 7"):
        NegativeMiner.build(make_embeddings_df(spark, [(7, [1e30], 0)]))


def test_matches_brute_force_on_sample_embeddings(spark, medium_folder):
    rows = [tuple(row.values()) for row in read_table(medium_folder, "embeddings")]
    assert_matches_brute_force(spark, rows, every=100)
