"""Verify that splitting hot keys changes partitioning without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.operators import components
from storepulse.operators.features import latest_year
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import (
    HotKeys,
    expand_copies,
    fits_broadcast,
    join_lookup,
)
from tests.support.by_hand import connected_components
from tests.support.compare import assert_same_rows, to_tuples


@pytest.fixture
def one_third_hot(spark):
    key_expr = "IF(id % 3 = 0, 'hot', string(id div 30)) AS key"
    return spark.range(0, 600_000, 1, 8).selectExpr(key_expr, "id")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE coalescing and auto-broadcast so small shuffles keep all their partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def max_partition_share(df, column):
    """Return the fraction of rows in the largest partition."""
    by_partition = df.select(F.spark_partition_id().alias("task"), column).groupBy(
        "task"
    )
    sizes = [
        size for _, size, _ in by_partition.agg(F.count("*"), F.max(column)).collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_high_frequency_keys_are_hot(one_third_hot):
    hot = HotKeys.find(one_third_hot, ["key"])
    assert to_tuples(
        one_third_hot.filter(hot.holds(["key"])).select("key").distinct()
    ) == [("hot",)]
    assert not HotKeys.find(one_third_hot, ["id"])


def test_window_distributes_hot_key_across_partitions(one_third_hot, fixed_partitions):
    numbered_df = (
        OrderedGroups.of(one_third_hot, ["key"], ["id"]).numbered("seq").result()
    )
    assert numbered_df.filter("key = 'hot' AND seq != id div 3 + 1").isEmpty()
    assert max_partition_share(numbered_df, "seq") < 0.25


def test_join_distributes_hot_key_across_partitions(one_third_hot, fixed_partitions):
    counts_df = one_third_hot.groupBy("key").count()
    joined_df = HotKeys.find(one_third_hot, ["key"]).join(
        one_third_hot, counts_df, ["key"]
    )
    assert joined_df.count() == 600_000
    assert max_partition_share(joined_df, "count") < 0.25


def test_latest_year_filter_distributes_hot_key_across_partitions(
    one_third_hot, fixed_partitions
):
    df = one_third_hot.withColumn("anio", F.expr("IF(id = 0, 2025, 2026)"))
    latest_df = latest_year(df, ["key"])
    assert latest_df.count() == 599_999
    assert max_partition_share(latest_df, "id") < 0.25


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_groups_match_native_window_functions(spark, hot_keys, keys):
    rng = random.Random(0)
    group_keys = [None] * 90 + ["a"] * 150 + ["b"] * 5 + ["c", "c", "d"]
    sort_keys = rng.sample(range(1000), len(group_keys))
    rows = [(key, n, rng.randrange(-5, 50)) for key, n in zip(group_keys, sort_keys)]
    df = spark.createDataFrame(rows, "key string, n int, value long")

    sliced = OrderedGroups.of(df, keys, ["n"])
    assert sliced.is_sliced
    actual = (
        sliced.running_sum("so_far", "value")
        .running_max("peak", "IF(value < 0, so_far, NULL)")
        .previous("before", "value")
        .following("after", "value")
        .total("all", "value")
    )
    window = Window.partitionBy(*keys)
    expected_df = df.withColumn(
        "so_far", F.sum("value").over(window.orderBy("n"))
    ).withColumns(
        {
            "peak": F.expr("max(IF(value < 0, so_far, NULL))").over(
                window.orderBy("n")
            ),
            "before": F.lag("value").over(window.orderBy("n")),
            "after": F.lead("value").over(window.orderBy("n")),
            "all": F.sum("value").over(window),
        }
    )
    assert_same_rows(actual.result(), expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_keys, how):
    keys = ["hot"] * 20 + ["unmatched"] * 9 + [None] * 9 + ["cold", "lonely"]
    df = spark.createDataFrame([(key, 1) for key in keys], "key string, value int")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold", 2), (None, 3)], "key string, extra int"
    )
    assert not fits_broadcast(lookup_df)
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert fits_broadcast(spark.range(100).selectExpr("repeat('x', 1000) AS text"))
    assert not fits_broadcast(
        spark.range(100).selectExpr("repeat('x', 1000000) AS text")
    )


def test_copies_are_expanded_in_chunks(spark, hot_keys):
    counts_df = spark.createDataFrame([(n,) for n in (1, 3, 4, 6, 10)], "copies long")
    expected = [(n, copy) for n in (1, 3, 4, 6, 10) for copy in range(1, n + 1)]
    assert_same_rows(to_tuples(expand_copies(counts_df, "copies")), expected)


def test_connected_components_of_chains_and_stars_across_partitions(
    spark, hot_keys, fixed_partitions
):
    rng = random.Random(0)
    chain = rng.sample(range(-2000, 2000), 1500)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(5001, 5500))]
    edges += [
        (rng.randrange(6000, 6400), rng.randrange(6400, 6800)) for _ in range(400)
    ]
    edges += [*edges[:50], (2**63 - 1, -(2**63)), (5000, 5000)]

    actual = {}
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in to_tuples(components.connected_components(edges_df)):
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, connected_components(edges))
    )
