"""Tests that shards are balanced by size, clustered by metadata and numbered contiguously."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from storepulse.llm import queries, sharding
from storepulse.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import assert_same_rows, read_table, records, to_tuples


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_at_exact_weighted_quantiles(spark):
    sizes = Random(0).sample(range(1, 3_000), 400)
    docs = make_documents_df(spark, [(n, "x" * size) for n, size in enumerate(sizes)])
    assignments = assign_shards(docs, 3, dimensions=["doc_id", "'constant'"]).toPandas()
    assignments = assignments.sort_values("doc_id", ignore_index=True)
    cum_sizes = assignments["size"].cumsum()
    first = (cum_sizes - cum_sizes.iloc[-1] / 3).abs().idxmin()
    second = (cum_sizes - (cum_sizes[first] + cum_sizes.iloc[-1]) / 2).abs().idxmin()
    assert assignments.shard.tolist() == [
        int(n > first) + int(n > second) for n in range(400)
    ]


def test_splits_each_node_along_widest_dimension(spark):
    docs = make_documents_df(spark, [(n, f"{n:03d}") for n in range(256)])
    assignments = assign_shards(docs, 4, dimensions=["doc_id div 16", "doc_id % 16"])
    quadrants = [(n, 2 * (n // 128) + n % 16 // 8) for n in range(256)]
    assert_same_rows(to_tuples(assignments.select("doc_id", "shard")), quadrants)


def test_categorical_dimension_width_is_share_of_values(spark):
    docs = make_documents_df(spark, [(n, f"{n:03d}") for n in range(256)])
    dimensions = ["concat('site-', doc_id div 16)", "doc_id % 16"]
    assignments = assign_shards(docs, 16, dimensions=dimensions).toPandas()
    for _, ids in assignments.groupby(assignments.shard // 2).doc_id:
        assert ((ids // 16).nunique(), (ids % 16).nunique()) == (4, 8)
    for _, ids in assignments.groupby("shard").doc_id:
        assert ((ids // 16).nunique(), (ids % 16).nunique()) == (4, 4)


def reference_tree_shards(points, num_shards, first_shard=0):
    """Recursively sort and split (id, size, *coordinates) rows, returning (id, shard) pairs."""
    if num_shards == 1:
        return [(point[0], first_shard) for point in points]
    widths = np.ptp(np.array(points)[:, 2:], axis=0)
    points = sorted(points, key=lambda point: point[2 + widths.argmax()])
    cum_sizes = np.cumsum([point[1] for point in points])
    num_left = num_shards // 2
    split_index = 1 + np.abs(cum_sizes - cum_sizes[-1] * num_left / num_shards).argmin()
    left = points[:split_index]
    right = points[split_index:]
    return reference_tree_shards(left, num_left, first_shard) + reference_tree_shards(
        right, num_shards - num_left, first_shard + num_left
    )


@pytest.mark.parametrize("constant_nodes", [4, 100])
def test_tree_matches_recursive_reference(spark, monkeypatch, constant_nodes):
    monkeypatch.setattr(sharding, "_MAX_CONSTANT_NODE", constant_nodes)
    rng, factors = Random(1), (1, 38, 211)
    rows = [(n, f"{n} " + "x" * rng.randrange(2_000)) for n in range(601)]
    points = [
        (n, len(text) + 16, *(n * factor % 601 for factor in factors))
        for n, text in rows
    ]
    dimensions = [f"doc_id * {factor} % 601" for factor in factors]
    assignments = assign_shards(
        make_documents_df(spark, rows), 11, dimensions=dimensions
    )
    assert_same_rows(
        to_tuples(assignments.select("doc_id", "shard")),
        reference_tree_shards(points, 11),
    )


def test_oversized_group_splits_are_independent_of_input_order(spark, hot_keys):
    rows = [(n, "copy of many") for n in range(300)] + [(None, "the same row")] * 300
    rows += [(n, f"one of {n // 3:5}") for n in range(300, 600)]
    input_dfs = (
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[::-1]).repartition(5),
    )
    assignments, reordered = (
        assign_shards(docs, 4, carry=["doc_id", "text"]) for docs in input_dfs
    )
    assert_same_rows(assignments, reordered)
    assignments = assignments.toPandas()
    assert_contiguous_slots(assignments)
    assert assignments.shard.value_counts().between(222, 228).all()
    assert (
        assignments[assignments.doc_id >= 300].groupby("text").shard.nunique() == 1
    ).all()
    assert (assignments.group_split != (assignments.doc_id >= 300)).all()


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *((n, generate_text(n, 2_000)) for n in range(20, 120))],
    )
    dimensions = ["source", "double('NaN')", "n_chars * 1E305", "doc_id"]
    write_shards(docs, str(tmp_path / "shards"), 1_500_000, dimensions)
    shards = [
        pq.read_table(path)
        for path in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ]
    assert len(shards) == 2
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert_same_rows(
        [row for shard in shards for row in shard["row"].to_pylist()], records(docs)
    )


def test_fewer_documents_than_shards(spark, no_documents):
    assert to_tuples(assign_shards(no_documents, 40)) == []
    minimal_df = make_documents_df(spark, [(None, None)]).select("doc_id", "text")
    ((_, size, shard, slot, is_split),) = to_tuples(assign_shards(minimal_df, 3))
    assert (size, slot, is_split) == (16, 0, False) and shard in range(3)
    with pytest.raises(ValueError, match="either"):
        assign_shards(no_documents)


def test_shard_assignment_query_on_sample_documents(spark, medium_folder):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table(medium_folder, "documents")
    }
    assignments = queries.shard_assignment(spark, medium_folder).toPandas()
    actual = assignments[["doc_id", "size", "text_crc32"]].to_numpy().tolist()
    assert_same_rows(
        actual, [(n, len(text) + 16, crc32(text)) for n, text in texts.items()]
    )
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard")["size"].sum()
    groups = assignments.groupby("text_crc32")
    assert sizes.index.tolist() == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    assert (groups.shard.nunique() == 1).all()
