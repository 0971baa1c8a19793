"""Test the trie-based similarity join against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.kernels import trie
from storepulse.llm.near_duplicates import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tests.llm import by_hand
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df
from tests.support.by_hand import connected_components
from tests.support.compare import assert_same_rows, read_table, records, to_tuples


def make_similar_fingerprints(count):
    """Generate chains, clusters and near misses by flipping bits in earlier fingerprints."""
    rng = Random(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        distance = rng.choice([1, 2, 3, 4, 5, 32])
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def reference_groups(rows):
    fingerprints = [by_hand.simhash(text) for _, text in rows]
    group_by_fingerprint = {
        fp: group for group in by_hand.hamming_groups(fingerprints, 3) for fp in group
    }
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(
        (r[0], fp) for r, fp in zip(rows, fingerprints) if r[0] is not None
    ):
        min_id_by_group.setdefault(group_by_fingerprint[fingerprint], doc_id)
    return [
        (row[0], fp, min_id_by_group.get(group_by_fingerprint[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_trie_traversal_finds_each_close_pair_once(monkeypatch, max_bits):
    monkeypatch.setattr(trie, "_PAIRS_AT_A_TIME", 50)
    keys = np.unique(
        np.array(make_similar_fingerprints(400), np.uint64) >> np.uint64(1)
    )
    pairs = np.hstack(list(trie.find_close_leaf_pairs(keys, 1, max_bits))).T.tolist()
    differing_bits = keys[:, None] ^ keys
    is_close = np.triu(np.bitwise_count(differing_bits) <= max_bits, 1)
    is_required = is_close & (
        np.bitwise_count(differing_bits >> np.uint64(32)) <= max_bits // 2
    )
    assert all(is_close[a, b] for a, b in pairs)
    assert (
        sorted(pair for pair in pairs if is_required[tuple(pair)])
        == np.argwhere(is_required).tolist()
    )


@pytest.mark.parametrize("node_leaves", [100_000, 90])
def test_hamming_link_components_match_brute_force(spark, node_leaves):
    fingerprints = make_similar_fingerprints(1_200)
    signed_rows = np.array(fingerprints, np.uint64).view(np.int64)[:, None].tolist()
    edges = to_tuples(
        hamming_links(
            spark.createDataFrame(signed_rows, "fingerprint long"), 3, node_leaves
        )
    )
    groups = connected_components([(a % 2**64, b % 2**64) for a, b in edges])
    expected = {
        group for group in by_hand.hamming_groups(fingerprints, 3) if len(group) > 1
    }
    assert set(map(frozenset, groups)) == expected


def test_groups_and_deduplicates_edge_case_rows(spark, hot_keys):
    rows = [*EDGE_CASE_ROWS, (15, f"{LONG_TEXT} and a little more")]
    docs = make_documents_df(spark, rows)
    expected = reference_groups(rows)
    actual = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in to_tuples(near_duplicate_groups(docs))
    ]
    assert_same_rows(actual, expected)
    assert (15, 14) in [(doc_id, group_id) for doc_id, _, group_id in actual]

    canonical_rows = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert_same_rows(
        drop_near_duplicates(docs),
        records(make_documents_df(spark, list(canonical_rows))),
    )


def test_empty_input(no_documents):
    assert to_tuples(near_duplicate_groups(no_documents)) == []


def test_simhash_groups_query_on_sample_documents(spark, medium_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(medium_folder, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(rows)
    ]
    assert_same_rows(to_tuples(queries.simhash_groups(spark, medium_folder)), expected)
