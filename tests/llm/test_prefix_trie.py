"""Test the prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh128_digest

from storepulse.llm.conversations.prefix_trie import PrefixTrie
from storepulse.llm.kernels.z_fast_trie import ZFastTrie, two_fattest
from tests.llm import by_hand
from tests.support.compare import assert_same_rows, read_table, to_tuples

STRINGS = st.lists(st.text("ab", min_size=1, max_size=12), max_size=12)

EDGE_CASE_TURNS = [
    (1, 0, "user", "hello there"),
    (1, 1, "assistant", "hi"),
    (2, None, "user", "hello there"),
    (2, -5, "assistant", "hi"),
    (3, 7, "user", "hello there"),
    (4, 0, None, None),
    (5, 0, "", ""),
    (6, 0, "us", "erhello there"),
    (7, 0, "user", "hello there"),
    (7, 0, "user", "hello there"),
    (8, 1, "user", "zebra"),
    (8, 1, "user", "hello there"),
    (None, 0, "user", "nobody's"),
    (-(2**63), 0, "user", "long\ttext " * 50_000),
    (2**63 - 1, 0, "user", "long\ttext " * 50_000),
    (100_000, 3, "user", "hello there"),
]


def path(text):
    return b"".join(
        xxh128_digest(text[:end].encode()) for end in range(1, len(text) + 1)
    )


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    conflicting_columns = (
        "depth digest words place count tie row node parent path shard high low".split()
    )
    return df.coalesce(3).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("clash"))
    )


def assert_trie_matches_reference(trie, rows):
    nodes = to_tuples(trie.with_ending_digests().drop("node", "parent"))
    assert_same_rows(nodes, by_hand.prefix_nodes(by_hand.ordered_turns(rows)))


def test_two_fattest_has_most_trailing_zeros():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda n: n & -n
            )


@given(STRINGS, STRINGS, st.text("ab", max_size=14))
def test_fat_binary_search_finds_longest_common_prefix(
    first_batch, second_batch, query
):
    trie = ZFastTrie()
    terminal_nodes = trie.insert(list(map(path, first_batch))) + trie.insert(
        list(map(path, second_batch))
    )
    strings = first_batch + second_batch
    assert [terminal.bottom for terminal in terminal_nodes] == list(map(len, strings))
    prefixes = {text[:end] for text in strings for end in range(1, len(text) + 1)}
    assert sum(node.bottom - node.top for node in trie.by_handle.values()) == len(
        prefixes
    )
    node, prefix_length = trie.exit_point(path(query))
    assert prefix_length == max(
        (len(commonprefix([query, text])) for text in strings), default=0
    )
    assert node.top < prefix_length <= node.bottom or node is trie.root


def test_deep_trie_search_has_logarithmic_probe_count():
    class ProbeCountingDict(dict):
        probes = 0

        def get(self, handle):
            self.probes += 1
            return super().get(handle)

    trie = ZFastTrie()
    trie.insert([path("a" * length + "b") for length in range(500)])
    trie.by_handle = ProbeCountingDict(trie.by_handle)
    assert trie.exit_point(path("a" * 400 + "c" * 100))[1] == 400
    assert trie.by_handle.probes <= 9


def test_handles_edge_case_turns_and_returns_node_texts(spark):
    trie = PrefixTrie.of(make_conversations_df(spark, EDGE_CASE_TURNS), with_texts=True)
    assert_trie_matches_reference(trie, EDGE_CASE_TURNS)
    shared_turns_df = (
        trie.with_last_turns().filter("conv_id = 1").select("role", "text", "n_convs")
    )
    assert_same_rows(
        to_tuples(shared_turns_df), [("user", "hello there", 6), ("assistant", "hi", 2)]
    )


@pytest.mark.parametrize("max_crown_strands", [0, 9])
def test_skewed_and_long_conversations_with_small_chunks(
    spark, hot_keys, max_crown_strands
):
    rng = Random(max_crown_strands)
    conversations = [
        "".join(rng.choices("aab", k=rng.randint(1, 9))) for _ in range(60)
    ]
    conversations += ["aba"] * 40 + ["ab" * 100, "ab" * 70 + "b" * 30, "ab" * 33]
    rows = [
        (conv_id * 5_000, turn, "user", f"{letter} word")
        for conv_id, conversation in enumerate(
            rng.sample(conversations, len(conversations))
        )
        for turn, letter in enumerate(conversation)
    ]
    size_options = {
        "strand_turns": 4,
        "batch_turns": 50,
        "max_crown_strands": max_crown_strands,
    }
    assert_trie_matches_reference(
        PrefixTrie.of(make_conversations_df(spark, rows), **size_options), rows
    )


def test_empty_input(spark):
    assert (
        to_tuples(PrefixTrie.of(make_conversations_df(spark, [])).with_ending_digests())
        == []
    )


def test_sample_conversations_match_reference(spark, medium_folder):
    rows = [tuple(row.values()) for row in read_table(medium_folder, "conversations")]
    assert_trie_matches_reference(
        PrefixTrie.of(make_conversations_df(spark, rows)), rows
    )
