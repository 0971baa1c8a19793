"""Test the FM-index and substring deduplication against brute-force reference implementations."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.kernels.arrays import lengths_to_offsets
from storepulse.llm.kernels.fm_index import FmIndex, WaveletTree
from storepulse.llm.repeated_substrings import remove_repeated_substrings
from tests.llm import by_hand
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, read_table, to_tuples


def sequences_strategy(alphabet):
    text_with_doc_id = st.tuples(st.text(alphabet, max_size=24), st.integers(0, 4))
    return st.lists(text_with_doc_id, min_size=1, max_size=6)


def flatten_sequences(sequences):
    words = np.array(
        [int(letter) for text, _ in sequences for letter in text], np.int64
    )
    return (
        words,
        lengths_to_offsets([len(text) for text, _ in sequences]),
        np.array([doc_id for _, doc_id in sequences]),
    )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=150), st.data())
@settings(deadline=None)
def test_wavelet_tree_range_count_and_minimum(values, data):
    low = data.draw(st.integers(0, len(values) - 1))
    span = np.array([[low], [data.draw(st.integers(low + 1, len(values)))]])
    tree = WaveletTree(np.array(values))
    range_values = values[low : span[1, 0]]
    assert tree.minimum(span) == [min(range_values)]
    assert np.diff(tree.descend(np.array(values[:1]), span)[:, 0]) == [
        range_values.count(values[0])
    ]


@given(sequences_strategy("12"), sequences_strategy("1112223"))
@settings(deadline=None, max_examples=200)
def test_matching_statistics(indexed, unindexed):
    def get_longest_match_length(suffix, query_doc_id):
        earlier_texts = [text for text, doc_id in indexed if doc_id < query_doc_id]
        return sum(
            any(suffix[:n] in text for text in earlier_texts)
            for n in range(1, len(suffix) + 1)
        )

    query_sequences = indexed + unindexed
    expected = [
        get_longest_match_length(text[i:], query_doc_id)
        for text, query_doc_id in query_sequences
        for i in range(len(text))
    ]
    assert (
        FmIndex(*flatten_sequences(indexed))
        .matching_statistics(*flatten_sequences(query_sequences))
        .tolist()
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, no_documents):
    tail = " ".join(LONG_TEXT.split()[-50:])
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"new {tail} old {tail}"),
        (21, tail.split(" ", 1)[1]),
    ]
    rows += [(22, tail.upper())] + [(23, generate_text(7, 120))] * 2
    result = to_tuples(remove_repeated_substrings(make_documents_df(spark, rows)))
    assert_same_rows(
        [(*row[:3], row[4]) for row in result], by_hand.without_repeats(rows, 50)
    )
    spans = {
        row[0]: [tuple(span.values()) for span in row[3]] for row in result if row[3]
    }
    assert spans == {
        20: [(1, 51), (52, 102)],
        12: [(0, 200)],
        23: [(0, 120)],
        2**63 - 1: [(0, 60)],
    }
    assert to_tuples(remove_repeated_substrings(no_documents)) == []


@pytest.mark.parametrize("window, shard_words", [(1, 10_000), (9, 10_000), (9, 400)])
def test_small_vocabulary_with_skewed_anchors(spark, hot_keys, window, shard_words):
    rng = Random(window)
    texts = (" ".join(rng.choices("aabc", k=rng.randrange(60))) for _ in range(150))
    rows = list(zip(rng.choices(range(200), k=150), texts))
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), window, shard_words
    ).drop("removed")
    assert_same_rows(to_tuples(result), by_hand.without_repeats(rows, window))


def test_substring_dedup_query_on_sample_documents(spark, medium_folder):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table(medium_folder, "documents")
    ]
    deduplicated_rows = by_hand.without_repeats(docs, 50)
    expected = [
        (*counts, sha256(text.encode()).hexdigest())
        for *counts, text in deduplicated_rows
    ]
    assert_same_rows(to_tuples(queries.substring_dedup(spark, medium_folder)), expected)
