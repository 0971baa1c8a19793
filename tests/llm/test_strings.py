"""Tests that the vectorized string kernels match their pure-Python equivalents."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm.kernels.strings import (
    hash_words,
    chunk_texts,
    split_normalized_words,
    split_words,
    word_digests,
)
from storepulse.llm.tasks import bounded_sample, sanitize_text
from tests.llm import by_hand
from tests.support.compare import to_tuples

TEXTS = st.lists(st.text("aBßÉ1 \t\n\x0b\x1c\xa0.’_漢", max_size=12), max_size=6)


def group_by_bounds(words, bounds):
    return [words[start:end].to_pylist() for start, end in pairwise(bounds)]


@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
@settings(deadline=None)
def test_word_splitting_matches_reference(texts, arrow_type):
    sliced = pa.array(["cut off", *texts], arrow_type)[1:]
    assert group_by_bounds(*split_words(sliced)) == list(map(by_hand.words, texts))
    assert group_by_bounds(*split_normalized_words(sliced)) == list(
        map(by_hand.plain_words, texts)
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_hash_is_independent_of_position(texts):
    words, _ = split_words(pa.array(["x" * 300, *texts], pa.string()))
    assert hash_words(words).tolist() == [
        hash_words(pa.array([w]))[0] for w in words.to_pylist()
    ]


def test_words_that_differ_in_one_byte_or_in_length_have_different_digests():
    words = ["\0" * length for length in range(70)]
    words += [
        "a" * i + "b" + "a" * (length - i)
        for length in range(70)
        for i in range(length)
    ]
    digests = word_digests(pa.array(words))
    assert len(set(digests)) == len(words)
    assert word_digests(pa.array(words[::-1])).tolist() == digests[::-1].tolist()


def test_chunking_does_not_split_individual_texts():
    texts = ["a" * size for size in (0, 5_000, 10, 10, 700, 0)]
    chunks = [chunk.to_pylist() for chunk in chunk_texts(pa.array(texts), 1_000)]
    assert chunks == [texts[:1], texts[1:2], texts[2:4], texts[4:5], texts[5:]]


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        to_tuples(bounded_sample(spark.range(0, 5_000, 1, n), 40, "id")) for n in (1, 7)
    )
    assert first == second and len(set(first)) == 40


def test_replaces_invalid_utf8(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    assert (
        spark.sql("SELECT string(X'61FF') AS text").select(sanitize_text()).first()[0]
        == "a\ufffd"
    )
