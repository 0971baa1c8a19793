"""Test BPE token IDs against tiktoken, offsets against the library tokenizer, and round trips."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from storepulse.llm import queries
from storepulse.llm.byte_pairs import BytePairCodec
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows, read_table, to_tuples

SPACES = "   \n\n\t\r\x1c\x85\xa0\u2003\u2028\u205f\u1680\u3000"
PIECES = [*SPACES, *"aßé1.'😀漢\u0301", "'s", "'ll", "the"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file()


@pytest.fixture(scope="module")
def encode():
    return by_hand.make_tiktoken_encoder().encode_ordinary


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_splitting_texts_preserves_ids_and_offsets(codec, encode, texts):
    for text, row in zip(
        texts, codec.encode_texts(pa.array(texts), offsets=True).to_pylist()
    ):
        assert row["ids"] == encode(text)
        assert (
            list(zip(row["starts"], row["ends"]))
            == codec.tokenizer.encode(text).offsets
        )


def test_edge_case_rows_round_trip(spark, encode, no_documents):
    codec = BytePairCodec.from_file()
    encoded_df = codec.encode(make_documents_df(spark, EDGE_CASE_ROWS))
    decoded_df = encoded_df.select("doc_id", "ids", codec.decoded_text(spark, "ids"))
    assert_same_rows(
        to_tuples(decoded_df),
        [(n, encode(text or ""), text or "") for n, text in EDGE_CASE_ROWS],
    )
    assert to_tuples(codec.encode(no_documents)) == []


def test_multibyte_characters_split_across_tokens(spark):
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)})
    (row,) = to_tuples(codec.encode(make_documents_df(spark, [(1, "a€b")])))
    assert row == (1, list("a€b".encode()), [0, 1, 1, 1, 2], [1, 2, 2, 2, 3])

    ids_df = spark.createDataFrame(
        [(row[1],), (row[1][:3],), (None,)], "ids array<int>"
    )
    decoded_columns = {
        "bytes": codec.decoded_bytes(spark, "ids"),
        "text": codec.decoded_text(spark, "ids"),
    }
    expected = [("a€b".encode(), "a€b"), (b"a\xe2\x82", "a\ufffd"), (b"", "")]
    assert to_tuples(ids_df.withColumns(decoded_columns).drop("ids")) == expected
    with pytest.raises(PythonException, match="256"):
        spark.sql("SELECT array(256) AS ids").select(decoded_columns["bytes"]).collect()


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError, match="single byte"):
        BytePairCodec({b"a": 0})


def test_token_round_trip_query_on_sample_documents(spark, small_folder, encode):
    expected = []
    for doc in read_table(small_folder, "documents"):
        ids = np.array(encode(doc["text"]), "<u4")
        digests = (
            sha256(content).hexdigest() for content in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(to_tuples(queries.token_round_trip(spark, small_folder)), expected)
