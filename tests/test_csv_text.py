"""Tests that regex-based CSV parsing matches a character-by-character reference parser."""

from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.sources import csv_text
from storepulse.sources.uploads import inspect_files
from tests.support import by_hand
from tests.support.compare import to_tuples


def assert_parsing_matches_reference(spark, contents):
    files_df = spark.createDataFrame(
        pa.table({"id": range(len(contents)), "contenido": contents})
    )
    inspected_df = inspect_files(files_df.repartition(8)).withColumn(
        "charset", csv_text.charset("contenido")
    )
    parsed_df = (
        inspected_df.filter("NOT is_broken")
        .select(
            "id",
            F.posexplode(csv_text.blocks("text", 2)).alias("block_number", "block"),
        )
        .select(
            "*", F.posexplode(csv_text.records("block")).alias("position", "record")
        )
        .select("id", "block_number", "position", csv_text.fields("record"))
    )
    file_statuses = to_tuples(inspected_df.select("id", "charset", "is_broken"))
    actual = {
        n: (charset, None if is_malformed else [])
        for n, charset, is_malformed in file_statuses
    }
    for n, _, _, fields in sorted(to_tuples(parsed_df)):
        actual[n][1].append(fields)
    for n, content in enumerate(contents):
        charset, decoded = by_hand.decode(content)
        assert actual[n] == (charset, by_hand.parse(decoded)), content


def test_all_short_inputs_match_reference(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product('a,"\r\n', repeat=size)
    ]
    assert_parsing_matches_reference(
        spark, [(prefix + t).encode() for prefix in ("", "a,b\n") for t in texts]
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*'ñ😀 \\,,""\n\r\0\x85\N{BOM}', '""', "\r\n"]), max_size=30
        ),
        min_size=60,
    ),
    st.sampled_from(["utf-8", "utf-8-sig", "latin-1"]),
)
def test_longer_inputs_match_reference_across_encodings(spark, texts, encoding):
    contents = [
        ("a,b,c,d\n" + "".join(text)).encode(encoding, "replace") for text in texts
    ]
    assert_parsing_matches_reference(spark, contents)


def test_malformed_utf8_matches_reference(spark):
    # Deliberately malformed: an overlong encoding, a surrogate, a truncated sequence, a stray BOM.
    malformed = [
        b"\xc0\x80",
        b"\xed\xa0\x80",
        b"a\n\xc3",
        b"\xef\xbb\xbf\xf1",
        b"\xef\xbb\xbf",
    ]
    assert_parsing_matches_reference(spark, malformed)


def test_long_fields_and_files_do_not_overflow_the_stack(spark):
    long_field = '"' + 'dijo ""sí"",\r\n' * 50_000 + '"'
    contents = [
        f"a,b\n{long_field},x\n",
        "a,b\n" + '"x",y\r\r\n' * 50_000,
        f"a\n{long_field[:-1]}",
    ]
    assert_parsing_matches_reference(spark, [content.encode() for content in contents])


def test_all_short_quoted_records_match_reference(spark):
    records = (
        "".join(chars) for size in range(8) for chars in product('ñ,"', repeat=size)
    )
    assert_parsing_matches_reference(
        spark, [f'a,b,c,d\n"{record}"'.encode() for record in records]
    )


def test_simple_quotes_are_stripped_without_regex(spark, monkeypatch):
    def parse_fields(record):
        df = spark.createDataFrame([(record,)], "record string")
        return df.select(csv_text.fields("record")).first()[0]

    monkeypatch.setattr(csv_text, "_QUOTED_AND_REST", "(?!)()()")
    assert parse_fields('a,"ñ,b",""') == ["a", "ñ,b", ""]
    monkeypatch.setattr(csv_text, "_FIELD", "(?!)")
    assert parse_fields('"a","ñ,\nb",""') == ["a", "ñ,\nb", ""]
