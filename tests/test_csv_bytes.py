"""Tests that vectorized CSV record and field parsing matches a sequential reference parser."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.sources import csv_bytes, csv_splits, csv_text
from storepulse.sources.csv_folder import CsvSheet
from storepulse.sources.sheets import DEALS
from tests.support import by_hand, made_up
from tests.support.compare import assert_same_rows, to_tuples

WIDE_HEADER = "," * 9 + "\n"


def texts(alphabet, max_length):
    """Generate all strings over the alphabet up to max_length, including malformed CSV."""
    return [
        "".join(t)
        for size in range(max_length + 1)
        for t in product(alphabet, repeat=size)
    ]


def has_unclosed_quote(text):
    return by_hand.parse(WIDE_HEADER + text) is None


def open_deals_sheet(spark, folder, rows):
    (folder / "ventas.csv").write_text(made_up.to_csv_text(["Uso", "Segmento"], rows))
    return CsvSheet.open(spark, str(folder), DEALS)


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_fields_match_reference_for_all_short_records(encoding):
    def is_single_record(text):
        newline_offsets = (n for n, char in enumerate(text) if char == "\n")
        return not has_unclosed_quote(text) and all(
            has_unclosed_quote(text[:n]) for n in newline_offsets
        )

    records = [text for text in texts('ñ,"\r\n', 7) if is_single_record(text)]
    encoded = pa.array([text.encode(encoding) for text in records])
    actual = csv_bytes.fields(encoded, encoding == "utf-8").to_pylist()
    for text, fields in zip(records, actual, strict=True):
        assert [fields] == (by_hand.parse(f"{WIDE_HEADER}{text}\n")[1:] or [[""]]), text


@pytest.mark.parametrize("before", ["", '"\n'])
def test_record_ends_match_reference_for_all_short_inputs(before):
    for text in texts('a,"\n', 6):
        lines = text.split("\n")
        ends = [
            n
            for n in range(1, len(lines) + 1)
            if not has_unclosed_quote(before + "\n".join(lines[:n]))
        ]
        assert (
            list(csv_bytes.find_record_ends(pa.array(lines, pa.binary()), bool(before)))
            == ends
        ), text


def test_quote_state_matches_reference_for_all_short_lines(spark, tmp_path):
    lines = texts('ñ,"\r', 6)
    (tmp_path / "ventas.csv").write_bytes("\n".join(lines).encode())
    lines_df = csv_splits.SplitFiles.scan(spark, str(tmp_path)).lines
    expected = [
        (line, has_unclosed_quote(line), has_unclosed_quote(f'"\n{line}'))
        for line in lines
    ]
    assert_same_rows(
        to_tuples(lines_df.select("line", "from_outside", "from_inside")), expected
    )


def test_lines_with_simple_balanced_quotes_skip_regex(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splits, "ends_inside_quotes", lambda text: F.lit(True))
    rows = [("Soya,Sorgo", 'el "grande" 2')] * 5
    assert to_tuples(open_deals_sheet(spark, tmp_path, rows).rows()) == rows


def test_multiline_records_are_parsed_without_regex(spark, tmp_path, monkeypatch):
    rows = [(f'nota\n"{n}"', "Soya,Sorgo") for n in range(50)]
    csv_sheet = open_deals_sheet(spark, tmp_path, rows)
    monkeypatch.setattr(
        csv_text, "fields", lambda record: F.array(F.lit("by a pattern"))
    )
    assert_same_rows(to_tuples(csv_sheet.rows()), rows)


def test_only_splits_around_a_cross_split_record_are_reparsed(
    spark, tmp_path, monkeypatch
):
    rows = [("y", "z")] * 9_000 + [("larga\n" * 600, "x")] + [("y", "z")] * 9_000
    original_as_records = csv_splits._as_records
    line_counts = []

    def spy_as_records(lines, *widths):
        line_counts.append(lines.count())
        return original_as_records(lines, *widths)

    monkeypatch.setattr(csv_splits, "_as_records", spy_as_records)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert_same_rows(
            to_tuples(open_deals_sheet(spark, tmp_path, rows).rows()), rows
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    total_lines, reparsed_lines = line_counts
    assert total_lines == 18_602 and 600 < reparsed_lines < 3_000
