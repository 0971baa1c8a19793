"""Tests that CSV exports are read from disk with every field value preserved."""

import random
import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.operators.funnel import store_funnel
from storepulse.sources import csv_splits
from storepulse.sources.csv_folder import CsvSheet, refusing_exports
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import DEALS, KPIS, LEADS, RESULTS, VISITS, ExportError
from storepulse.storage.scratch import stage
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import to_csv_text, make_df, generate_edge_case_rows


def cells(df):
    return [tuple(cell or "" for cell in row) for row in to_tuples(df)]


@pytest.fixture
def tiny_splits(spark):
    """Force many input splits and Arrow batches so even small files are split mid-record."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [[], ["\n", "\r\n"]])
def test_all_short_fields_round_trip(spark, tmp_path, tiny_splits, line_end, breaks):
    texts = [
        "".join(t)
        for size in range(4)
        for t in product([*'ñ", \\#', *breaks], repeat=size)
    ]
    rows = [(text, str(n), text) for n, text in enumerate(texts)]
    content = to_csv_text(["Uso", "Segmento", "Financiamiento"], rows, line_end)
    (tmp_path / "ventas.csv").write_bytes(content.encode())
    assert_same_rows(cells(CsvSheet.open(spark, str(tmp_path), DEALS).rows()), rows)


def test_long_fields_round_trip_across_splits(spark, tmp_path, tiny_splits, hot_keys):
    rng = random.Random(0)
    lines = ["sin comillas", "", 'a,"b",c', '"', ",", '1/2"']
    notes = [
        "\n".join(rng.choices(lines, k=rng.choice([1, 2, 5, 900]))) for _ in range(30)
    ]
    rows = [(note, '1/2"') for note in notes]
    rows += [("sin comillas\n" * 900, "x")] + [("y", "z")] * 2000
    (tmp_path / "ventas.csv").write_text(to_csv_text(["Uso", "Segmento"], rows))
    assert_same_rows(cells(CsvSheet.open(spark, str(tmp_path), DEALS).rows()), rows)


def test_reads_part_files_with_different_encodings_and_headers(spark, tmp_path):
    rng = random.Random(0)
    fields = [field for field in LEADS.fields if field.type == "string"]
    expected = []
    for part, encoding in enumerate(["utf-8", "utf-8-sig", "latin-1"] * 2):
        part_fields = fields if part < 3 else rng.sample(fields, len(fields))
        names = [field.name for field in part_fields]
        rows = [
            {
                n: (row[n] or "").encode(encoding, "replace").decode(encoding)
                for n in names
            }
            for row in generate_edge_case_rows(rng, LEADS, 30)
        ]
        content = to_csv_text(
            [field.header for field in part_fields], [row.values() for row in rows]
        )
        (tmp_path / f"part-{part}.csv").write_bytes(content.encode(encoding))
        expected += [tuple(row[field.name] for field in fields) for row in rows]
    actual_df = CsvSheet.open(spark, str(tmp_path), LEADS).rows()
    assert_same_rows(
        cells(actual_df.select(*(field.name for field in fields))), expected
    )


def test_handles_irregular_headers_short_records_and_empty_lines(spark, tmp_path):
    content = '\N{BOM}"Uso","dos\nlíneas",uso,Uso,Segmento\n\na,b,c,d,e\n\nf\n,,,,\n1/2",",",,,"g"h'
    (tmp_path / "ventas.csv").write_bytes(content.encode())
    actual_df = CsvSheet.open(spark, str(tmp_path), DEALS).rows()
    assert actual_df.columns == ["uso_dron", "segmento_venta"]
    assert_same_rows(
        cells(actual_df), [("a", "e"), ("f", ""), ("", ""), ('1/2"', "gh")]
    )


@pytest.mark.parametrize("content", ["", "\n\n", 'Uso,Segmento\na,"cortado\nb,c\n'])
def test_rejects_empty_and_truncated_files(spark, tmp_path, content):
    (tmp_path / "ventas.csv").write_text(content)
    with pytest.raises(ExportError, match="ventas.csv"):
        CsvSheet.open(spark, str(tmp_path / "ventas.csv"), DEALS).rows()


def test_strips_bom_only_at_start_of_file(spark, tmp_path, tiny_splits):
    rows = [(f"\N{BOM}{n}", "a\n\N{BOM}b") for n in range(900)]
    (tmp_path / "ventas.csv").write_text(
        to_csv_text(["Uso", "Segmento"], rows), "utf-8-sig"
    )
    assert_same_rows(cells(CsvSheet.open(spark, str(tmp_path), DEALS).rows()), rows)


@pytest.mark.parametrize(
    "name", ["_CRM.csv", "CRM 08:00.csv", "[1] 08:00", ".ñ {a} 100%.csv"]
)
def test_reads_file_with_special_characters_in_name(spark, tmp_path, tiny_splits, name):
    rows = [(f"nota\n{n}", "x") for n in range(500)]
    (tmp_path / name).write_text(to_csv_text(["Uso", "Segmento"], rows))
    assert_same_rows(
        cells(CsvSheet.open(spark, str(tmp_path / name), DEALS).rows()), rows
    )


def test_non_csv_source_is_mapped_by_column_name(spark):
    headers = [
        "Mes",
        "Prom. Tiempo Venta",
        "x",
        "CRM",
        "ventas",
        "Ventas",
        "Año",
        "Tienda",
    ]
    df = spark.createDataFrame([("Enero", 2.5, "x", 1, 3, 4, 2026.0, "Sur")], headers)
    cleaned_df = clean_results(HeaderMap.standard().bind(df, RESULTS))
    assert cleaned_df.first().asDict() == dict(
        tienda="Sur",
        anio=2026,
        mes="Enero",
        ventas=3,
        crm=1,
        tiempo_venta=2.5,
        efectividad=0,
    )


@pytest.mark.parametrize(
    "sheet", [RESULTS, KPIS, LEADS, VISITS], ids=lambda sheet: sheet.table
)
def test_operators_report_missing_required_columns(spark, sheet):
    for column in sheet.required:
        raw_dfs = {
            s: make_df(spark, s.table, []) for s in (RESULTS, KPIS, LEADS, VISITS)
        }
        raw_dfs[sheet] = raw_dfs[sheet].drop(column)
        with pytest.raises(
            ExportError, match=f"{sheet.table} lacks required columns: {column}$"
        ):
            clean_results(raw_dfs[RESULTS])
            clean_kpis(raw_dfs[KPIS])
            store_funnel(raw_dfs[LEADS], raw_dfs[VISITS])


@pytest.fixture(params=["una línea", "dos\nlíneas"])
def read_beside_a_note(request, spark, tmp_path):
    """Return a function that reads CSV content with a single-line or multiline record appended."""

    def read(content, line_end="\n"):
        path = tmp_path / "ventas [1] {a,b}?.csv"
        path.write_bytes(
            f'{content}"{request.param}"\n'.replace("\n", line_end).encode()
        )
        with refusing_exports():
            rows = cells(stage(CsvSheet.open(spark, str(path), DEALS).rows(), "cells"))
        rows.remove((request.param, ""))
        return rows

    return read


def test_multiline_field_does_not_affect_other_records(read_beside_a_note):
    assert read_beside_a_note("Uso,Segmento\nSu\rr,a\n \n#,\0\nUso,Segmento\n") == [
        ("Su\rr", "a"),
        (" ", ""),
        ("#", "\0"),
        ("Uso", "Segmento"),
    ]


def test_rejects_cr_only_line_endings(read_beside_a_note):
    with pytest.raises(ExportError, match="CR alone"):
        read_beside_a_note("Uso,Segmento\na,b\n", line_end="\r")


@pytest.mark.parametrize("record", ["a,b,,lost", "a,b,"])
def test_rejects_records_with_extra_fields(read_beside_a_note, record):
    with pytest.raises(ExportError, match=f"more cells than its header: {record}"):
        read_beside_a_note(f"Uso,Segmento\n{record}\n")


def test_header_can_start_after_first_split_and_span_splits(
    spark, tmp_path, tiny_splits
):
    content = "\r\n" * 2_000 + '"' + "larga\n" * 1_200 + '",Uso\nx,a\n'
    (tmp_path / "ventas.csv").write_bytes(content.encode())
    assert cells(CsvSheet.open(spark, str(tmp_path), DEALS).rows()) == [("a",)]


def test_only_cross_split_records_are_shuffled(spark, tmp_path, tiny_splits, capsys):
    rows = [(f"nota\n{n}\nlarga", "x") for n in range(2_000)]
    (tmp_path / "ventas.csv").write_text(to_csv_text(["Uso", "Segmento"], rows))
    csv_sheet = CsvSheet.open(spark, str(tmp_path), DEALS)
    assert csv_sheet.files.splits.count() > 10
    (df := csv_sheet.rows()).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"(?<!Broadcast)Exchange", plan)) == 1
    assert re.search(
        r" Exchange hashpartitioning\(seam.*\n.*\n.*Filter isnotnull\(seam", plan
    )
    assert df.select(F.spark_partition_id()).distinct().count() > 10


def test_reads_file_when_split_count_exceeds_broadcast_limit(
    spark, tmp_path, tiny_splits, monkeypatch
):
    monkeypatch.setattr(csv_splits, "_MAX_BROADCAST_SPLITS", 1)
    rows = [(f"nota\n{n}\nlarga", "x") for n in range(500)]
    (tmp_path / "ventas.csv").write_text(to_csv_text(["Uso", "Segmento"], rows))
    assert_same_rows(cells(CsvSheet.open(spark, str(tmp_path), DEALS).rows()), rows)


@pytest.mark.parametrize("broadcast_splits", [1, 1_000])
def test_single_line_records_are_parsed_in_the_jvm(
    spark, tmp_path, tiny_splits, monkeypatch, capsys, broadcast_splits
):
    monkeypatch.setattr(csv_splits, "_MAX_BROADCAST_SPLITS", broadcast_splits)
    rows = [
        row for n in range(400) for row in (("Uso", "Segmento"), (f'ñ, "{n}"', "x"))
    ]
    parts = {"utf-8-sig": rows, "latin-1": rows[:4], "utf-8": rows[:6]}
    for encoding, part_rows in parts.items():
        content = "\r\n" * 3 * len(part_rows) + to_csv_text(
            ["Uso", "Segmento"], part_rows, "\r\n"
        )
        (tmp_path / f"{encoding}.csv").write_bytes(content.encode(encoding))
    (df := CsvSheet.open(spark, str(tmp_path), DEALS).rows()).explain()
    assert "Arrow" not in capsys.readouterr().out
    assert_same_rows(cells(df), [row for part in parts.values() for row in part])


@pytest.mark.parametrize("note", ["una línea", "dos\nlíneas"])
def test_fails_when_split_boundaries_change_between_passes(
    spark, tmp_path, tiny_splits, note
):
    (tmp_path / "ventas.csv").write_text(to_csv_text(["Uso"], [(note,)] * 900))
    csv_sheet = CsvSheet.open(spark, str(tmp_path), DEALS)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1700")
    with pytest.raises(PySparkException, match="changed between the passes"):
        csv_sheet.rows().collect()
