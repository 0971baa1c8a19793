"""Check header-based sheet detection and value-based column matching against reference results."""

import json
import os
from collections import Counter
from datetime import date, datetime

import pytest

from storepulse.cli import main
from storepulse.models import header_suggestions
from storepulse.plans import uploads as queries
from storepulse.sources import uploads
from storepulse.sources.recognition import Recognition, detect_file_names
from storepulse.sources.sheets import (
    DEALS,
    KPIS,
    LEADS,
    RESULTS,
    SHEETS,
    VISITS,
    ExportError,
)
from storepulse.sources.tables import Tables
from tests.support import by_hand, made_up
from tests.support.by_hand import ReferenceUploads
from tests.support.compare import assert_same_rows, records, to_tuples

CUTOFF = date(2026, 11, 9)


@pytest.fixture(scope="module", params=["odd_folder", "medium_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def published(path):
    return [
        json.loads(line)
        for part in path.glob("part*")
        for line in part.open(encoding="utf-8")
    ]


def reference_recognition(reference, file):
    """Return the expected sheet, error status and record count for a file."""
    if not (table := by_hand.parse(by_hand.decode(file["contenido"])[1])):
        return None, "broken", None
    mapped = {
        (sheet, name)
        for (sheet, header), name in reference.columns.items()
        if header in table[0]
    }
    scores = Counter(sheet for sheet, _ in mapped)
    best_matches = [sheet for sheet in scores if scores[sheet] == max(scores.values())]
    if len(best_matches) != 1:
        return None, "unknown", len(table) - 1
    required = {
        (h["archivo"], h["columna"]) for h in reference.header_map if h["requerida"]
    }
    has_missing_columns = any(
        sheet == best_matches[0] for sheet, _ in required - mapped
    )
    return (
        best_matches[0],
        "lacks_columns" if has_missing_columns else None,
        len(table) - 1,
    )


def test_uploads_are_recognised_regardless_of_file_name(spark, folder, tmp_path):
    reference = ReferenceUploads(folder)
    expected = []
    expected_names = []
    for zone, week in reference.folders:
        files = [
            file for key, file in reference.current.items() if key[:2] == (zone, week)
        ]
        files.sort(key=lambda file: (file["subido"], file["file_id"]))
        classified = [(file, *reference_recognition(reference, file)) for file in files]
        used = {
            sheet: file["archivo"] for file, sheet, error, _ in classified if not error
        }
        for file, sheet, error, count in classified:
            status = error or (
                "used" if used[sheet] == file["archivo"] else "superseded"
            )
            metadata = file["file_id"], zone, week, file["archivo"]
            expected.append((*metadata, sheet, status, count, len(used) == 5))
        if len(used) == 5:
            by_table = {sheet.table: used[sheet.file_name] for sheet in SHEETS}
            expected_names.append(
                {"zona": zone, "semana": str(week), "file_names": by_table}
            )
    assert_same_rows(
        to_tuples(queries.export_recognition(spark, folder, str(tmp_path))), expected
    )
    assert_same_rows(published(tmp_path / "file_names"), expected_names)


def test_refresh_tolerates_misnamed_invalid_and_unknown_files(spark, tmp_path):
    def make_csv(sheet, num_rows=1, first_column=0):
        headers = [field.header for field in sheet.fields[first_column:]]
        return made_up.to_csv_text(headers, [["2026"] * len(headers)] * num_rows)

    # The invalid files are intentional. Files are listed from oldest to newest.
    files = {
        "CRM.csv": (make_csv(LEADS, 3), "CRM.csv", "superseded", 3),
        "_CRM.csv": (make_csv(LEADS, 2), "CRM.csv", "used", 2),
        "Ventas 08:00.csv": (make_csv(DEALS), "Ventas.csv", "used", 1),
        "Ventas.csv": (make_csv(RESULTS, 4), "Resultados.csv", "used", 4),
        "kpi": (make_csv(KPIS, 0), KPIS.file_name, "used", 0),
        "visitas (1).txt": (make_csv(VISITS), VISITS.file_name, "used", 1),
        "sin tienda.csv": (
            make_csv(RESULTS, 1, 1),
            "Resultados.csv",
            "lacks_columns",
            1,
        ),
        "empate.csv": ("Tienda\nSur\n", None, "unknown", 1),
        "_cortado.csv": (make_csv(DEALS) + '"sin cerrar', None, "broken", None),
        "ancho.csv": ("Uso\na,b\n", None, "broken", None),
        "falso.csv.gz": ("no está comprimido", None, "broken", None),
    }
    (inbox := tmp_path / "inbox").mkdir()
    for i, (name, (content, *_)) in enumerate(files.items()):
        (inbox / name).write_bytes(content.encode(["utf-8", "latin-1"][i % 2]))
        os.utime(inbox / name, (1e9 + i, 1e9 + i))

    actual = {
        row["archivo"]: row
        for row in records(Recognition.of_folder(spark, inbox).files())
    }
    for name, (_, *expected) in files.items():
        assert [
            actual[name][column] for column in ("sheet", "status", "record_count")
        ] == expected
    assert (
        actual["_cortado.csv"]["reason"]
        == f"{inbox}/_cortado.csv ends inside a quoted cell"
    )
    assert "more cells than its header" in actual["ancho.csv"]["reason"]

    output = tmp_path / "dashboard"
    assert (
        main(["refresh", "--recognise", "--input", str(inbox), "--output", str(output)])
        == 0
    )
    assert len(published(output / "resultados")) == 4


def test_incomplete_folder_reports_status_of_each_file(spark, tmp_path, capsys):
    (tmp_path / "datos.csv").write_text("Uso,Segmento\na,b\n")
    with pytest.raises(ExportError, match="five sheets; datos.csv: used as Ventas.csv"):
        detect_file_names(spark, str(tmp_path))
    assert main(["recognise", "--input", str(tmp_path)]) == 0
    assert "|datos.csv|Ventas.csv|used" in capsys.readouterr().out
    assert main(["recognise", "--input", str(tmp_path / "absent")]) == 1


def test_every_new_or_unmapped_column_gets_a_suggestion(spark, folder):
    reference, expected = ReferenceUploads(folder), []
    for folder_key in reference.folders:
        for sheet in (sheet for sheet in SHEETS if reference.table(folder_key, sheet)):
            headers, *rows = reference.table(folder_key, sheet)
            file = reference.file(folder_key, sheet)
            mapped = reference.bound(folder_key, sheet)
            for i, header in enumerate(headers):
                name = mapped[i] if mapped.index(mapped[i]) == i else None
                non_empty_count = sum(
                    bool(by_hand.text(row[i])) for row in rows if i < len(row)
                )
                if non_empty_count and not (name and file["semana"] < CUTOFF):
                    column_key = file["file_id"], i + 1, sheet.file_name
                    expected.append((*column_key, header, name, non_empty_count))
    actual = to_tuples(queries.header_suggestions(spark, folder))
    assert_same_rows([row[:-1] for row in actual], expected)
    known_columns = {(sheet, name) for (sheet, _), name in reference.columns.items()}
    assert {(row[2], row[-1]) for row in actual} <= known_columns
    matches = [row[4] == row[-1] for row in actual if row[4]]
    assert len(matches) < 1_000 or sum(matches) >= 0.9 * len(matches)


def test_renamed_header_mapping_is_inferred_from_values_only(spark, tmp_path):
    old_csv = "Tienda,Uso,Segmento\nSur,Riego,12\nNorte,Mapeo,15\n"
    new_csv = "Tienda,Empleo,Local\n14,Mapeo,Sur\n13,Riego,Sur\n"
    file_specs = [
        (date(2026, 11, 2), "Ventas.csv", old_csv),
        (CUTOFF, "Ventas.csv", new_csv),
    ]
    file_specs += [(CUTOFF, "CRM.csv", "Nuevo\nx\n")]
    files = [
        dict(
            file_id=i,
            zona="Costa",
            semana=week,
            archivo=name,
            contenido=content.encode(),
        )
        | {"subido": datetime(2026, 11, 9)}
        for i, (week, name, content) in enumerate(file_specs)
    ]
    folder = made_up.write_tables(
        tmp_path, made_up.make_settings_tables() | {"export_files": files}
    )
    actual_df = queries.header_suggestions(spark, folder, str(tmp_path / "out"))
    expected = {
        "Tienda": "segmento_venta",
        "Empleo": "uso_dron",
        "Local": "tienda",
        "Nuevo": None,
    }
    assert dict(to_tuples(actual_df.select("encabezado", "suggestion"))) == expected
    proposals = published(tmp_path / "out" / "proposed_headers")
    assert_same_rows(
        [tuple(row.values()) for row in proposals],
        [
            ("Ventas.csv", h, expected[h], False, True, 1, 1.0)
            for h in ("Empleo", "Local")
        ],
    )


def test_column_profiling_shuffles_once_and_scales_partitions_with_input_size(
    spark, small_folder, monkeypatch, capsys
):
    source = Tables(spark, small_folder).uploads
    header_suggestions._profile_columns(source, CUTOFF).explain()
    plan = capsys.readouterr().out
    assert plan[: plan.index("FileScan")].count("Exchange") == 1

    num_partitions = source.select_readable().cells().rdd.getNumPartitions()
    num_bytes = (
        source.select_readable()
        .files.selectExpr("sum(octet_length(contenido))")
        .first()[0]
    )
    monkeypatch.setattr(uploads, "TASK_TEXT_BYTES", num_bytes // (3 * num_partitions))
    assert source.select_readable().cells().rdd.getNumPartitions() == 3 * num_partitions


def test_suggestions_are_independent_of_file_splits_and_trait_limit(
    spark, small_folder, monkeypatch
):
    expected = to_tuples(queries.header_suggestions(spark, small_folder))
    monkeypatch.setattr(header_suggestions, "MAX_COMMON_TRAITS", 0)
    monkeypatch.setattr(uploads, "LARGE_FILE_BYTES", 2_000)
    monkeypatch.setattr(uploads, "BLOCK_RECORDS", 5)
    assert_same_rows(
        to_tuples(queries.header_suggestions(spark, small_folder)), expected
    )
