"""Tests that queries on uploaded files match a per-folder reference implementation."""

import csv
import json
from datetime import datetime
from io import StringIO
from itertools import product
from pathlib import Path

import pytest

from storepulse.jobs import consolidation
from storepulse.jobs.ingest import ingest, quarantine_table_name
from storepulse.operators.alerts import ALERT_KEY
from storepulse.operators.cleaning import LEAD_STATE
from storepulse.operators.market import VARIABLES
from storepulse.plans import uploads as queries
from storepulse.sources import uploads
from storepulse.sources.settings import HeaderMap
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
from storepulse.storage.table_set import TableSet
from storepulse.thresholds import DEFAULT_THRESHOLDS
from tests.support import by_hand
from tests.support.by_hand import ReferenceUploads, successive_folder_pairs
from tests.support.compare import assert_same_rows, read_table, records, to_tuples
from tests.support.made_up import WEEKS, to_csv_text


@pytest.fixture(scope="module", params=["odd_folder", "small_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def hand(folder):
    return ReferenceUploads(folder)


def with_folder_key(folder_key, row):
    return {"zona": folder_key[0], "semana": folder_key[1], **row}


def alerts_by_key(reference, folder_key):
    return {
        tuple(a[name] for name in ALERT_KEY): a
        for a in reference.query("alerts", folder_key)
    }


def test_file_audit(spark, folder, hand):
    expected = []
    for file in hand.files:
        charset, decoded = by_hand.decode(file["contenido"])
        table = by_hand.parse(decoded)
        dimensions = (len(table[0]), len(table) - 1) if table else (None, None)
        expected.append(
            (
                file["file_id"],
                file in hand.current.values(),
                charset,
                not table,
                *dimensions,
            )
        )
    assert_same_rows(to_tuples(queries.export_file_audit(spark, folder)), expected)


def test_folder_validation(spark, folder, hand):
    valid_folders = hand.accepted(*SHEETS)
    expected = [
        (
            *f,
            s.file_name,
            (hand.file(f, s) or {}).get("file_id"),
            *hand.status(f, s),
            f in valid_folders,
        )
        for f in hand.folders
        for s in SHEETS
    ]
    assert_same_rows(
        to_tuples(queries.export_folder_validation(spark, folder)), expected
    )


def test_header_drift(spark, folder, hand):
    expected = []
    for sheet in SHEETS:
        for previous, current in successive_folder_pairs(
            [f for f in hand.folders if hand.table(f, sheet)]
        ):
            before, after = (set(hand.table(f, sheet)[0]) for f in (previous, current))
            key = (current[0], sheet.file_name, current[1], previous[1])
            for header in before ^ after:
                change_type = "added" if header in after else "removed"
                expected.append(
                    (
                        *key,
                        header,
                        change_type,
                        hand.columns.get((sheet.file_name, header)),
                    )
                )
    assert_same_rows(to_tuples(queries.header_drift(spark, folder)), expected)


@pytest.mark.parametrize(
    "query, sheet, cleaning",
    [
        (queries.ingest_results_exports, RESULTS, "clean_results"),
        (queries.ingest_kpi_exports, KPIS, "clean_kpi"),
    ],
)
def test_cleaned_ingest_leaves_unmapped_measures_null(
    spark, folder, hand, query, sheet, cleaning
):
    expected = []
    for f in hand.accepted(sheet):
        populated_cols = [*hand.bound(f, sheet), "efectividad"]
        for row in hand.query(cleaning, f, sheets=(sheet,)):
            expected.append(
                with_folder_key(
                    f, {n: v if n in populated_cols else None for n, v in row.items()}
                )
            )
    assert_same_rows(query(spark, folder), expected)


def reference_typed_records(reference, sheet, columns):
    parsers = {"hectareas": by_hand.number, "ventas_potenciales": by_hand.number}
    rows = [
        with_folder_key(f, record | {"file_id": reference.file(f, sheet)["file_id"]})
        for f in reference.accepted(sheet)
        for record in reference.records(f, sheet)
    ]
    return [
        {n: parsers.get(n, by_hand.text)(row.get(n)) for n in columns} for row in rows
    ]


@pytest.mark.parametrize(
    "query, sheet",
    [
        (queries.ingest_crm_exports, LEADS),
        (queries.ingest_visit_exports, VISITS),
        (queries.ingest_deal_exports, DEALS),
    ],
)
def test_typed_ingest_quarantines_invalid_files(
    spark, folder, hand, tmp_path, query, sheet
):
    actual_df = query(spark, folder, str(tmp_path))
    assert_same_rows(actual_df, reference_typed_records(hand, sheet, actual_df.columns))

    quarantine_df = TableSet(spark, tmp_path).read(quarantine_table_name(sheet))
    rejected_folders = [
        f for f in hand.folders if hand.status(f, sheet)[0] not in ("ok", "no_file")
    ]
    reasons = to_tuples(quarantine_df.select("zona", "semana", "status", "lacking"))
    assert_same_rows(reasons, [(*f, *hand.status(f, sheet)) for f in rejected_folders])


def test_large_files_are_read_in_blocks(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(uploads, "LARGE_FILE_BYTES", 500)
    monkeypatch.setattr(uploads, "BLOCK_RECORDS", 3)
    assert Tables(spark, odd_folder).uploads.catalog.filter("lanes > 3").count()
    actual_df = queries.ingest_crm_exports(spark, odd_folder)
    assert_same_rows(
        actual_df,
        reference_typed_records(ReferenceUploads(odd_folder), LEADS, actual_df.columns),
    )


def test_selects_files_without_broadcast_join(spark, odd_folder, hot_keys):
    actual_df = queries.ingest_crm_exports(spark, odd_folder)
    assert_same_rows(
        actual_df,
        reference_typed_records(ReferenceUploads(odd_folder), LEADS, actual_df.columns),
    )


def test_ingest_loads_and_overwrites_weeks_incrementally(spark, odd_folder, tables):
    source_uploads = Tables(spark, odd_folder).uploads
    initial_df = ingest(source_uploads, VISITS, tables, WEEKS[:2])
    assert {row["semana"] for row in records(initial_df)} <= set(WEEKS[:2])
    full_df = ingest(source_uploads, VISITS, tables, WEEKS[1:])
    assert_same_rows(
        full_df,
        reference_typed_records(ReferenceUploads(odd_folder), VISITS, full_df.columns),
    )


def test_lead_changes(spark, folder, hand):
    def get_lead_states(folder_key):
        rows = [
            {n: by_hand.text(v) for n, v in r.items()}
            for r in hand.records(folder_key, LEADS)
        ]
        rows.sort(key=lambda row: [row[name] or "" for name in LEAD_STATE])
        return {
            r["lead_id"]: tuple(r[name] for name in LEAD_STATE)
            for r in rows
            if r["lead_id"]
        }

    expected = []
    folders_with_ids = [
        f for f in hand.accepted(LEADS) if "lead_id" in hand.bound(f, LEADS)
    ]
    for previous, current in successive_folder_pairs(folders_with_ids):
        before, after = get_lead_states(previous), get_lead_states(current)
        for lead_id in before | after:
            change_type = (
                "added"
                if lead_id not in before
                else "changed" if lead_id in after else "removed"
            )
            if before.get(lead_id) != after.get(lead_id):
                old, new = (
                    snapshot.get(lead_id, (None,) * 3) for snapshot in (before, after)
                )
                expected.append(
                    (*current, previous[1], lead_id, change_type, *old, *new)
                )
    assert_same_rows(to_tuples(queries.crm_export_diff(spark, folder)), expected)


def test_alert_changes(spark, folder, hand):
    expected = []
    for previous, current in successive_folder_pairs(hand.accepted(*SHEETS)):
        before, after = alerts_by_key(hand, previous), alerts_by_key(hand, current)
        for key in before | after:
            status = (
                "new"
                if key not in before
                else "persisting" if key in after else "resolved"
            )
            values = (
                snapshot.get(key, {}).get("valor") for snapshot in (before, after)
            )
            expected.append((*current, previous[1], *key, status, *values))
    assert_same_rows(to_tuples(queries.alert_week_changes(spark, folder)), expected)


def test_alert_log(spark, folder, hand):
    valid_folders = hand.accepted(*SHEETS)
    occurrences = {}
    for zone, week in valid_folders:
        for key, alert in alerts_by_key(hand, (zone, week)).items():
            occurrences.setdefault((zone, key), {})[week] = alert
    expected = []
    for (zone, key), weeks in occurrences.items():
        first_alert = weeks[min(weeks)]
        is_open = dict(valid_folders)[zone] in weeks
        week_stats = (min(weeks), max(weeks), len(weeks))
        expected.append(
            (
                zone,
                first_alert["nivel"],
                *key,
                first_alert["valor"],
                *week_stats,
                is_open,
            )
        )
    assert_same_rows(to_tuples(queries.alert_log_merge(spark, folder)), expected)


def test_funnel_history(spark, folder, hand):
    expected = [
        with_folder_key(f, r)
        for f in hand.accepted(*SHEETS)
        for r in hand.query("store_funnel", f)
    ]
    assert_same_rows(queries.funnel_history(spark, folder), expected)


def test_consolidated_exports_preserve_all_values(spark, folder, hand, tmp_path):
    column_stats = to_tuples(queries.consolidate_exports(spark, folder, str(tmp_path)))
    expected = []
    valid_folders = hand.accepted(*SHEETS)
    header_map = read_table(folder, "header_map")
    header_map.sort(key=lambda row: (row["alterno"], row["encabezado"]), reverse=True)
    for week, sheet in product({week for _, week in valid_folders}, SHEETS):
        name = sheet.file_name
        headers = {
            r["columna"]: r["encabezado"] for r in header_map if r["archivo"] == name
        }
        source_rows = [
            record
            for f in valid_folders
            if f[1] == week
            for record in hand.records(f, sheet)
        ]
        parts = (
            p.read_bytes().decode() for p in (tmp_path / str(week) / name).glob("part*")
        )
        written = [
            row for part in parts for row in csv.DictReader(StringIO(part, newline=""))
        ]
        assert_same_rows(
            written,
            [{h: r.get(c) or "" for c, h in headers.items()} for r in source_rows],
        )
        for column, header in headers.items():
            values = list(
                filter(
                    None, (by_hand.text(record.get(column)) for record in source_rows)
                )
            )
            counts = (
                len(source_rows),
                len(values),
                len(set(values)),
                sum(map(len, values)),
            )
            expected.append((week, name, column, header, *counts))
    assert_same_rows(column_stats, expected)


def test_consolidation_preserves_embedded_bom_and_verifies_before_publishing(
    spark, tables, monkeypatch
):
    def make_uploads(cell):
        contents = (
            to_csv_text(s.dashboard_columns, [[cell, cell]]).encode() for s in SHEETS
        )
        files = [
            (n, "Costa", WEEKS[0], sheet.file_name, datetime(2026, 11, 9), content)
            for n, (sheet, content) in enumerate(zip(SHEETS, contents))
        ]
        files = spark.createDataFrame(files, uploads.UPLOAD_SCHEMA)
        return uploads.Uploads(files.coalesce(1), HeaderMap.standard())

    def read_published_files():
        return {
            part: part.read_bytes() for part in Path(tables.root).glob("*/*.csv/part*")
        }

    stats_df = consolidation.consolidate(make_uploads("a\n\N{BOM}b"), tables)
    assert set(to_tuples(stats_df.select("total_length"))) == {(0,), (4,)}
    before = read_published_files()
    original_export = consolidation._export
    monkeypatch.setattr(
        consolidation, "_export", lambda df, *args: original_export(df.limit(0), *args)
    )
    with pytest.raises(ExportError, match="differs from the uploads"):
        consolidation.consolidate(make_uploads("c"), tables)
    assert before and read_published_files() == before


def test_network_refresh_unions_latest_valid_folder_per_zone(
    spark, folder, hand, tmp_path
):
    latest_week_by_zone = dict(hand.accepted(*SHEETS))
    alerts_df = queries.network_refresh(spark, folder, str(tmp_path))
    assert_same_rows(alerts_df, hand.query("alerts", *latest_week_by_zone.items()))

    published = TableSet(spark, tmp_path)
    section_queries = dict(
        resultados="clean_results", kpi_ejecutivos="clean_kpi", mercado="market_profile"
    )
    for section, query in section_queries.items():
        assert_same_rows(
            published.read(section), hand.query(query, *latest_week_by_zone.items())
        )
    published_weeks = dict(to_tuples(published.read("zones").select("zona", "semana")))
    assert published_weeks == {
        zone: latest_week_by_zone.get(zone) for zone, _ in hand.folders
    }


def test_snapshots(spark, folder, hand, tmp_path):
    snapshots = records(queries.dashboard_snapshots(spark, folder, str(tmp_path)))
    valid_folders = hand.accepted(*SHEETS)
    assert sorted((row["zona"], row["semana"]) for row in snapshots) == valid_folders
    for row in snapshots:
        assert_document_matches_reference(hand, (row["zona"], row["semana"]), row)

    published = TableSet(spark, tmp_path)
    files = [
        file
        for week in published.folders("documents")
        for file in Path(week).glob("*/part*")
    ]
    written = sorted(file.read_text(encoding="utf-8") for file in files)
    assert written == sorted(row["document"] + "\n" for row in snapshots)
    skipped = set(to_tuples(published.read("skipped_folders").select("zona", "semana")))
    assert skipped == set(hand.folders) - set(valid_folders)


def assert_document_matches_reference(reference, folder_key, row):
    document = json.loads(row["document"])
    assert len(document) == 7
    assert document["last_update"] == folder_key[1].isoformat()
    assert document["umbrales"] == DEFAULT_THRESHOLDS.published()
    sections = document | document["alertas"]
    for name in ("resultados", "kpi_ejecutivos", "funnel", "rojas", "ambar"):
        assert row[name] == len(sections[name])

    for section, sheet, query in [
        ("resultados", RESULTS, "clean_results"),
        ("kpi_ejecutivos", KPIS, "clean_kpi"),
    ]:
        fields = [*reference.bound(folder_key, sheet), "efectividad"]
        expected = [
            {n: v for n, v in r.items() if n in fields}
            for r in reference.query(query, folder_key)
        ]
        assert_same_rows(document[section], expected)

    funnel_fields = ("Tienda", "CRM", "Demostracion", "Ventas", "ventas_potenciales")
    funnel = [
        dict(zip(funnel_fields, r.values()))
        for r in reference.query("store_funnel", folder_key)
    ]
    assert_same_rows(document["funnel"], funnel)

    alerts = alerts_by_key(reference, folder_key)
    alerts_by_level = {"rojas": [], "ambar": []}
    for entry in sorted(
        reference.query("alert_feed", folder_key), key=lambda entry: entry["seq"]
    ):
        alert = alerts[tuple(entry[name] for name in ALERT_KEY)]
        fields = {n: v for n, v in alert.items() if n != "nivel" and v is not None}
        alerts_by_level[alert["nivel"]].append(fields)
    for alert in sections["rojas"] + sections["ambar"]:
        assert alert["tienda"] in alert.pop("titulo") and alert.pop("detalle")
    assert document["alertas"] == alerts_by_level

    market = {variable: {} for variable in VARIABLES}
    for r in reference.query("market_profile", folder_key):
        market[r["variable"]][r["clave"]] = r["valor"]
    assert document["mercado"] == market
