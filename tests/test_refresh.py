"""Test the weekly job end to end, from CSV to published JSON, against hand-computed results."""

import json
from datetime import date
from pathlib import Path

import pytest

from storepulse import cli
from storepulse.jobs.refresh import weekly_refresh
from storepulse.operators.alerts import AlertFeatures
from storepulse.operators.market import VARIABLES
from storepulse.sources.csv_folder import read_export_folder
from storepulse.sources.sheets import ExportError
from storepulse.storage.paths import Folder
from storepulse.thresholds import DEFAULT_THRESHOLDS
from tests.support import example
from tests.support.compare import assert_same_rows, to_tuples

RUN_DATE = date(2026, 11, 9)


def read_published_text(output, table):
    """Read a section directly from its fixed path, as a consumer without this library would."""
    parts = sorted(Path(output, table).rglob("part*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts)


def read_published_records(output, table):
    return [
        json.loads(line) for line in read_published_text(output, table).splitlines()
    ]


def brief(alert):
    return alert["tipo"], alert["tienda"], alert.get("ejecutivo"), alert["valor"]


def assert_example_alerts(alerts):
    for level, expected in example.ALERTS_IN_DISPLAY_ORDER.items():
        assert_same_rows(
            [brief(alert) for alert in alerts if alert["nivel"] == level], expected
        )


@pytest.fixture
def exports(tmp_path):
    return example.write_exports(tmp_path / "lunes 9+ñ")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "dashboard"


@pytest.mark.parametrize(
    "encoding, line_end", [("utf-8", "\n"), ("utf-8-sig", "\r\n"), ("latin-1", "\r\n")]
)
def test_sections_and_summary(spark, exports, output, encoding, line_end):
    example.write_exports(exports, encoding, line_end)
    summary_df = weekly_refresh(spark, exports, output, RUN_DATE)
    inputs = dict(
        store_results=14, rep_kpis=20, crm_leads=218, field_visits=7, closed_deals=3
    )
    outputs = [
        ("resultados", 12, 9.0),
        ("kpi_ejecutivos", 18, 8.89),
        ("funnel", 8, 56.2),
        ("rojas", 7, 227.0),
        ("ambar", 10, 103.9),
        ("mercado", 14, 125.0),
    ]
    expected = [("input", *row, None) for row in inputs.items()]
    assert_same_rows(
        to_tuples(summary_df), expected + [("output", *row) for row in outputs]
    )

    assert_example_alerts(read_published_records(output, "alertas"))
    fields = ("Tienda", "CRM", "Demostracion", "Ventas", "ventas_potenciales")
    funnel = [dict(zip(fields, store)) for store in example.FUNNEL]
    assert_same_rows(read_published_records(output, "funnel"), funnel)
    run_metadata = {
        "last_update": "2026-11-09",
        "umbrales": DEFAULT_THRESHOLDS.published(),
    }
    assert read_published_records(output, "run") == [run_metadata]
    assert len(run_metadata["umbrales"]) == 11
    assert '"Caña"' in read_published_text(output, "mercado")


def test_alert_feed_from_csv_files(spark, exports):
    export = read_export_folder(spark, exports)
    feed_df = AlertFeatures.of_sheets(
        export.results, export.kpis, export.leads, export.visits
    ).feed()
    red_alerts_df = (
        feed_df.filter("nivel = 'rojas'").orderBy("seq").select("tipo", "figures")
    )
    assert [" ".join(alert) for alert in to_tuples(red_alerts_df)] == [
        "A1 5|10",
        "A2 2",
        "A4 ",
        "A5 100|60|40",
        "A3 25",
        "A5 90|0|90",
        "A5 90|20|70",
    ]


def test_single_document(spark, exports, output):
    weekly_refresh(spark, exports, output, RUN_DATE, single_document=True)
    document = json.loads(read_published_text(output, "document"))
    by_level = {
        level: list(map(brief, alerts)) for level, alerts in document["alertas"].items()
    }
    assert by_level == example.ALERTS_IN_DISPLAY_ORDER
    assert (
        document["mercado"] == {variable: {} for variable in VARIABLES} | example.MARKET
    )
    assert list(document["mercado"]["cultivos"]) == list(example.MARKET["cultivos"])
    for section in ("resultados", "kpi_ejecutivos", "funnel"):
        assert_same_rows(document[section], read_published_records(output, section))
    assert list(document["kpi_ejecutivos"][0]) == [
        "tienda",
        "ejecutivo",
        "fecha",
        "kpi",
    ]


def test_refresh_overwrites_output_only_on_success(spark, exports, output, monkeypatch):
    for _ in range(2):
        weekly_refresh(spark, exports, output, RUN_DATE)
    assert spark.read.json(str(output / "funnel")).count() == len(example.FUNNEL)
    for name, content in example.FILES.items():
        (exports / name).write_text(content.splitlines()[0], encoding="utf-8")

    def fail_rename(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", fail_rename)
        weekly_refresh(spark, exports, output, RUN_DATE)
    assert_example_alerts(read_published_records(output, "alertas"))

    summary_df = weekly_refresh(spark, exports, output)
    assert [row[2] for row in to_tuples(summary_df)] == [0] * 11
    assert read_published_records(output, "alertas") == []


def test_missing_files_are_reported_before_any_write(spark, exports, output):
    file_names = {"crm_leads": "leads.csv", "closed_deals": "cierres.csv"}
    with pytest.raises(ExportError, match="leads.csv, cierres.csv"):
        weekly_refresh(spark, exports, output, RUN_DATE, file_names)
    assert not output.exists()


def test_missing_columns_are_reported_before_any_write(spark, exports, output):
    (exports / "CRM.csv").write_text("Tienda,estado del lead\nNorte,CRM\n")
    with pytest.raises(
        ExportError, match="CRM.csv lacks required columns: aprobacion, estado"
    ):
        weekly_refresh(spark, exports, output, RUN_DATE)
    assert not output.exists()


def test_record_with_extra_fields_fails_refresh(spark, exports, output):
    (exports / "Ventas.csv").write_text("Uso,Segmento\nPropio,y servicio,Directa\n")
    with pytest.raises(ExportError, match="Ventas.csv has a record with more"):
        weekly_refresh(spark, exports, output, RUN_DATE)
    assert not output.exists()


def test_cli_accepts_custom_file_names_thresholds_and_months(
    spark, exports, output, capsys
):
    (exports / "cierres.csv").write_text("Otra cosa\nx\n")
    thresholds_path = exports / "limits.json"
    thresholds_path.write_text('{"meses_sin_venta_critico": 3, "conv_amarillo": 15}')
    months = (
        "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Nov Dic"
    )
    arguments = ["refresh", "--input", str(exports), "--output", str(output)]
    arguments += [
        "--thresholds",
        str(thresholds_path),
        "--file-name",
        "closed_deals=cierres.csv",
    ]
    assert cli.main([*arguments, "--months", *months.split()]) == 0
    assert "kpi_ejecutivos" in capsys.readouterr().out

    alerts = {
        brief(alert)[:2]: alert for alert in read_published_records(output, "alertas")
    }
    assert {("B4", "Norte"), ("B3", "Oeste"), ("B1", "Oeste")} <= set(alerts)
    assert not {("A2", "Norte"), ("B4", "Este")} & set(alerts)
    assert "15.0%" in alerts["B3", "Oeste"]["detalle"]
    assert read_published_records(output, "run")[0]["umbrales"]["conv_amarillo"] == 15


def test_cli_reports_invalid_export(spark, tmp_path, output, capsys):
    assert cli.main(["refresh", "--input", str(tmp_path), "--output", str(output)]) == 1
    assert "Resultados.csv" in capsys.readouterr().err


def test_cli_runs_query_and_locates_output(spark, small_folder, output, capsys):
    query_args = ["query", "crop_demand", "--tables", small_folder]
    assert cli.main([*query_args, "--output", str(output)]) == 0
    assert "Arroz" in capsys.readouterr().out
    assert cli.main(["locate", "crop_demand", "--output", str(output)]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).columns[0] == "crop"
    with pytest.raises(SystemExit):
        cli.main([*query_args, "--run-date", "2026-01-01"])
