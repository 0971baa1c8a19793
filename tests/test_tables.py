"""Tests for the built-in queries with missing columns and edge-case settings."""

import math

import pyarrow.parquet as pq
import pytest

from storepulse.plans import alerting, dashboard
from storepulse.sources import settings
from storepulse.sources.sheets import SHEETS, ExportError
from storepulse.sources.tables import Tables
from storepulse.storage.table_set import TableSet
from storepulse.thresholds import Thresholds
from tests.support import made_up
from tests.support.compare import assert_same_rows, records, to_tuples


def keep_only_columns(folder, table, columns):
    path = f"{folder}/{table}.parquet"
    pq.write_table(pq.read_table(path, columns=columns), path)


@pytest.fixture
def own_folder(tmp_path):
    """Write the edge-case tables to a per-test directory that is safe to modify."""
    return made_up.write_tables(tmp_path, made_up.generate_edge_case_tables(seed=1))


def test_queries_need_only_required_columns_in_any_order(spark, own_folder, odd_folder):
    for sheet in SHEETS:
        keep_only_columns(
            own_folder, sheet.table, list(reversed(sheet.required)) or ["deal_id"]
        )
    assert_same_rows(
        alerting.alerts(spark, own_folder), alerting.alerts(spark, odd_folder)
    )
    assert dashboard.market_profile(spark, own_folder).isEmpty()
    cleaned_df = dashboard.clean_results(spark, own_folder)
    assert cleaned_df.columns == [
        "tienda",
        "anio",
        "mes",
        "ventas",
        "crm",
        "efectividad",
    ]
    assert to_tuples(cleaned_df.select("efectividad").distinct()) == [(0,)]
    assert dashboard.clean_kpi(spark, own_folder).columns == [
        "tienda",
        "ejecutivo",
        "fecha",
        "kpi",
    ]


def test_error_lists_missing_required_columns(spark, own_folder):
    keep_only_columns(own_folder, "rep_kpis", ["tienda", "ejecutivo"])
    with pytest.raises(
        ExportError, match="rep_kpis lacks required columns: fecha, kpi"
    ):
        dashboard.clean_kpi(spark, own_folder)


def test_query_overwrites_previous_output(spark, odd_folder, empty_folder, tmp_path):
    assert not dashboard.store_funnel(spark, odd_folder, str(tmp_path)).isEmpty()
    dashboard.store_funnel(spark, empty_folder, str(tmp_path))
    assert TableSet(spark, tmp_path).read("funnel").isEmpty()


def test_thresholds_are_published_with_alerts(spark, own_folder, tmp_path):
    thresholds = Thresholds(
        caida_kpi_critica=math.nan, vp_alto=math.inf, crm_minimo=2**62
    ).published()
    threshold_sets = made_up.make_arrow_table(
        "threshold_sets", [{"escenario": "d'${x}", **thresholds}]
    )
    pq.write_table(threshold_sets, f"{own_folder}/threshold_sets.parquet")

    alerts = records(
        alerting.alerts_custom_thresholds(spark, own_folder, str(tmp_path / "out"))
    )
    assert {alert["escenario"] for alert in alerts} == {"d'${x}"}
    assert not {alert["tipo"] for alert in alerts} & {"A1", "A5", "B1"}
    (published_row,) = records(
        TableSet(spark, tmp_path / "out").read("umbrales_por_escenario")
    )
    assert published_row["umbrales"] == pytest.approx(thresholds, nan_ok=True)


def test_oversized_settings_table_is_rejected_not_truncated(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(settings, "MAX_SETTINGS_ROWS", 2)
    with pytest.raises(ValueError, match="threshold_sets is a settings table"):
        len(Tables(spark, odd_folder).scenarios)
