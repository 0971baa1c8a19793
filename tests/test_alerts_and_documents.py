"""Tests for alert and document behaviour not covered by the reference SQL."""

import json
import math
from dataclasses import replace

import pytest

from storepulse.operators.alerts import AlertFeatures, rep_alerts
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.plans import alerting, dashboard
from storepulse.plans.plain_sql import load_sql
from storepulse.reports.sales import no_sales_backtest
from storepulse.sources.tables import Tables
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tests.support.compare import assert_same_rows, records, run_sql, to_tuples
from tests.support.made_up import make_df


def test_alert_messages_include_subject_and_figures(spark, medium_folder):
    feed = records(alerting.alert_feed(spark, medium_folder))
    assert len({alert["tipo"] for alert in feed}) == 10
    for alert in feed:
        assert (
            alert["tienda"] in alert["titulo"]
            and (alert["ejecutivo"] or "") in alert["titulo"]
        )
        assert alert["detalle"]
        assert all(figure in alert["detalle"] for figure in alert["figures"].split("|"))


def test_nan_threshold_never_triggers_alert(spark, medium_folder):
    unreachable = {
        "kpi_rojo": -1e9,
        "caida_kpi_critica": math.inf,
        "conv_amarillo": -math.inf,
    }
    scenarios = {
        "nan": replace(DEFAULT_THRESHOLDS, **dict.fromkeys(unreachable, math.nan)),
        "unreachable": replace(DEFAULT_THRESHOLDS, **unreachable),
    }
    features = AlertFeatures.of_sheets(*Tables(spark, medium_folder).export[:4])
    rows = to_tuples(features.alerts_by_scenario(scenarios))
    assert {row[2] for row in rows} == {"A1", "A2", "A4", "B2", "B4", "B5"}
    assert_same_rows(
        *([row[1:] for row in rows if row[0] == name] for name in scenarios)
    )
    assert features.alerts_by_scenario({}).isEmpty()


def test_two_overflowing_kpis_do_not_trigger_drop_alert(spark):
    record = {"tienda": "Sur", "ejecutivo": "Ana", "fecha": "2026-01", "kpi": "1e308"}
    assert rep_alerts(clean_kpis(make_df(spark, "rep_kpis", [record] * 2))).isEmpty()


@pytest.mark.parametrize("critical, warning", [(4, 2), (1, 3), (3, 0)])
def test_backtest_with_custom_thresholds(spark, odd_folder, critical, warning):
    default_expr = "CASE streak WHEN 0 THEN 'none' WHEN 1 THEN 'B4' ELSE 'A2' END"
    custom_expr = (
        f"if(streak >= {critical}, 'A2', if(streak >= {warning}, 'B4', 'none'))"
    )
    expected = run_sql(
        load_sql("no_sales_backtest").replace(default_expr, custom_expr), odd_folder
    )
    thresholds = Thresholds(
        meses_sin_venta_critico=critical, meses_sin_venta_atencion=warning
    )
    results = clean_results(Tables(spark, odd_folder).results)
    assert_same_rows(no_sales_backtest(results, thresholds), expected)


def test_network_snapshot_is_complete_when_built_in_chunks(spark, odd_folder, hot_keys):
    lines = sorted(to_tuples(dashboard.snapshot(spark, odd_folder)))
    assert [seq for seq, _ in lines] == list(range(1, len(lines) + 1))
    document = json.loads("\n".join(line for _, line in lines))

    assert_same_rows(
        document["resultados"], run_sql(load_sql("clean_results"), odd_folder)
    )
    assert_same_rows(
        document["kpi_ejecutivos"], run_sql(load_sql("clean_kpi"), odd_folder)
    )
    market = [
        (name, *item)
        for name, values in document["mercado"].items()
        for item in values.items()
    ]
    expected = run_sql(load_sql("market_profile"), odd_folder)
    assert_same_rows(market, [tuple(row.values())[:3] for row in expected])


def test_merged_pages_match_store_documents(spark, odd_folder):
    pages = records(dashboard.store_document_pages(spark, odd_folder, page_rows=2))
    assert (
        max(len(page[name]) for page in pages for name in ("resultados", "alertas"))
        == 2
    )
    docs_by_store = {}
    for page in sorted(pages, key=lambda page: page["page"]):
        if page.pop("page") == 1:
            docs_by_store[page["tienda"]] = page
        else:
            docs_by_store[page["tienda"]]["resultados"] += page["resultados"]
            docs_by_store[page["tienda"]]["alertas"] += page["alertas"]
    assert_same_rows(
        docs_by_store.values(), run_sql(load_sql("store_documents"), odd_folder)
    )


def test_store_documents_match_reference_with_hot_keys(spark, odd_folder, hot_keys):
    documents = records(dashboard.store_documents(spark, odd_folder))
    assert_same_rows(documents, run_sql(load_sql("store_documents"), odd_folder))
