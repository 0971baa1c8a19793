"""Tests for the reports against manually computed results, independent of the report SQL."""

import pytest

from storepulse.operators import market, rules
from storepulse.operators.skew import union_all
from storepulse.plans.catalog import QUERIES
from storepulse.reports.demand import market_by_store
from storepulse.sources.csv_folder import read_export_folder
from storepulse.sources.tables import Tables
from storepulse.thresholds import Thresholds
from tests.support import example, worked
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import make_df, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), worked.tables())


@pytest.fixture(scope="module")
def example_folder(spark, tmp_path_factory):
    """Write the example export, which triggers all ten alert rules, as Parquet tables."""
    export_dir = example.write_exports(tmp_path_factory.mktemp("example"))
    for sheet, df in read_export_folder(spark, export_dir).by_sheet():
        df.write.parquet(str(export_dir / f"{sheet.table}.parquet"))
    return str(export_dir)


@pytest.mark.parametrize("name", worked.EXPECTED_RESULTS)
def test_full_result_matches_expected(spark, folder, name):
    assert_same_rows(
        to_tuples(QUERIES[name](spark, folder)), worked.EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("name", worked.EXPECTED_SUBSETS)
def test_result_subset_matches_expected(spark, folder, name):
    condition, columns, expected = worked.EXPECTED_SUBSETS[name]
    subset_df = QUERIES[name](spark, folder).filter(condition).select(*columns.split())
    assert_same_rows(to_tuples(subset_df), expected)


@pytest.mark.parametrize("top", [0, None])
def test_returns_all_answers_without_top_n_limit(spark, empty_folder, top):
    leads_df = make_df(
        spark,
        "crm_leads",
        [{"tienda": "A", "cultivos": crop} for crop in "abcdefghijj"],
    )
    sheet_dfs = (leads_df, *Tables(spark, empty_folder).export[3:])
    for ranked_df in (
        market.top_answers(
            market.count_answers(market.unpivot_all_answers(*sheet_dfs)), top
        ),
        market.market_profile(*sheet_dfs, top=top),
        market_by_store(*sheet_dfs, top),
    ):
        assert_same_rows(
            to_tuples(ranked_df.select("rango", "clave")),
            enumerate("jabcdefghi", start=1),
        )


def test_stores_with_equal_alerts_share_a_priority(spark, example_folder):
    priorities = dict(
        to_tuples(
            QUERIES["store_scorecard"](spark, example_folder)["tienda", "priority"]
        )
    )
    assert priorities == dict(
        Norte=1, Sur=2, Oeste=3, Antigua=3, Centro=5, Este=5, Selva=5
    ) | {"0": 5}


def test_conversion_alerts(spark, example_folder):
    actual_df = QUERIES["conversion_alerts"](spark, example_folder).select(
        "tipo", "tienda", "valor"
    )
    alerts = sum(example.ALERTS_IN_DISPLAY_ORDER.values(), [])
    expected = [
        (t, store, value)
        for t, store, _, value in alerts
        if t in ("A1", "B1", "B3", "B5")
    ]
    assert_same_rows(to_tuples(actual_df), expected)


def test_single_rule_queries_accept_custom_thresholds(spark, example_folder):
    thresholds = Thresholds(
        meses_sin_venta_critico=3, meses_sin_venta_atencion=2, conv_amarillo=15
    )
    rule_names = (
        name.lower()
        for name, value in vars(rules).items()
        if isinstance(value, rules.Rule)
    )
    actual_df = union_all(
        QUERIES[f"alert_{name}"](spark, example_folder, thresholds)
        for name in rule_names
    )
    alerts = sum(example.ALERTS_IN_DISPLAY_ORDER.values(), [])
    expected = [alert for alert in alerts if alert[0] not in ("A2", "B4")]
    expected += [
        ("B4", "Norte", None, 2),
        ("B1", "Oeste", None, 20),
        ("B3", "Oeste", None, 13),
    ]
    assert_same_rows(
        to_tuples(actual_df.select("tipo", "tienda", "ejecutivo", "valor")), expected
    )
