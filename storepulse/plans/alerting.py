"""Queries for alerts, their input features and alert rule analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs.refresh import build_scenario_thresholds
from storepulse.operators import alerts as alerting
from storepulse.operators import features
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.operators.funnel import store_funnel
from storepulse.plans.defaults import resolve_output_tables, publish
from storepulse.reports import alert_review, evidence, sales
from storepulse.sources.sheets import KPIS, LEADS, RESULTS, VISITS
from storepulse.sources.tables import Tables
from storepulse.storage.table_set import json_write
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def _load_alert_features(tables: Tables) -> alerting.AlertFeatures:
    return alerting.AlertFeatures.of_sheets(
        *tables.sheets(RESULTS, KPIS, LEADS, VISITS)
    )


def alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the red and amber alerts for all stores and sales reps."""
    alerts_df = _load_alert_features(Tables(spark, folder)).alerts(thresholds)
    return publish("alertas", json_write(alerts_df), output)


def alerts_custom_thresholds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the alerts for each stored threshold scenario, along with the thresholds used."""
    tables = Tables(spark, folder)
    output_dfs = {
        "alertas_por_escenario": _load_alert_features(tables).alerts_by_scenario(
            tables.scenarios
        ),
        "umbrales_por_escenario": build_scenario_thresholds(spark, tables.scenarios),
    }
    output_tables = resolve_output_tables(spark, output)
    output_tables.commit({name: json_write(df) for name, df in output_dfs.items()})
    return output_tables.read("alertas_por_escenario")


def alert_feed(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the red and amber alerts in display order, with their supporting metrics."""
    return _load_alert_features(Tables(spark, folder)).feed(thresholds)


def alert_evidence(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the source rows for each alert, flagging cells that were defaulted to zero."""
    sheets = Tables(spark, folder).sheets(RESULTS, KPIS, LEADS, VISITS)
    return evidence.alert_evidence(*sheets, thresholds)


def store_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the store rule features: months without sales, latest leads and conversion."""
    results, leads, visits = Tables(spark, folder).sheets(RESULTS, LEADS, VISITS)
    return features.store_features(clean_results(results), store_funnel(leads, visits))


def rep_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rep rule features: the last two KPIs, the drop between them and their mean."""
    return features.rep_features(clean_kpis(Tables(spark, folder).kpis))


def kpi_history(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each rep's full KPI series, with each drop and the running low-KPI streak length."""
    return features.kpi_history(clean_kpis(Tables(spark, folder).kpis), thresholds)


def conversion_alerts(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag stores with zero or low conversion, unrealized field potential or low demo close rates."""
    results, leads, visits = Tables(spark, folder).sheets(RESULTS, LEADS, VISITS)
    funnel_df = store_funnel(leads, visits)
    return alerting.conversion_alerts(clean_results(results), funnel_df, thresholds)


def activity_alerts(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag stores that have stopped selling or stopped registering leads."""
    activity = features.store_activity(clean_results(Tables(spark, folder).results))
    return alerting.activity_alerts(activity, thresholds)


def rep_alerts(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag sales reps whose KPI fell sharply or stayed low."""
    return alerting.rep_alerts(clean_kpis(Tables(spark, folder).kpis), thresholds)


def threshold_sensitivity(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the alerts per rule that each stored threshold scenario would add or remove."""
    tables = Tables(spark, folder)
    return alert_review.threshold_sensitivity(
        _load_alert_features(tables), tables.scenarios, thresholds
    )


def no_sales_backtest(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Backtest the no-sales rules by measuring how often flagged stores immediately sold again."""
    return sales.no_sales_backtest(
        clean_results(Tables(spark, folder).results), thresholds
    )


def store_scorecard(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank all stores by how urgently they need attention."""
    return alert_review.build_store_scorecard(
        _load_alert_features(Tables(spark, folder)), thresholds
    )
