"""Queries for the dashboard's sections and documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import refresh
from storepulse.operators import cleaning, documents, funnel, market
from storepulse.operators.alerts import BRIEF_COLUMNS, AlertFeatures
from storepulse.operators.dashboard import Dashboard
from storepulse.plans.defaults import EXPORT_DATE, resolve_output_tables, publish
from storepulse.sources.sheets import DEALS, KPIS, LEADS, RESULTS, VISITS
from storepulse.sources.tables import Tables
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import json_write
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def clean_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the monthly store results for all years, typed and without nulls."""
    cleaned_df = cleaning.clean_results(Tables(spark, folder).as_given(RESULTS))
    return publish("resultados", json_write(cleaned_df), output)


def clean_kpi(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the sales reps' KPI records, typed and without nulls."""
    cleaned_df = cleaning.clean_kpis(Tables(spark, folder).as_given(KPIS))
    return publish("kpi_ejecutivos", json_write(cleaned_df), output)


def store_funnel(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each store's open leads, demos and sales, with potential sales from field visits."""
    funnel_df = funnel.store_funnel(*Tables(spark, folder).sheets(LEADS, VISITS))
    published_df = publish(
        "funnel", json_write(funnel.rename_for_dashboard(funnel_df)), output
    )
    return published_df.toDF(*funnel_df.columns)


def conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's sales as a percentage of its open leads and of its demos."""
    leads, visits = Tables(spark, folder).sheets(LEADS, VISITS)
    return funnel.conversion_rates(funnel.store_funnel(leads, visits))


def market_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the twelve market variables."""
    profile = market.market_profile(*Tables(spark, folder).sheets(LEADS, VISITS, DEALS))
    return publish("mercado", json_write(profile), output)


def run_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the full dashboard from the source tables and return input and output counts."""
    export = Tables(spark, folder).export
    dashboard = Dashboard.of(export, thresholds)
    published = refresh.publish_dashboard(
        dashboard, resolve_output_tables(spark, output), run_date
    )
    return refresh.build_run_summary(export, published)


def snapshot(
    spark: SparkSession,
    folder: str,
    run_date: date = EXPORT_DATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the network-wide dashboard as the numbered lines of a single JSON document."""
    dashboard = Dashboard.of(Tables(spark, folder).export, thresholds)
    return documents.build_document_lines(dashboard, run_date)


def _build_store_sections(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw_results, kpis, leads, visits = Tables(spark, folder).sheets(
        RESULTS, KPIS, LEADS, VISITS
    )
    results = cleaning.clean_results(raw_results)
    funnel_df = materialize(funnel.store_funnel(leads, visits))
    alert_features = AlertFeatures.of(results, cleaning.clean_kpis(kpis), funnel_df)
    return results, funnel_df, alert_features.alerts(columns=BRIEF_COLUMNS)


def store_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
) -> DataFrame:
    """Publish one nested document per store, with its results, funnel and alerts."""
    documents_df = documents.store_documents(
        *_build_store_sections(spark, folder), run_date
    )
    return publish("store_documents", json_write(documents_df), output)


def store_document_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    page_rows: int = 1_000,
) -> DataFrame:
    """Publish paginated store documents, for stores too large to fit in a single document."""
    pages = documents.build_store_document_pages(
        *_build_store_sections(spark, folder), run_date, page_rows
    )
    return publish("store_document_pages", json_write(pages), output)
