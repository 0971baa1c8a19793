"""Plans that expose intermediate pipeline steps, for debugging unexpected dashboard values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.months import month_number
from storepulse.operators import alerts, cleaning, features, funnel, market
from storepulse.plans.defaults import publish
from storepulse.sources.sheets import DEALS, KPIS, LEADS, RESULTS, VISITS
from storepulse.sources.tables import Tables
from storepulse.storage.table_set import json_write
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def _profile_parsed_values(
    rows: DataFrame, *columns: str, reading: Column
) -> DataFrame:
    """Return each distinct raw value with its row count and parsed value."""
    return (
        rows.groupBy(*columns).agg(F.expr("count(*) AS row_count")).select("*", reading)
    )


def to_number(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw KPI value with the parsed number that the rules use."""
    value = cells.number_or_zero("kpi").alias("value")
    return _profile_parsed_values(Tables(spark, folder).kpis, "kpi", reading=value)


def to_year(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw year in the results with its parsed value; cleaning drops nulls."""
    value = cells.year("anio").alias("value")
    return _profile_parsed_values(Tables(spark, folder).results, "anio", reading=value)


def parse_percent(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw store effectiveness value with its parsed percentage."""
    value = cells.percent("efectividad").alias("value")
    return _profile_parsed_values(
        Tables(spark, folder).results, "efectividad", reading=value
    )


def month_order(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw month with its month number; 13 sorts as a store's latest month."""
    value = month_number("mes").alias("month_number")
    return _profile_parsed_values(Tables(spark, folder).results, "mes", reading=value)


def type_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field visits with numeric columns cast and missing values set to null."""
    return cleaning.type_columns(Tables(spark, folder).visits, VISITS)


def records_sink(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the closed sales, which no dashboard section lists, as typed JSON records."""
    typed_df = cleaning.type_columns(Tables(spark, folder).deals, DEALS)
    return publish("ventas", json_write(typed_df), output)


def valid_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw results rows that pass year validation, including their notes."""
    return Tables(spark, folder).results.filter(cleaning.has_valid_year())


def valid_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw KPI rows that pass period validation."""
    return Tables(spark, folder).kpis.filter(cleaning.has_valid_period())


def fill_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Count each measure's zero-filled (missing or unparseable) cells per store and year."""
    valid_df = Tables(spark, folder).results.filter(cleaning.has_valid_year())
    null_counts = (
        F.count_if(cells.number(m).isNull()).alias(m) for m in cleaning.RESULT_MEASURES
    )
    grouped = valid_df.groupBy(
        *cleaning.labels("tienda"), cells.year("anio").alias("anio")
    )
    return grouped.agg(F.expr("count(*) AS row_count"), *null_counts)


def approved_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approved leads with their raw store and stage."""
    leads = Tables(spark, folder).leads
    return leads.filter(funnel.is_approved()).select(
        "lead_id", "tienda", "estado", "creado"
    )


def stage_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Count approved leads per store and funnel stage."""
    return funnel.count_leads_by_stage(Tables(spark, folder).leads)


def potential_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum potential sales per visited store, before the funnel drops stores without leads."""
    return funnel.sum_potential_by_store(Tables(spark, folder).visits)


def latest_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned latest-year results that the store rules evaluate."""
    return features.latest_year(cleaning.clean_results(Tables(spark, folder).results))


def trailing_zero_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's current streak of consecutive reports without sales."""
    results = cleaning.clean_results(Tables(spark, folder).results)
    return features.store_activity(results).select(
        "tienda", "anio", "row_count", "streak"
    )


def latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month and new lead count of each store's latest report."""
    results = cleaning.clean_results(Tables(spark, folder).results)
    return features.store_activity(results).select(
        "tienda", "anio", "last_month", "last_crm"
    )


def eligible_reps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reps with enough records to be evaluated by the rep rules."""
    return features.eligible_reps(cleaning.clean_kpis(Tables(spark, folder).kpis))


def kpi_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rep's latest KPI change, expressed as a drop in points."""
    return features.rep_trends(cleaning.clean_kpis(Tables(spark, folder).kpis)).drop(
        "mean_pct"
    )


def sustained_low(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return whether each rep's last two KPIs are both below the red threshold, and their mean."""
    trends = features.rep_trends(cleaning.clean_kpis(Tables(spark, folder).kpis))
    is_low = F.greatest("previous_kpi", "last_kpi") < thresholds.kpi_rojo
    return trends.select(*features.REP_KEY, is_low.alias("is_low"), "mean_pct")


def alert_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate alerts across stored threshold scenarios, keeping each alert's first scenario."""
    tables = Tables(spark, folder)
    alert_features = alerts.AlertFeatures.of_sheets(
        *tables.sheets(RESULTS, KPIS, LEADS, VISITS)
    )
    return alerts.deduplicate_alerts(
        alert_features.alerts_by_scenario(tables.scenarios), ["escenario"]
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of every market answer, including the long tail."""
    sheets = Tables(spark, folder).sheets(LEADS, VISITS, DEALS)
    return market.count_answers(market.unpivot_all_answers(*sheets))


def top_k(spark: SparkSession, folder: str, top: int | None = 3) -> DataFrame:
    """Return the top answers per categorical market variable, or all if `top` is 0 or None."""
    return market.top_answers(value_counts(spark, folder), top)
