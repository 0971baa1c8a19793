"""Trace each alert to its source rows, for the manager who has to act on it.

Blank or unparseable cells are treated as zero, so a typo alone can trigger an alert. `zero_filled`
flags those cells. Time series are never collected: rows are selected either by comparison with one
summary row per store, or by a top-2 limit that each task applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.months import month_number
from storepulse.operators import funnel, rules
from storepulse.operators.alerts import ALERT_KEY, AlertFeatures
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.operators.features import REP_KEY, latest_year
from storepulse.operators.skew import join_lookup, union_all
from storepulse.session import run_concurrently
from storepulse.sources.sheets import KPIS, LEADS, RESULTS, VISITS, Sheet
from storepulse.storage.scratch import materialize
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def alert_evidence(
    results: DataFrame,
    kpis: DataFrame,
    leads: DataFrame,
    visits: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per alert and source row, with `dataset`, `record` and evaluated `cell`."""
    alert_features = AlertFeatures.of_sheets(results, kpis, leads, visits)
    alerts = materialize(alert_features.alerts(thresholds, ALERT_KEY))
    reports = _prepare_latest_reports(results)
    funnel_leads = funnel.filter_funnel_leads(leads).filter(
        F.col("estado").isin(*funnel.STAGE_COLUMNS)
    )
    rate_rules = [rules.ZERO_CONVERSION, rules.LOW_CONVERSION, rules.DEMOS_NOT_CLOSING]
    potential_sales = visits.select(
        "tienda", _evidence_struct(VISITS, "visit_id", "ventas_potenciales")
    )
    sources = [
        (
            [rules.NO_SALES_CRITICAL, rules.NO_SALES_WARNING],
            _get_no_sales_streaks(reports),
        ),
        ([rules.NO_LEADS], _get_last_report_per_store(reports)),
        (rules.REP_RULES, _get_latest_two_records(kpis)),
        (
            rate_rules,
            funnel_leads.select("tienda", _evidence_struct(LEADS, "lead_id", "estado")),
        ),
        ([rules.UNREALIZED_POTENTIAL], potential_sales),
    ]
    evidence_dfs = run_concurrently(
        alerts.sparkSession, lambda source: _join_to_alerts(alerts, *source), sources
    )
    is_zero_filled = (F.col("dataset") != LEADS.table) & cells.number("cell").isNull()
    return (
        union_all(evidence_dfs)
        .select(*ALERT_KEY, "exhibit.*")
        .withColumn("zero_filled", is_zero_filled)
    )


def _evidence_struct(sheet: Sheet, record_col: str, value_col: str) -> Column:
    fields = f"'{sheet.table}' AS dataset, string({record_col}) AS record, {value_col} AS cell"
    return F.expr(f"struct({fields}) AS exhibit")


def _join_to_alerts(
    alerts: DataFrame, alert_rules: Sequence[rules.Rule], df: DataFrame
) -> DataFrame:
    """Join each row of `df` to every alert that `alert_rules` triggered for its store or rep."""
    join_keys = [name for name in REP_KEY if name in df.columns]
    triggered = alerts.filter(F.col("tipo").isin([rule.tipo for rule in alert_rules]))
    codes = triggered.groupBy(*join_keys).agg(F.collect_list("tipo").alias("codes"))
    return join_lookup(df, codes, join_keys).selectExpr(
        "explode(codes) AS tipo", *join_keys, "exhibit"
    )


def _prepare_latest_reports(results: DataFrame) -> DataFrame:
    raw_cols = {
        f"raw_{name}": _evidence_struct(RESULTS, "mes", name)
        for name in ("ventas", "crm")
    }
    cleaned_df = latest_year(
        clean_results(results.withColumns(raw_cols), keep=list(raw_cols))
    )
    return cleaned_df.withColumn(
        "place", F.struct(month_number("mes").alias("month"), "ventas")
    )


def _get_no_sales_streaks(reports: DataFrame) -> DataFrame:
    """Return each store's zero-sales reports since its last report with a sale or a return."""
    last_sales = (
        reports.filter("ventas != 0")
        .groupBy("tienda")
        .agg(F.max("place").alias("last_sale"))
    )
    zero_sales = join_lookup(
        reports.filter("ventas = 0"), last_sales, ["tienda"], "left"
    )
    streak_reports = zero_sales.filter("last_sale IS NULL OR place > last_sale")
    return streak_reports.selectExpr("tienda", "raw_ventas AS exhibit")


def _get_last_report_per_store(reports: DataFrame) -> DataFrame:
    latest_evidence = F.expr("max(struct(place, crm, raw_crm)).raw_crm AS exhibit")
    return reports.groupBy("tienda").agg(latest_evidence)


def _get_latest_two_records(kpis: DataFrame) -> DataFrame:
    cleaned_df = clean_kpis(
        kpis.select("*", _evidence_struct(KPIS, "fecha", "kpi")), keep=["exhibit"]
    )
    window = Window.partitionBy(*REP_KEY).orderBy(
        *map(F.desc, ("fecha", "kpi", "exhibit"))
    )
    return cleaned_df.withColumn("recency", F.row_number().over(window)).filter(
        "recency <= 2"
    )
