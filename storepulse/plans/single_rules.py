"""Plans that evaluate a single alert rule, for the team that acts on it.

Each reads only the sheets it needs. Numbers in the docstrings refer to the default thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import features, rules
from storepulse.operators.alerts import ALERT_COLUMNS, evaluate_rules, with_thresholds
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.plans.alerting import store_features
from storepulse.sources.tables import Tables
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def _evaluate_single_rule(
    rule: rules.Rule, spark: SparkSession, folder: str, thresholds: Thresholds
) -> DataFrame:
    if rule in rules.REP_RULES:
        features_df = features.rep_trends(clean_kpis(Tables(spark, folder).kpis))
    elif rule in rules.ACTIVITY_RULES:
        features_df = features.store_activity(
            clean_results(Tables(spark, folder).results)
        )
    else:
        features_df = store_features(spark, folder)
    return evaluate_rules(with_thresholds(features_df, thresholds), [rule]).select(
        *ALERT_COLUMNS
    )


def alert_zero_conversion(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return red alerts for stores with enough open leads and some demos, but zero conversion."""
    return _evaluate_single_rule(rules.ZERO_CONVERSION, spark, folder, thresholds)


def alert_no_sales_critical(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return red alerts for stores whose last two or more reports show no sales."""
    return _evaluate_single_rule(rules.NO_SALES_CRITICAL, spark, folder, thresholds)


def alert_low_kpi(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return red alerts for reps whose last two KPIs are both below the red threshold."""
    return _evaluate_single_rule(rules.LOW_KPI, spark, folder, thresholds)


def alert_no_leads(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return red alerts for stores whose last report shows no new leads."""
    return _evaluate_single_rule(rules.NO_LEADS, spark, folder, thresholds)


def alert_kpi_drop_critical(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return red alerts for reps whose KPI fell by 40 points or more."""
    return _evaluate_single_rule(rules.KPI_DROP_CRITICAL, spark, folder, thresholds)


def alert_unrealized_potential(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return amber alerts for stores with high potential sales from visits but low conversion."""
    return _evaluate_single_rule(rules.UNREALIZED_POTENTIAL, spark, folder, thresholds)


def alert_kpi_drop_warning(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return amber alerts for reps whose KPI fell by at least 20 points but less than 40."""
    return _evaluate_single_rule(rules.KPI_DROP_WARNING, spark, folder, thresholds)


def alert_low_conversion(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return amber alerts for stores that convert at least 5% but less than 13% of open leads."""
    return _evaluate_single_rule(rules.LOW_CONVERSION, spark, folder, thresholds)


def alert_no_sales_warning(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return amber alerts for stores whose last report, but not the one before, shows no sales."""
    return _evaluate_single_rule(rules.NO_SALES_WARNING, spark, folder, thresholds)


def alert_demos_not_closing(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return amber alerts for stores with many demos and few sales."""
    return _evaluate_single_rule(rules.DEMOS_NOT_CLOSING, spark, folder, thresholds)
