"""Queries for store and sales rep performance over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.reports import reps, sales, stores
from storepulse.sources.sheets import LEADS, VISITS
from storepulse.sources.tables import Tables
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find months with missing or duplicate reports for each store."""
    return sales.reporting_gaps(clean_results(Tables(spark, folder).results))


def reporting_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's delay in submitting monthly reports and how often it is late."""
    return sales.reporting_delays(
        clean_results(Tables(spark, folder).results, ["registrado"])
    )


def sales_droughts(spark: SparkSession, folder: str) -> DataFrame:
    """Find all streaks of consecutive calendar months without sales for each store."""
    return sales.find_no_sales_streaks(clean_results(Tables(spark, folder).results))


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's monthly and year-to-date sales target attainment."""
    return sales.target_attainment(clean_results(Tables(spark, folder).results))


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's sales and leads with the same months of the previous year."""
    return sales.compare_year_over_year(clean_results(Tables(spark, folder).results))


def results_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the key network-wide metrics by month, by year and overall."""
    return sales.rollup(clean_results(Tables(spark, folder).results))


def field_potential_tiers(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign each store with field visits to a tier based on its potential sales."""
    return stores.assign_potential_tiers(
        *Tables(spark, folder).sheets(VISITS, LEADS), thresholds
    )


def rep_goal_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each rep's goal attainment for demos, meetings, new clients and sales."""
    return reps.compute_goal_attainment(clean_kpis(Tables(spark, folder).kpis))


def rep_kpi_bands(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each store's reps in the red, amber and green KPI bands."""
    return reps.compute_kpi_bands(clean_kpis(Tables(spark, folder).kpis), thresholds)


def rep_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten reps across the network for each period."""
    return reps.build_leaderboard(clean_kpis(Tables(spark, folder).kpis))
