"""Plans that run predictive and statistical models on the sheets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storepulse.models import barrier_themes as themes
from storepulse.models.farm_size import impute_hectares
from storepulse.models.kpi_weights import fit_kpi_weights
from storepulse.models.lead_scoring import win_scores
from storepulse.models.model_suggestions import suggest_models
from storepulse.models.sales_forecast import forecast_sales
from storepulse.models.stage_chain import compute_win_probabilities
from storepulse.models.store_segments import segment_stores
from storepulse.operators.cleaning import clean_results
from storepulse.operators.lead_edits import count_stage_transitions
from storepulse.plans.defaults import TRAINING_CUTOFF
from storepulse.sources.tables import Tables


def stage_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the win probability per store and open stage from observed stage transitions."""
    return compute_win_probabilities(
        count_stage_transitions(Tables(spark, folder).edits)
    )


def lead_win_scores(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the win probability of each post-cutoff lead so reps can prioritize their calls."""
    return win_scores(Tables(spark, folder).leads, cutoff)


def store_sales_forecast(
    spark: SparkSession, folder: str, year: int = 2026, month: int = 7
) -> DataFrame:
    """Forecast each store's sales for the three months after a cutoff month, alongside actuals."""
    return forecast_sales(clean_results(Tables(spark, folder).results), year, month)


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores into six segments by the crops their prospects grow."""
    return segment_stores(Tables(spark, folder).leads)


def kpi_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the weight of each activity in the KPI."""
    return fit_kpi_weights(Tables(spark, folder).kpis)


def hectares_imputation(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing farm sizes, and predict those of post-cutoff leads for validation."""
    return impute_hectares(Tables(spark, folder).leads, cutoff)


def drone_model_suggestions(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend three drone models for each post-cutoff lead and each lead with no model given."""
    return suggest_models(Tables(spark, folder).leads, cutoff)


def barrier_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract recurring themes from the free-text purchase barriers, with the visits per theme."""
    return themes.extract_barrier_themes(Tables(spark, folder).visits)
