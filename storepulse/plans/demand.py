"""Market demand queries that go into more detail than the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.reports import demand, sketches
from storepulse.sources.sheets import DEALS, LEADS, VISITS
from storepulse.sources.tables import Tables


def market_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the market profile per store, with the network-wide share of each answer."""
    return demand.market_by_store(*Tables(spark, folder).sheets(LEADS, VISITS, DEALS))


def market_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly trends in customer types, models, payment preferences and channels."""
    return demand.market_trends(Tables(spark, folder).leads)


def crop_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate leads, stores and hectares by individual crop."""
    return demand.crop_demand(Tables(spark, folder).leads)


def crop_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets of crops that prospects grow together."""
    return demand.crop_bundles(Tables(spark, folder).leads)


def barrier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of co-occurring purchase barriers."""
    return demand.barrier_pairs(Tables(spark, folder).visits)


def intent_by_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Break down purchase intent by estimated payback period."""
    return demand.intent_by_payback(Tables(spark, folder).visits)


def approx_hectare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of farm size, per store and overall."""
    return sketches.estimate_hectare_quantiles(Tables(spark, folder).leads)


def approx_frequent_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent answers in the long-tailed market columns, with approximate counts."""
    return sketches.find_frequent_answers(*Tables(spark, folder).sheets(LEADS, VISITS))
