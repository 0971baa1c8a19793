"""Forecast monthly sales per store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.literals import nested_literal
from storepulse.operators.skew import join_lookup
from storepulse.reports.sales import MONTH_INDEX, aggregate_by_store_month
from storepulse.storage.scratch import materialize

# Exponential decay factor per month, applied over the full history.
_DECAY = 0.8

# The seasonal factor is relative to this many recent months, and is clipped to these bounds.
_RECENT_MONTHS = 3
_SEASONAL_FACTOR_BOUNDS = (0.5, 2.0)

# Demand is scaled down before summing to avoid overflow. A power of two loses no precision.
_SCALE_FACTOR = 2.0**80


def forecast_sales(
    results: DataFrame, year: int, month: int, horizon: int = 3
) -> DataFrame:
    """Forecast the `horizon` months after a cutoff month, alongside the reported actuals.

    Stores that reported in the cutoff year, up to the cutoff, get a forecast. A single store sells
    too little to estimate seasonality, so the network's seasonal forecast is scaled by the store's
    recent ratio to the network mean. The forecast is the median of a Poisson distribution with that
    mean, which minimises absolute error. It uses no data from after the cutoff.
    """
    # Floor net sales at zero, since product returns don't reflect demand.
    demand = F.greatest(F.sum(F.col("ventas") / _SCALE_FACTOR), F.lit(0.0)).alias(
        "demand"
    )
    monthly_sales = materialize(
        aggregate_by_store_month(results, F.expr("sum(ventas) AS sales"), demand)
        .selectExpr(
            "tienda",
            "sales",
            "demand",
            f"{MONTH_INDEX} - {year * 12 + month} AS offset",
        )
        .filter(f"offset <= {horizon}")
        .withColumn("offset", F.expr("int(offset)"))
    )
    history = monthly_sales.filter("offset <= 0")
    network_means = materialize(
        history.groupBy("offset").agg(F.expr("avg(demand) AS network"))
    )
    reference_means = _collect_reference_means(network_means, horizon)

    weight = f"IF(offset <= 0, power({_DECAY}D, -offset), 0D)"
    actuals = "collect_list(struct(offset, sales)) FILTER (WHERE offset > 0)"
    stores = (
        join_lookup(monthly_sales, network_means, ["offset"], "left")
        .groupBy("tienda")
        .agg(
            F.expr(f"count_if(offset > {-month} AND offset <= 0) AS reports"),
            F.expr(f"sum({weight} * demand) AS own"),
            F.expr(f"sum({weight} * network) AS typical"),
            F.expr(f"map_from_entries({actuals}) AS reported"),
        )
        .filter("reports > 0")
    )
    network_forecasts = [
        {
            "step": step,
            "anio": year + (month + step - 1) // 12,
            "month_number": (month + step - 1) % 12 + 1,
            "network_mean": forecast_network_mean(reference_means, step),
        }
        for step in range(1, horizon + 1)
    ]
    schema = "array<struct<step: int, anio: bigint, month_number: int, network_mean: double>>"
    expected_sales = stores.select(
        "*", F.inline(nested_literal(network_forecasts, schema))
    ).selectExpr(
        "*",
        f"coalesce(try_divide(own, typical), 0D) * network_mean * {_SCALE_FACTOR}D AS mean",
    )
    return expected_sales.selectExpr(
        "tienda",
        "anio",
        "month_number",
        "reported[step] AS actual",
        # The Poisson median is approximately the mean minus 1/6, rounded to the nearest integer.
        "abs(rint(mean - 1D / 6)) AS forecast",
    )


def _collect_reference_means(
    network_means: DataFrame, horizon: int
) -> dict[int, float]:
    """Collect only the monthly means that `forecast_network_mean` needs."""
    recent_means = dict(network_means.orderBy(F.desc("offset")).take(_RECENT_MONTHS))
    prior_year_offsets = [
        offset - 12 for offset in (*recent_means, *range(1, horizon + 1))
    ]
    return recent_means | dict(
        network_means.filter(F.col("offset").isin(prior_year_offsets)).collect()
    )


def forecast_network_mean(means: Mapping[int, float], step: int) -> float:
    """Forecast mean sales per store `step` months ahead, from means keyed by month offset (<= 0).

    The recent average is scaled by the prior year's seasonal factor, when available.
    """
    recent_offsets = sorted(means)[-_RECENT_MONTHS:]
    if not recent_offsets:
        return 0.0
    level = sum(means[offset] for offset in recent_offsets) / len(recent_offsets)
    prior_year_means = [
        means[offset - 12] for offset in recent_offsets if offset - 12 in means
    ]
    if step - 12 not in means or not sum(prior_year_means):
        return level
    low, high = _SEASONAL_FACTOR_BOUNDS
    return level * min(
        max(means[step - 12] * len(prior_year_means) / sum(prior_year_means), low), high
    )
