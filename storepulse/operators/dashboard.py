"""Compute the five dashboard sections from one export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from storepulse.functions.months import MONTH_NAMES
from storepulse.operators.alerts import ALERT_COLUMNS, AlertFeatures
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.operators.funnel import store_funnel
from storepulse.operators.market import market_profile
from storepulse.session import run_concurrently
from storepulse.sources.sheets import Export
from storepulse.storage.scratch import materialize
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


@dataclass(frozen=True)
class Dashboard:
    """The dashboard's tables. Alerts include `rule_position` as a sort key for display."""

    results: DataFrame
    kpis: DataFrame
    funnel: DataFrame
    alerts: DataFrame
    market: DataFrame
    thresholds: Thresholds
    scope: Sequence[str]

    @classmethod
    def of(
        cls,
        export: Export,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        scope: Sequence[str] = (),
        *,
        months: Sequence[str] = MONTH_NAMES,
        keep_unbound: bool = False,
    ) -> Dashboard:
        """Compute the sections. The funnel is materialized because the alerts reuse it."""
        results = clean_results(export.results, scope, keep_unbound=keep_unbound)
        kpis = clean_kpis(export.kpis, scope, keep_unbound=keep_unbound)
        funnel, market = run_concurrently(
            results.sparkSession,
            lambda compute: compute(),
            [
                lambda: materialize(store_funnel(export.leads, export.visits, scope)),
                lambda: market_profile(
                    export.leads, export.visits, export.deals, scope
                ),
            ],
        )
        alert_inputs = (df.fillna(0) if keep_unbound else df for df in (results, kpis))
        alert_features = AlertFeatures.of(*alert_inputs, funnel, scope, months)
        alerts = alert_features.alerts(thresholds, (*ALERT_COLUMNS, "rule_position"))
        return cls(results, kpis, funnel, alerts, market, thresholds, scope)
