"""Raise and clear alerts as results and KPI records arrive, in any order.

Each job stores the minimum state needed to handle late data: two records per rep, or thirteen
monthly aggregates per store. Each batch is merged into that state using the weekly job's operators.
Only the reps or stores in the batch are re-evaluated, and their alerts are replaced in the same
commit.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators import features
from storepulse.operators.alerts import ALERT_KEY, activity_alerts, rep_alerts
from storepulse.operators.cleaning import clean_kpis, clean_results
from storepulse.storage.keyed_table import AffectedSlice, KeyedTable
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet, TableWrite
from storepulse.streaming.runtime import start_exactly_once_sink
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

ALERTS = "alerts"
LAST_RECORDS = "last_records"
MONTHLY_COUNTS = "month_tallies"


def read_active_alerts(tables: TableSet) -> DataFrame:
    """Read the active alerts written by either alert job."""
    return KeyedTable(tables, ALERTS, ALERT_KEY).read()


def start_rep_alerts(
    kpis: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates rep alerts from a stream of raw KPI records."""

    def build_writes(batch: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        reps = _select_slice_to_evaluate(
            KeyedTable(tables, LAST_RECORDS, features.REP_KEY), batch, thresholds
        )
        state = materialize(
            features.last_two_records(reps.together_with(batch)).drop("recency")
        )
        alerts = rep_alerts(state, thresholds).select("nivel", *ALERT_KEY, "valor")
        return _replace_state_and_alerts(reps, state, alerts, thresholds)

    cleaned_kpis = clean_kpis(kpis).select(*features.REP_KEY, "fecha", "kpi")
    return start_exactly_once_sink(cleaned_kpis, output, ALERTS, build_writes, every)


def start_activity_alerts(
    results: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates no-sales and no-leads alerts from a stream of raw monthly results.

    The latest year never decreases, so the first row of a newer year discards all older aggregates
    and their alerts.
    """

    def build_writes(batch: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        stored_year = tables.notes(ALERTS).get("anio", 0)
        year = max(stored_year, batch.selectExpr("coalesce(max(anio), 0)").first()[0])
        batch = batch.filter(f"anio = {year}")
        table = KeyedTable(tables, MONTHLY_COUNTS, ["tienda"])
        stores = (
            _select_slice_to_evaluate(table, batch, thresholds)
            if year == stored_year
            else AffectedSlice(table)
        )

        monthly_counts = stores.together_with(features.aggregate_by_month(batch))
        state = materialize(features.merge_monthly_aggregates(monthly_counts))
        alerts = activity_alerts(features.activity_from_aggregates(state), thresholds)
        writes = _replace_state_and_alerts(
            stores, state, alerts.drop("last_month"), thresholds
        )
        return writes | {ALERTS: writes[ALERTS].noting(anio=year)}

    cleaned_results = clean_results(results).select(
        "tienda", "anio", "mes", "ventas", "crm"
    )
    return start_exactly_once_sink(cleaned_results, output, ALERTS, build_writes, every)


def _select_slice_to_evaluate(
    state: KeyedTable, batch: DataFrame, thresholds: Thresholds
) -> AffectedSlice:
    """Select the keys in the batch, or all keys if the job restarted with different thresholds."""
    thresholds_unchanged = state.tables.notes(ALERTS).get("umbrales") == asdict(
        thresholds
    )
    return state.affected_by(batch) if thresholds_unchanged else state.everything()


def _replace_state_and_alerts(
    affected: AffectedSlice, state: DataFrame, alerts: DataFrame, thresholds: Thresholds
) -> dict[str, TableWrite]:
    return {
        affected.table.name: affected.replaced_by(state),
        ALERTS: affected.in_table(ALERTS)
        .replaced_by(alerts)
        .noting(umbrales=asdict(thresholds)),
    }
