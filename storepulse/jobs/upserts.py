"""Tables maintained incrementally by upserting batches of changes, without a full refresh.

Each merge keeps the maximum row per key under a total ordering. Merges are therefore idempotent,
and the result does not depend on batch boundaries or batch order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators import funnel
from storepulse.operators.cleaning import LEAD_STATE, RESULT_MEASURES, clean_results
from storepulse.operators.lead_edits import (
    edited_versions,
    exported_versions,
    latest_versions,
)
from storepulse.sources.sheets import RESULTS
from storepulse.storage.keyed_table import KeyedTable
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet

_STORE_MONTH_KEY = ("tienda", "anio", "mes")
_COUNT_COLUMNS = ("leads", *funnel.STAGE_COLUMNS.values())

# IDs are sequential and most edits affect recent leads, so leads are bucketed by ID range.
_LEAD_ID_RANGE_SIZE = 50_000


class MonthlyResults:
    """Results table with one row per store and month, keeping the latest entry for each."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        self._rows = KeyedTable(
            tables, "monthly_results", _STORE_MONTH_KEY, locality=("anio", "mes")
        )

    def merge(self, raw_results: DataFrame) -> None:
        """Clean and upsert a batch of rows from the results sheet."""
        cleaned = clean_results(RESULTS.conform(raw_results), keep=["registrado"])
        self.tables.commit(
            {self._rows.name: self._rows.load_or_merge(cleaned, _get_latest_entries)}
        )

    def read(self) -> DataFrame:
        """Return the current rows with their entry timestamps."""
        return self._rows.read()


def _get_latest_entries(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    measures = (*RESULT_MEASURES, "efectividad")
    latest = F.max(F.struct("registrado", *measures)).alias("latest")
    latest_cols = (f"latest.{name}" for name in (*measures, "registrado"))
    keys = (*scope, *_STORE_MONTH_KEY)
    return results.groupBy(*keys).agg(latest).select(*keys, *latest_cols)


class LeadTable:
    """Table holding the current state of every lead."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        locality = [f"lead_id div {_LEAD_ID_RANGE_SIZE}"]
        self.versions = KeyedTable(tables, "leads", ["lead_id"], locality)

    def load(self, leads: DataFrame) -> None:
        """Upsert a lead export without overwriting previously applied edits."""
        self._merge(exported_versions(leads))

    def apply(self, edits: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes."""
        self._merge(edited_versions(edits))

    def _merge(self, versions: DataFrame) -> None:
        leads_write = self.versions.load_or_merge(versions, latest_versions)
        self.tables.commit({self.versions.name: leads_write})

    def read(self) -> DataFrame:
        """Return the non-deleted leads, each with the ID of its last edit."""
        active_leads = self.versions.read().filter("NOT borrado")
        return active_leads.selectExpr(
            "lead_id", *LEAD_STATE, "edit_id AS last_edit_id"
        )


class LiveFunnel(LeadTable):
    """A `LeadTable` that also maintains per-store funnel counts incrementally.

    Each batch subtracts the affected leads' previous state from the counts and adds their new
    state. Both tables are committed together, so replaying a batch produces a net delta of zero.
    """

    def __init__(self, tables: TableSet):
        super().__init__(tables)
        self._counts = KeyedTable(tables, "funnel_counts", ["tienda"])

    def _merge(self, versions: DataFrame) -> None:
        if self.versions.name in self.tables:
            affected = self.versions.affected_by(versions)
            merged = materialize(latest_versions(affected.together_with(versions)))
            leads_write = affected.replaced_by(merged)
            deltas = _count(merged, 1)
            if self._counts.name in self.tables:
                deltas = deltas.unionByName(_count(affected.rows(), -1))
        else:
            leads_write = self.versions.load_or_merge(versions, latest_versions)
            leads_write = replace(leads_write, rows=materialize(leads_write.rows))
            deltas = _count(leads_write.rows, 1)
        self.tables.commit(
            {
                self.versions.name: leads_write,
                self._counts.name: self._counts.merge(materialize(deltas), _add),
            }
        )

    def counts(self) -> DataFrame:
        """Return each store's approved lead counts, in total and per tracked stage."""
        return self._counts.read()


def _count(versions: DataFrame, sign: int) -> DataFrame:
    by_store = funnel.filter_funnel_leads(versions.filter("NOT borrado")).groupBy(
        "tienda"
    )
    return by_store.agg(F.expr(f"sum({sign}) AS leads"), *funnel.stage_aggs(str(sign)))


def _add(counts: DataFrame) -> DataFrame:
    by_store = counts.groupBy("tienda")
    return by_store.agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    ).filter("leads > 0")
