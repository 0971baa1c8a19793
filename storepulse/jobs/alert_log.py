"""Persistent log of the alerts raised across all zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.alerts import ALERT_KEY
from storepulse.operators.skew import join_lookup
from storepulse.storage.keyed_table import KeyedTable
from storepulse.storage.table_set import TableSet

_KEY = ("zona", *ALERT_KEY)


class AlertLog:
    """One entry per zone and alert, with its first occurrence and the set of weeks it fired in.

    Storing a set of weeks instead of a counter makes merges idempotent and independent of their
    order.
    """

    def __init__(self, tables: TableSet):
        self.tables = tables
        self._entries = KeyedTable(tables, "alert_log", _KEY, locality=["zona"])
        self._zones = KeyedTable(tables, "alert_log_zones", ["zona"], initial_buckets=1)

    def merge(self, alerts: DataFrame, folders: DataFrame) -> None:
        """Upsert the `alerts` from the given valid `folders`.

        `folders` is required because a folder with no alerts still closes its zone's open alerts.
        """
        entries = alerts.selectExpr(
            *_KEY, "struct(semana, nivel, valor) AS first", "array(semana) AS fired_in"
        )
        zones = folders.selectExpr("zona", "semana AS latest_week")
        self.tables.commit(
            {
                self._entries.name: self._entries.merge(entries, _merge_entries),
                self._zones.name: self._zones.merge(zones, _get_latest_weeks),
            }
        )

    def read(self) -> DataFrame:
        """Read the log. An alert is open if it fired in the latest week merged for its zone."""
        entries = join_lookup(self._entries.read(), self._zones.read(), ["zona"])
        return entries.selectExpr(
            "zona",
            "first.nivel",
            *ALERT_KEY,
            "first.valor",
            "first.semana AS first_week",
            "array_max(fired_in) AS last_week",
            "bigint(size(fired_in)) AS weeks",
            "array_max(fired_in) = latest_week AS is_open",
        )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_KEY).agg(
        F.expr("min(first) AS first"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(fired_in)))) AS fired_in"
        ),
    )


def _get_latest_weeks(zones: DataFrame) -> DataFrame:
    return zones.groupBy("zona").agg(F.expr("max(latest_week) AS latest_week"))
