"""Attribute closed deals to the field visits that preceded them.

Late rows must still be matched, so state can never be evicted. Spark's stream-stream join would
hold the full history on the executors. Instead, it is stored in a time-partitioned table, and each
batch reads only its own periods and the adjacent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.skew import HotKeys, get_target_partitions
from storepulse.storage.growing_table import TimePartitionedTable
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet, TableWrite
from storepulse.streaming.runtime import start_exactly_once_sink

EVENTS = "visits_and_deals"
MATCHES = "matches"

# Maximum time from visit to deal. Also the period length, so a match spans at most two periods.
ATTRIBUTION_WINDOW_DAYS = 60


def start_visit_deal_matches(
    visits: DataFrame, deals: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes each visit-deal match exactly once, regardless of arrival order."""

    def build_writes(batch: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        events, matches = (
            TimePartitionedTable(tables, name, "period") for name in (EVENTS, MATCHES)
        )
        periods = batch.agg(F.collect_set("period")).first()[0]
        scan_periods = {period + offset for period in periods for offset in (-1, 0, 1)}
        new_events = materialize(events.unseen(batch, periods))
        candidates = events.together_with(
            new_events.withColumn("is_new", F.lit(True)), scan_periods
        )
        return {
            EVENTS: events.add(new_events, periods),
            MATCHES: matches.add(_matches(candidates), scan_periods),
        }

    event_stream = _to_events(visits, "visit_id", "visitado").unionByName(
        _to_events(deals, "deal_id", "cerrado")
    )
    return start_exactly_once_sink(event_stream, output, MATCHES, build_writes, every)


def read_matches(tables: TableSet) -> DataFrame:
    """Read the matches written by `start_visit_deal_matches`."""
    return tables.read(MATCHES).drop("period")


def _to_events(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    return df.dropna(subset=["lead_id", time_col]).selectExpr(
        f"{id_col == 'deal_id'} AS is_deal",
        f"{id_col} AS event_id",
        "lead_id",
        f"{time_col} AS time",
        f"floor(unix_date(date({time_col})) / {ATTRIBUTION_WINDOW_DAYS}) AS period",
    )


def _matches(events: DataFrame) -> DataFrame:
    """Return the visit-deal matches in `events` where at least one side is flagged `is_new`."""
    visit_salts, deal_salts = _salt_columns(events)
    visits = events.filter("NOT is_deal").select(
        F.expr("event_id AS visit_id"),
        F.expr("time AS visitado"),
        "lead_id",
        "period",
        F.expr("is_new IS NOT NULL AS is_new_visit"),
        F.explode(visit_salts).alias("salt"),
    )
    deals = (
        events.filter("is_deal")
        .withColumn("period", F.expr("explode(array(period - 1, period))"))
        .withColumn(
            "is_new_visit",
            F.expr("explode(IF(is_new, array(true, false), array(true)))"),
        )
        .withColumn("salt", F.explode(deal_salts))
        .withColumnsRenamed({"event_id": "deal_id", "time": "cerrado"})
    )
    return (
        visits.join(deals, ["lead_id", "period", "is_new_visit", "salt"])
        .filter(
            f"cerrado >= visitado AND cerrado <= visitado + INTERVAL {ATTRIBUTION_WINDOW_DAYS} DAYS"
        )
        .select("deal_id", "visit_id", "lead_id", "visitado", "cerrado", "period")
    )


def _salt_columns(events: DataFrame) -> tuple[Column, Column]:
    """Return visit and deal salt arrays that salt a lead's skewed side and replicate the other."""
    hot_keys = HotKeys.find(events, ["lead_id", "is_deal"])
    visits_skewed, deals_skewed = (
        hot_keys.holds(["lead_id", is_deal]) for is_deal in ("false", "true")
    )
    num_salts = get_target_partitions(events.sparkSession)
    hashed_salt = F.expr(f"array(pmod(hash(event_id, time), {num_salts}))")
    all_salts = F.expr(f"sequence(0, {num_salts - 1})")
    no_salt = F.expr("array(0)")
    return (
        F.when(visits_skewed, hashed_salt)
        .when(deals_skewed, all_salts)
        .otherwise(no_salt),
        F.when(visits_skewed, all_salts)
        .when(deals_skewed, hashed_salt)
        .otherwise(no_salt),
    )
