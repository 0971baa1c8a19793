"""Incrementally update the funnel, weekly lead counts and market profile as leads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions import cells
from storepulse.operators import funnel, market
from storepulse.operators.cleaning import LEAD_ANSWERS
from storepulse.operators.skew import union_all
from storepulse.storage.growing_table import TimePartitionedTable
from storepulse.storage.keyed_table import KeyedTable
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet, TableWrite
from storepulse.streaming.runtime import start_exactly_once_sink

FUNNEL = "funnel"
WEEKLY_LEADS = "weekly_leads"
SEEN_LEADS = "seen_leads"
MARKET_PROFILE = "market_profile"


def funnel_table(tables: TableSet) -> KeyedTable:
    """Return the output table of `start_funnel`."""
    return KeyedTable(tables, FUNNEL, ["tienda"])


def start_funnel(
    leads: DataFrame, visits: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates each store's funnel and conversion rates.

    The two streams are unioned and aggregated instead of joined, so the state is one row per store.
    Visits accumulate in that state and are not emitted until the store has its first lead.
    """
    funnel_leads = funnel.filter_funnel_leads(leads).select("tienda", "estado")
    by_store = union_all([funnel_leads, funnel.visit_potentials(visits)]).groupBy(
        "tienda"
    )
    totals = by_store.agg(
        F.expr("count(estado) AS leads"), *funnel.stage_aggs(), funnel.potential_agg()
    )
    rates = funnel.conversion_rates(totals.filter("leads > 0").drop("leads"))

    def build_writes(updates: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        return {FUNNEL: funnel_table(tables).upsert(updates)}

    return start_exactly_once_sink(rates, output, FUNNEL, build_writes, every)


def weekly_leads_table(tables: TableSet) -> KeyedTable:
    """Return the output table of `start_weekly_leads`."""
    return KeyedTable(
        tables, WEEKLY_LEADS, ["tienda", "week_start"], locality=["week_start"]
    )


def start_weekly_leads(
    leads: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that keeps exact distinct counts of all and approved leads per store and week.

    A lead produces one increment when first seen and one when first approved. Past increments are
    stored in a table partitioned by quarter, since Spark state would grow without bound on the
    executors. Each batch deduplicates against only its own quarters, then updates the counts.
    """
    valid_leads = leads.filter(cells.is_present("tienda") & F.isnotnull("creado"))
    lead_events = valid_leads.select(
        "tienda",
        F.expr("trunc(date(creado), 'week') AS week_start"),
        "lead_id",
        funnel.is_approved().cast("int").alias("is_approved"),
    ).selectExpr(
        "*", "trunc(week_start, 'quarter') AS quarter", "0L AS leads", "0L AS approved"
    )

    def sum_weekly_counts(counts: DataFrame) -> DataFrame:
        by_store_week = counts.groupBy("tienda", "week_start")
        return by_store_week.agg(
            F.expr("sum(leads) AS leads"), F.expr("sum(approved) AS approved")
        )

    def build_writes(batch: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        seen_leads = TimePartitionedTable(tables, SEEN_LEADS, "quarter")
        quarters = batch.agg(F.collect_set("quarter")).first()[0]
        increments = materialize(
            seen_leads.together_with(batch, quarters)
            .groupBy("quarter", "tienda", "week_start", "lead_id")
            .agg(
                F.expr("1 - sum(leads) AS leads"),
                F.expr("greatest(max(is_approved) - sum(approved), 0) AS approved"),
            )
            .filter("leads + approved > 0")
        )
        return {
            SEEN_LEADS: seen_leads.add(increments, quarters),
            WEEKLY_LEADS: weekly_leads_table(tables).merge(
                increments.drop("quarter", "lead_id"), sum_weekly_counts
            ),
        }

    return start_exactly_once_sink(
        lead_events, output, WEEKLY_LEADS, build_writes, every
    )


def market_profile_table(tables: TableSet) -> KeyedTable:
    """Return the output table of `start_market_profile`, with each ranking in a single bucket."""
    bucket_key = f"IF(variable = '{market.MEAN_HECTARES}', clave, variable)"
    return KeyedTable(
        tables, MARKET_PROFILE, ["variable", "clave"], locality=[bucket_key]
    )


def start_market_profile(
    leads: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the six lead-based market variables.

    Spark state holds the count of every answer, and each batch emits only those that changed.
    Counts never decrease, so the new top eight can be computed from the previous top eight and the
    updated answers. An answer that enters the top eight is emitted with its cumulative count.
    """

    def build_writes(updates: DataFrame, tables: TableSet) -> dict[str, TableWrite]:
        updates = materialize(updates)
        affected = market_profile_table(tables).affected_by(updates).whole_buckets()
        ranked = market.rank(materialize(affected.overlaid_with(updates)))
        return {MARKET_PROFILE: affected.replaced_by(ranked)}

    aggregates = market.tally(
        market.farm_sizes(leads), market.unpivot_answers(leads, LEAD_ANSWERS)
    )
    return start_exactly_once_sink(
        aggregates, output, MARKET_PROFILE, build_writes, every
    )
