"""Lead conversion reports, from creation through field visits to closed deals.

Every sheet contains duplicate IDs, so each side is aggregated per lead before joining. This avoids
a many-to-many join between a lead's visits and its deals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells, contacts
from storepulse.functions.literals import quoted_list
from storepulse.operators import funnel
from storepulse.operators.cleaning import labels
from storepulse.operators.components import connected_components
from storepulse.operators.lead_edits import DELETED_STAGE
from storepulse.operators.skew import join_lookup, union_all
from storepulse.storage.scratch import materialize

# SQL predicate for visits where the prospect stated an intent to buy.
IS_INTERESTED = "intencion_compra <=> 'Sí'"

CUBE_DIMENSIONS = ("procedencia_cliente", "perfil_cliente", "interes_dron")


def build_lead_journeys(
    leads: DataFrame, visits: DataFrame, deals: DataFrame
) -> DataFrame:
    """Summarize each lead's creation date, visits, deals and days from creation to first deal."""

    def to_events(
        df: DataFrame, kind: str, id_col: str, timestamp_col: str
    ) -> DataFrame:
        return df.filter("lead_id IS NOT NULL").selectExpr(
            "lead_id",
            f"'{kind}' AS kind",
            f"{id_col} AS event_id",
            f"date({timestamp_col}) AS day",
        )

    events = union_all(
        [
            to_events(leads, "lead", "lead_id", "creado"),
            to_events(visits, "visit", "visit_id", "visitado"),
            to_events(deals, "deal", "deal_id", "cerrado"),
        ]
    )
    deduplicated = events.groupBy("lead_id", "kind", "event_id").agg(
        F.expr("min(day) AS day")
    )
    per_lead = deduplicated.groupBy("lead_id").agg(
        F.expr("bool_or(kind = 'lead') AS is_known"),
        F.expr("min(IF(kind = 'lead', day, NULL)) AS created_on"),
        F.expr("count_if(kind = 'visit') AS visits"),
        F.expr("min(IF(kind = 'visit', day, NULL)) AS first_visit_on"),
        F.expr("count_if(kind = 'deal') AS deals"),
        F.expr("min(IF(kind = 'deal', day, NULL)) AS first_deal_on"),
    )
    known_leads = per_lead.filter("is_known").drop("is_known")
    return known_leads.selectExpr(
        "*", "datediff(first_deal_on, created_on) AS days_to_close"
    )


def compute_cohort_conversion(
    leads: DataFrame, deals: DataFrame, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Count the leads that converted within each horizon in days, by creation month and channel."""
    origin = F.struct(
        "creado", cells.text_or_default("procedencia_cliente").alias("channel")
    )
    origins = (
        leads.filter("creado IS NOT NULL")
        .groupBy("lead_id")
        .agg(F.min(origin).alias("first"))
    )
    # The collected set is bounded by the number of distinct dates, however many deals a lead has.
    deal_dates = (
        deals.filter("lead_id IS NOT NULL AND cerrado IS NOT NULL")
        .groupBy("lead_id")
        .agg(F.expr("collect_set(date(cerrado)) AS days"))
    )
    first_deal_date = "array_min(filter(days, day -> day >= date(first.creado)))"
    conversion_times = origins.join(deal_dates, "lead_id", "left").selectExpr(
        "trunc(date(first.creado), 'month') AS cohort",
        "first.channel",
        f"datediff({first_deal_date}, date(first.creado)) AS wait",
    )
    return conversion_times.groupBy("cohort", "channel").agg(
        F.expr("count(*) AS leads"),
        *(F.expr(f"count_if(wait <= {days}) AS closed_{days}") for days in horizons),
    )


def conversion_cube(
    leads: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate the funnel by every combination of `dimensions`, with null marking a subtotal.

    Leads are pre-aggregated at the finest grain, so they aren't replicated for each grouping set.
    """
    count_cols = ("leads", *funnel.STAGE_COLUMNS.values())
    grouped = funnel.filter_funnel_leads(leads).groupBy(*labels(*dimensions))
    counts = grouped.agg(F.expr("count(*) AS leads"), *funnel.stage_aggs())
    totals = counts.cube(*dimensions).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_cols)
    )
    return funnel.conversion_rates(totals)


def stage_durations(stage_history: DataFrame) -> DataFrame:
    """Compute durations and interval counts per stage from `lead_edits.build_stage_history`.

    Won, lost and deleted are terminal stages, so their intervals never count as open.
    """
    is_terminal = f"stage IN ({quoted_list([funnel.WON, funnel.LOST, DELETED_STAGE])})"
    duration_days = "timestampdiff(SECOND, valid_from, valid_to) / 86400"
    return stage_history.groupBy("stage").agg(
        F.expr(f"{is_terminal} AS is_terminal"),
        F.expr("count(valid_to) AS finished_stays"),
        F.expr(f"count_if(valid_to IS NULL AND NOT {is_terminal}) AS open_stays"),
        F.expr(f"count_if(valid_to IS NULL AND {is_terminal}) AS final_stays"),
        F.expr(f"avg({duration_days}) AS mean_days"),
        F.expr(f"max({duration_days}) AS max_days"),
    )


def find_follow_up_leads(
    visits: DataFrame, deals: DataFrame, run_date: date
) -> DataFrame:
    """Return the leads that were interested at their latest visit and have no closed deal."""
    valid_visits = visits.filter("lead_id IS NOT NULL AND visitado IS NOT NULL").select(
        "lead_id",
        "visitado",
        F.expr(f"{IS_INTERESTED} AS is_interested"),
        F.expr(f"TIMESTAMP_NTZ '{run_date.isoformat()}' - visitado AS age"),
        cells.text("tienda").alias("tienda"),
    )
    latest_visits = valid_visits.groupBy("lead_id").agg(
        F.expr("max(struct(visitado, is_interested)) AS visit"),
        F.expr("min_by(tienda, struct(age, tienda IS NULL, tienda)) AS tienda"),
    )
    converted_ids = deals.filter("lead_id IS NOT NULL").select("lead_id").distinct()
    pending = latest_visits.filter("visit.is_interested").join(
        converted_ids, "lead_id", "left_anti"
    )
    return pending.selectExpr(
        "lead_id",
        "tienda",
        "date(visit.visitado) AS last_visit_on",
        f"datediff(DATE '{run_date.isoformat()}', date(visit.visitado)) AS days_waiting",
    )


def group_leads_by_contact(leads: DataFrame) -> DataFrame:
    """Group leads that are transitively linked by a shared phone or email into one prospect.

    Each lead is linked only to the lowest lead ID with the same contact. This keeps the edge count
    linear rather than quadratic when many leads share a placeholder phone number.
    """
    contact_array = F.array(contacts.phone("telefono"), contacts.email("correo"))
    lead_contacts = materialize(
        leads.select("lead_id", F.explode(contact_array).alias("contact")).filter(
            "contact IS NOT NULL"
        )
    )
    shared = (
        lead_contacts.groupBy("contact")
        .agg(F.expr("min(lead_id) AS lowest"), F.expr("max(lead_id) AS highest"))
        .filter("lowest < highest")
    )
    edges = join_lookup(lead_contacts, shared, ["contact"]).selectExpr(
        "lead_id AS a", "lowest AS b"
    )
    members = materialize(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    linked_leads = join_lookup(members, groups, ["component"]).withColumnRenamed(
        "node", "lead_id"
    )
    all_leads = leads.select("lead_id").distinct().join(linked_leads, "lead_id", "left")
    return all_leads.selectExpr(
        "lead_id",
        "coalesce(group_id, lead_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
