"""Compute each store's funnel of open leads, demos and sales, and its conversion rates.

Leads and visits are both aggregated to one row per store before the join, so both sides are small
and co-partitioned regardless of skew in the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.figures import precise_sum, percentage
from storepulse.sources.sheets import LEADS, VISITS

# Approval and stage values exactly as they appear in the lead sheet.
APPROVED = "AUTORIZADO"
OPEN = "CRM"
DEMO = "Demostracion"
WON = "Ventas"
LOST = "Perdido"

# The count column for each stage. Other stages aren't counted, but their store still gets a row.
STAGE_COLUMNS = {OPEN: "crm", DEMO: "demostracion", WON: "ventas"}

CONVERSION_COLUMNS = ("crm", "demo", "venta", "vp", "tasa_conv", "tasa_demo_venta")


def is_approved() -> Column:
    """Return whether a lead is approved, by exact match. Never null."""
    return F.expr(f"aprobacion <=> '{APPROVED}'")


def is_in_funnel() -> Column:
    """Return whether a lead is approved and has both a store and a stage. Never null."""
    return is_approved() & cells.is_present("tienda") & cells.is_present("estado")


def filter_funnel_leads(leads: DataFrame) -> DataFrame:
    """Keep the approved leads that have a store and a stage."""
    return LEADS.check(leads).filter(is_in_funnel())


def stage_aggs(weight: str = "1") -> list[Column]:
    """Build aggregates that sum the SQL expression `weight` for each stage in `STAGE_COLUMNS`."""
    return [
        F.expr(f"sum(IF(estado = '{stage}', {weight}, 0)) AS {column}")
        for stage, column in STAGE_COLUMNS.items()
    ]


def count_leads_by_stage(leads: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count approved leads per store, with one column for each stage in `STAGE_COLUMNS`."""
    return filter_funnel_leads(leads).groupBy(*scope, "tienda").agg(*stage_aggs())


def visit_potentials(visits: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the visits that have a store, with estimated sales as a numeric `potential` column."""
    valid = VISITS.check(visits).filter(cells.is_present("tienda"))
    return valid.select(
        *scope, "tienda", cells.number("ventas_potenciales").alias("potential")
    )


def potential_agg() -> Column:
    """Build the aggregate that sums `visit_potentials`, or gives 0 if there are no estimates."""
    return F.expr(f"coalesce({precise_sum('potential')}, 0D) AS ventas_potenciales")


def sum_potential_by_store(visits: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum the potential sales from each store's field visits."""
    return (
        visit_potentials(visits, scope).groupBy(*scope, "tienda").agg(potential_agg())
    )


def store_funnel(
    leads: DataFrame, visits: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute stage counts and potential sales per store, excluding stores without funnel leads."""
    potentials = sum_potential_by_store(visits, scope)
    joined = count_leads_by_stage(leads, scope).join(
        potentials, [*scope, "tienda"], "left"
    )
    return joined.withColumn(
        "ventas_potenciales", F.expr("coalesce(ventas_potenciales, 0D)")
    )


def conversion_rates(funnel: DataFrame) -> DataFrame:
    """Rename funnel columns for the rules, and add sales as a percentage of leads and of demos.

    Stage counts reflect each lead's current stage and are not cumulative, so a rate can exceed 100.
    """
    renames = {"demostracion": "demo", "ventas": "venta", "ventas_potenciales": "vp"}
    return funnel.withColumnsRenamed(renames).withColumns(
        {
            "tasa_conv": percentage("venta", "crm"),
            "tasa_demo_venta": percentage("venta", "demo"),
        }
    )


def rename_for_dashboard(funnel: DataFrame) -> DataFrame:
    """Rename funnel columns to the field names that the dashboard expects."""
    stage_renames = {column: stage for stage, column in STAGE_COLUMNS.items()}
    return funnel.withColumnsRenamed({"tienda": "Tienda", **stage_renames})
