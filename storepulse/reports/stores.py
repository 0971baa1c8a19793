"""Store-level reports that compare data across sheets.

The sheets are unioned and aggregated once by store, instead of being joined to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.operators import funnel
from storepulse.operators.cleaning import clean_results, labels
from storepulse.operators.skew import union_all
from storepulse.sources.sheets import Export
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def assign_potential_tiers(
    visits: DataFrame, leads: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign each visited store a sales potential tier, and flag whether it is in the funnel."""
    grouped = funnel.visit_potentials(visits).groupBy("tienda")
    visit_stats = grouped.agg(
        F.expr("count(*) AS visits"),
        F.expr("count(potential) AS estimates"),
        funnel.potential_agg().alias("vp"),
    )
    tier = (
        F.when(F.col("vp") >= thresholds.vp_alto, "alto")
        .when(F.col("vp") >= thresholds.vp_medio, "medio")
        .otherwise("bajo")
    )
    funnel_stores = (
        funnel.filter_funnel_leads(leads)
        .groupBy("tienda")
        .agg(F.expr("true AS in_funnel"))
    )
    tiered = visit_stats.withColumn("tier", tier).join(funnel_stores, "tienda", "left")
    return tiered.withColumn("in_funnel", F.isnotnull("in_funnel"))


def sales_reconciliation(
    results: DataFrame, leads: DataFrame, deals: DataFrame
) -> DataFrame:
    """Compare reported sales, won leads and deals per store from raw sheets, and report the gap."""
    won_leads = leads.filter(funnel.is_approved()).filter(f"estado = '{funnel.WON}'")
    sales = union_all(
        [
            clean_results(results).select("tienda", "ventas"),
            won_leads.select(*labels("tienda"), F.expr("true AS is_won_lead")),
            deals.select(*labels("tienda"), F.expr("true AS is_deal")),
        ]
    )
    counts = sales.groupBy("tienda").agg(
        F.expr("coalesce(sum(ventas), 0D) AS reported"),
        F.expr("count(is_won_lead) AS won_leads"),
        F.expr("count(is_deal) AS deals"),
    )
    count_cols = "reported, won_leads, deals"
    return counts.selectExpr(
        "*", f"greatest({count_cols}) - least({count_cols}) AS gap"
    )


def compute_store_coverage(export: Export) -> DataFrame:
    """Count each store's rows per sheet, and flag whether the funnel and store rules cover it."""
    count_cols = ("result_rows", "kpi_rows", "lead_rows", "visit_rows", "deal_rows")
    extra_cols = {
        "result_rows": [cells.year("anio").alias("anio")],
        "lead_rows": [funnel.is_in_funnel().alias("in_funnel")],
    }
    # Rows without a store are kept but not counted, since cleaning assigns their years to store "0".
    store_rows = union_all(
        df.select(
            *labels("tienda"),
            cells.is_present("tienda").alias(name),
            *extra_cols.get(name, ()),
        )
        for name, df in zip(count_cols, export)
    )
    stores = store_rows.groupBy("tienda").agg(
        *(F.expr(f"count_if({name}) AS {name}") for name in count_cols),
        F.expr("count_if(in_funnel) > 0 AS in_funnel"),
        F.expr("max(anio) AS last_year"),
    )
    latest_year = export.results.agg(F.max(cells.year("anio"))).scalar()
    is_monitored = F.coalesce(F.col("last_year") == latest_year, F.lit(False))
    return stores.filter(f"{' + '.join(count_cols)} > 0").withColumn(
        "is_monitored", is_monitored
    )
