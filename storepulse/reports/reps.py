"""Sales rep performance reports, built from cleaned KPI records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.figures import ratio
from storepulse.operators.cleaning import filter_named_reps
from storepulse.operators.features import REP_KEY
from storepulse.operators.ordered import OrderedGroups
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Maps each activity that reps are measured on to its goal column.
ACTIVITY_GOALS = {
    "demos": "meta_demos",
    "reus": "meta_reus",
    "clientes_nuevos": "meta_clientes",
    "ventas": "meta_ventas",
}


def compute_goal_attainment(kpis: DataFrame) -> DataFrame:
    """Compare actuals with goals per rep, store and activity, over the periods that had a goal."""
    activity_structs = ", ".join(
        f"struct('{actual_col}' AS activity,"
        f" count_if({goal_col} > 0) AS periods,"
        f" count_if({goal_col} > 0 AND {actual_col} >= {goal_col}) AS periods_met,"
        f" sum(IF({goal_col} > 0, {actual_col}, 0D)) AS done,"
        f" sum(IF({goal_col} > 0, {goal_col}, 0D)) AS goal)"
        for actual_col, goal_col in ACTIVITY_GOALS.items()
    )
    per_rep = (
        filter_named_reps(kpis)
        .groupBy(*REP_KEY)
        .agg(F.expr(f"array({activity_structs}) AS activities"))
    )
    per_activity = per_rep.selectExpr(*REP_KEY, "inline(activities)")
    return per_activity.withColumn("attainment_pct", ratio("done", "goal") * 100)


def compute_kpi_bands(
    kpis: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each store's reps by latest KPI band (red, amber, green) and compute the exact median.

    The median is selected by row number, because Spark's built-in buffers each group in memory.
    """
    records = filter_named_reps(kpis)
    latest_kpis = records.groupBy(*REP_KEY).agg(
        F.expr("max(struct(fecha, kpi)).kpi AS kpi")
    )
    store_groups = OrderedGroups.of(
        latest_kpis, ["tienda"], ["kpi", "ejecutivo"], sized_by=records
    )
    band = (
        F.when(F.col("kpi") < thresholds.kpi_rojo, "red")
        .when(F.col("kpi") < thresholds.kpi_amarillo, "amber")
        .otherwise("green")
    )
    ranked = (
        store_groups.numbered("place")
        .total("team", "1")
        .result()
        .withColumn("band", band)
    )
    return ranked.groupBy("tienda").agg(
        F.expr("count(*) AS reps"),
        *(
            F.expr(f"count_if(band = '{name}') AS {name}")
            for name in ("red", "amber", "green")
        ),
        F.expr("avg(IF(2 * place BETWEEN team AND team + 2, kpi, NULL)) AS median_kpi"),
    )


def build_leaderboard(kpis: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` reps across all stores for each period, ranked by KPI and then sales."""
    grouped = filter_named_reps(kpis).groupBy("fecha", *REP_KEY)
    best = grouped.agg(F.expr("max(struct(kpi, ventas)) AS best")).select(
        "fecha", *REP_KEY, "best.*"
    )
    window = Window.partitionBy("fecha").orderBy(
        F.desc("kpi"), F.desc("ventas"), *REP_KEY
    )
    ranked = best.select(
        "fecha", F.row_number().over(window).alias("place"), *REP_KEY, "kpi", "ventas"
    )
    return ranked.filter(f"place <= {top_n}")
