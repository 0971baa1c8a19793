"""Reports on crops, preferences and purchase barriers that extend the twelve market variables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.figures import ratio
from storepulse.operators import market
from storepulse.operators.cleaning import creation_month, texts
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import join_lookup, union_all
from storepulse.reports.leads import IS_INTERESTED
from storepulse.storage.scratch import materialize

TREND_VARIABLES = ("perfil_cliente", "interes_dron", "tipo_pago", "procedencia_cliente")


def market_by_store(
    leads: DataFrame,
    visits: DataFrame,
    deals: DataFrame,
    top: int | None = market.TOP_ANSWERS,
) -> DataFrame:
    """Compute the market profile per store, with each answer's store and network-wide share."""
    answers = market.unpivot_all_answers(leads, visits, deals, keep=["tienda"])
    counts = materialize(
        market.count_answers(answers.filter(cells.is_present("tienda")))
    )
    # Small enough to broadcast: one row for each of the eleven variables.
    totals = F.broadcast(counts.groupBy("variable").agg(F.expr("sum(valor) AS total")))
    network_shares = (
        counts.groupBy("variable", "clave")
        .agg(F.expr("sum(valor) AS valor"))
        .join(totals, "variable")
        .selectExpr("variable", "clave", "valor / total AS network_share")
    )
    ranked = (
        market.order_by_frequency(counts, ["tienda"]).total("total", "valor").result()
    )
    top_answers = (
        ranked.filter(f"place <= {top} OR NOT {market.IS_LONG_TAILED}")
        if top
        else ranked
    )
    return join_lookup(top_answers, network_shares, ["variable", "clave"]).selectExpr(
        "tienda",
        "variable",
        "clave",
        "valor",
        "int(place) AS rango",
        "valor / total AS share",
        "network_share",
    )


def market_trends(
    leads: DataFrame, variables: Sequence[str] = TREND_VARIABLES
) -> DataFrame:
    """Compute each answer's share of leads per creation month, with the previous month's share."""
    dated_leads = leads.filter("creado IS NOT NULL").withColumn(
        "month_start", creation_month()
    )
    counts = materialize(
        market.count_answers(
            market.unpivot_answers(dated_leads, variables, ["month_start"])
        )
    )

    def previous_month_expr(column: str, *keys: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month_start)"
        is_adjacent = f"lag(month_start) {window} = add_months(month_start, -1)"
        return f"IF({is_adjacent}, lag({column}) {window}, NULL) AS previous_{column}"

    # Small enough to broadcast: one row per variable and calendar month.
    totals = F.broadcast(
        counts.groupBy("variable", "month_start")
        .agg(F.expr("sum(valor) AS total"))
        .selectExpr("*", previous_month_expr("total", "variable"))
    )
    return (
        counts.selectExpr("*", previous_month_expr("valor", "variable", "clave"))
        .join(totals, ["variable", "month_start"])
        .selectExpr(
            "variable",
            "clave",
            "month_start",
            "valor AS leads",
            "valor / total AS share",
            "coalesce(previous_valor, 0) / previous_total AS previous_share",
        )
    )


def crop_demand(leads: DataFrame) -> DataFrame:
    """Aggregate leads, stores and hectares per crop, splitting each farm evenly among its crops."""
    farms = leads.select(
        *texts("tienda"),
        cells.pushdown_barrier(
            cells.choices("cultivos").alias("crops"),
            F.greatest(cells.number("hectareas"), F.lit(0.0)).alias("size"),
        ),
    )
    crops = farms.selectExpr("*", "size(crops) AS crop_count", "explode(crops) AS crop")
    return crops.groupBy("crop").agg(
        F.expr("count(*) AS leads"),
        F.expr("count_if(crop_count = 1) AS sole_leads"),
        F.expr("count(DISTINCT tienda) AS stores"),
        F.expr("sum(size / crop_count) AS hectareas"),
    )


def crop_bundles(leads: DataFrame, support_divisor: int = 500) -> DataFrame:
    """Find crop itemsets with support of at least 1 / `support_divisor` among farms with any crop.

    Infrequent crops are pruned first, since no frequent itemset can contain one. Only frequent
    itemsets are then extended, one crop at a time in lexicographic order. Each keeps the suffixes
    (remaining crops) of its baskets, with identical suffixes merged, so after the first pass the
    cost depends on the number of distinct baskets rather than the number of leads.
    """
    baskets = leads.groupBy("cultivos").agg(F.expr("count(*) AS weight"))
    crops = F.posexplode(cells.choices("cultivos")).alias("place", "crop")
    items = materialize(baskets.select("*", crops))
    total = items.filter("place = 0").agg(F.expr("coalesce(sum(weight), 0)")).first()[0]

    def find_frequent(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.expr("sum(weight) AS baskets"))
        return counts.filter(f"baskets * {support_divisor} >= {total}")

    prefixes = (
        join_lookup(items, find_frequent(items, "crop"), ["crop"], "left_semi")
        .groupBy("cultivos", "weight")
        .agg(
            F.expr("string(NULL) AS crops"),
            F.expr("sort_array(collect_list(crop)) AS rest"),
        )
    )
    levels = []
    for crop_count in count(1):
        candidates = materialize(
            prefixes.selectExpr("*", "posexplode(rest) AS (position, crop)")
            .groupBy(
                F.expr("concat_ws(',', crops, crop) AS crops"),
                F.expr("slice(rest, position + 2, size(rest)) AS rest"),
            )
            .agg(F.expr("sum(weight) AS weight"))
        )
        levels.append(
            find_frequent(candidates, "crops").withColumn(
                "crop_count", F.lit(crop_count)
            )
        )
        extendable = candidates.filter("size(rest) > 0")
        if extendable.isEmpty():
            break
        prefixes = join_lookup(extendable, levels[-1], ["crops"], "left_semi")
    return union_all(levels).selectExpr(
        "crops", "crop_count", "baskets", f"try_divide(baskets, {total}) AS support"
    )


def barrier_pairs(visits: DataFrame) -> DataFrame:
    """Find barrier pairs that co-occur in a visit, with their lift and purchase intent count.

    Identical answers are pre-aggregated, so pairs are generated per distinct answer, not per visit.
    """
    answer_counts = visits.groupBy("limitantes_compra").agg(
        F.expr("count(*) AS visits"), F.expr(f"count_if({IS_INTERESTED}) AS interested")
    )
    barriers = F.sort_array(cells.choices("limitantes_compra")).alias("barriers")
    answers = materialize(
        answer_counts.select(barriers, "visits", "interested").filter(
            "size(barriers) > 0"
        )
    )
    pairs = materialize(
        answers.selectExpr("*", "posexplode(barriers) AS (position, barrier_a)")
        .selectExpr(
            "*", "explode(slice(barriers, position + 2, size(barriers))) AS barrier_b"
        )
        .groupBy("barrier_a", "barrier_b")
        .agg(F.expr("sum(visits) AS visits"), F.expr("sum(interested) AS interested"))
    )
    barrier_counts = (
        answers.selectExpr("explode(barriers) AS barrier", "visits")
        .groupBy("barrier")
        .sum()
    )
    for side in "ab":
        join_key = f"barrier_{side}"
        pairs = join_lookup(
            pairs, barrier_counts.toDF(join_key, f"visits_{side}"), [join_key]
        )
    return pairs.withColumn("total", answers.agg(F.sum("visits")).scalar()).selectExpr(
        "barrier_a",
        "barrier_b",
        "visits",
        "visits_a",
        "visits_b",
        "double(visits) * total / (double(visits_a) * visits_b) AS lift",
        "interested",
    )


def intent_by_payback(visits: DataFrame) -> DataFrame:
    """Compute the share of prospects with purchase intent, per payback period and cumulatively."""
    counts = materialize(
        visits.groupBy(cells.number("roi_meses").alias("payback_months")).agg(
            F.expr("count(*) AS visits"),
            F.count(cells.text("intencion_compra")).alias("answered"),
            F.expr(f"count_if({IS_INTERESTED}) AS interested"),
        )
    )
    cumulative = OrderedGroups.of(counts, [], ["payback_months"])
    for name in ("answered", "interested"):
        cumulative = cumulative.running_sum(
            f"{name}_up_to", f"IF(payback_months IS NULL, 0, {name})"
        )
    return cumulative.result().select(
        *counts.columns,
        ratio("interested", "answered").alias("share"),
        ratio("interested_up_to", "answered_up_to").alias("share_up_to"),
    )
