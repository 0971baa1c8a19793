"""Approximate aggregations that use fixed-size mergeable sketches to avoid a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells, contacts
from storepulse.operators.cleaning import creation_month, texts
from storepulse.operators.skew import union_all

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def estimate_hectare_quantiles(leads: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate farm size quantiles per store, plus an overall row with a null store.

    Each estimate is a value from the group, with a relative rank error of at most 1 / `accuracy`.
    """
    store_leads = leads.filter(cells.is_present("tienda"))
    sizes = store_leads.select(
        "tienda", cells.pushdown_barrier(cells.number("hectareas").alias("size"))
    )
    estimates = F.percentile_approx("size", list(QUANTILES.values()), accuracy)
    grouped = sizes.dropna().rollup("tienda")
    return grouped.agg(
        F.expr("count(*) AS n"), estimates.alias("estimates")
    ).selectExpr(
        "tienda",
        "n",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def estimate_distinct_prospects(leads: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimate the count of distinct lead phone numbers per store, per month and overall.

    With the default 2 ** 14 HyperLogLog buckets the standard error is 0.8%, and groups of up to
    about a thousand prospects are counted almost exactly.
    """
    columns = (
        creation_month().alias("month_start"),
        contacts.phone("telefono").alias("phone"),
    )
    parsed = leads.filter(cells.is_present("tienda")).select(
        "tienda", cells.pushdown_barrier(*columns)
    )
    grouped = parsed.dropna().groupingSets(
        [["tienda"], ["month_start"], []], "tienda", "month_start"
    )
    return grouped.agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(phone, {log_buckets})) AS prospects"
        ),
    )


def find_frequent_answers(
    leads: DataFrame, visits: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the answers that make up at least `min_share` of a long-tailed market column.

    The frequent-items sketch is sized to keep the frequency error below `min_share / 20`.
    Filtering at `0.75 * min_share` therefore gives no false negatives, and no false positives
    with a frequency below `min_share / 2`.
    """
    max_tracked = round(100 / min_share)
    top_k = round(2 / min_share)

    def compute_top_k(df: DataFrame, *columns: str) -> DataFrame:
        sketch_structs = ", ".join(
            f"struct('{name}' AS variable, count({name}) AS total,"
            f" approx_top_k({name}, {top_k}, {max_tracked}) FILTER (WHERE {name} IS NOT NULL) AS top)"
            for name in columns
        )
        aggregated = df.select(*texts(*columns)).agg(
            F.expr(f"array({sketch_structs}) AS sketches")
        )
        return aggregated.selectExpr("inline(sketches)")

    top_answers = union_all(
        [
            compute_top_k(leads, "cultivos"),
            compute_top_k(visits, "roi_meses", "limitantes_compra"),
        ]
    )
    estimates = top_answers.selectExpr(
        "variable", "inline(top) AS (clave, estimate)", "total"
    )
    return estimates.filter(f"estimate >= {0.75 * min_share}D * total")
