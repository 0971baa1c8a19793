"""Sales time series reports, built from cleaned monthly results.

Every report first aggregates to one row per store and month. Window partitions are therefore
bounded by the number of months, however many duplicate rows a store has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.cells import MISSING_TEXT_DEFAULT
from storepulse.functions.figures import ratio
from storepulse.functions.months import UNKNOWN_MONTH, month_number
from storepulse.operators.cleaning import RESULT_MEASURES
from storepulse.operators.rules import NO_SALES_CRITICAL, NO_SALES_WARNING
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

STORE_MONTH = ("tienda", "anio", "month_number")

# Cast to decimal to avoid overflow, since a mistyped year can be as large as a bigint.
MONTH_INDEX = "(CAST(anio AS DECIMAL(20)) * 12 + month_number)"


def _with_month_number(results: DataFrame) -> DataFrame:
    return results.withColumn("month_number", month_number("mes"))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def aggregate_by_store_month(results: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` per store and month, excluding missing stores and unknown months."""
    valid = _with_month_number(results).filter(
        f"tienda != '{MISSING_TEXT_DEFAULT}' AND month_number != {UNKNOWN_MONTH}"
    )
    return valid.groupBy(*STORE_MONTH).agg(*aggregates)


def reporting_gaps(results: DataFrame) -> DataFrame:
    """Find missing or duplicated months between each store's first and last report of a year."""
    is_consistent = " AND ".join(
        f"min({m}) = max({m})" for m in (*RESULT_MEASURES, "efectividad")
    )
    monthly = aggregate_by_store_month(
        results,
        F.expr("count(*) AS row_count"),
        F.expr(f"IF({is_consistent}, 'repeated', 'conflicting') AS problem"),
    )
    year_window = Window.partitionBy("tienda", "anio").orderBy("month_number")
    return (
        monthly.withColumn("next_report", F.lead("month_number").over(year_window))
        .withColumnRenamed("month_number", "reported")
        .selectExpr(
            "*",
            "explode(sequence(reported, coalesce(next_report - 1, reported))) AS month_number",
        )
        .selectExpr(
            *STORE_MONTH,
            "IF(month_number = reported, row_count, 0) AS row_count",
            "IF(month_number = reported, problem, 'skipped') AS problem",
        )
        .filter("row_count != 1")
    )


def reporting_delays(results: DataFrame, grace_days: int = 10) -> DataFrame:
    """Summarize each store's days from month end to first report, using rows with `registrado`.

    The store rules evaluate the latest row, so late reports also delay alerts. Rows entered before
    their month ended are treated as placeholders and ignored. One- and two-digit years are read
    as 20xx, and any other year without four digits is ignored.
    """
    normalized = results.withColumn("anio", F.expr("IF(anio < 100, 2000 + anio, anio)"))
    month_end = "last_day(make_date(anio, least(month_number, 12), 1))"
    delay = (
        f"IF(anio BETWEEN 1000 AND 9999, datediff(date(registrado), {month_end}), NULL)"
    )
    monthly = aggregate_by_store_month(
        normalized, F.expr(f"min({delay}) FILTER (WHERE {delay} > 0) AS delay")
    )
    return (
        monthly.filter("delay IS NOT NULL")
        .groupBy("tienda")
        .agg(
            F.expr("count(*) AS months"),
            F.expr(f"count_if(delay > {grace_days}) AS late_months"),
            F.expr("avg(delay) AS mean_days"),
            F.expr("max(delay) AS max_days"),
        )
    )


def find_no_sales_streaks(results: DataFrame) -> DataFrame:
    """Find each store's streaks of consecutive months with zero sales, across year boundaries."""
    monthly = aggregate_by_store_month(
        results, F.expr("bool_and(ventas = 0) AS is_dry")
    )
    store_window = Window.partitionBy("tienda").orderBy("anio", "month_number")
    # Gaps and islands: month index minus row number is constant within a zero-sales streak.
    streaks = (
        monthly.withColumn("is_last", F.lead("anio").over(store_window).isNull())
        .filter("is_dry")
        .withColumn("spell", F.expr(MONTH_INDEX) - F.row_number().over(store_window))
        .groupBy("tienda", "spell")
    )
    return streaks.agg(
        F.expr("min(anio) AS start_year"),
        F.expr(f"min_by(month_number, {MONTH_INDEX}) AS start_month"),
        F.expr("max(anio) AS end_year"),
        F.expr(f"max_by(month_number, {MONTH_INDEX}) AS end_month"),
        F.expr("count(*) AS months"),
        F.expr("bool_or(is_last) AS is_ongoing"),
    ).drop("spell")


def target_attainment(results: DataFrame) -> DataFrame:
    """Compare each store's sales with its target, per month and for the year to date."""
    ytd_window = Window.partitionBy("tienda", "anio").orderBy("month_number")
    return (
        aggregate_by_store_month(results, *_sum_columns("ventas", "meta"))
        .withColumns(
            {f"{name}_ytd": F.sum(name).over(ytd_window) for name in ("ventas", "meta")}
        )
        .withColumn("attainment_pct", ratio("ventas_ytd", "meta_ytd") * 100)
    )


def compare_year_over_year(results: DataFrame) -> DataFrame:
    """Compare each store's sales and leads with the prior year, over months reported in both."""
    month_window = Window.partitionBy("tienda", "month_number").orderBy("anio")
    return (
        aggregate_by_store_month(results, *_sum_columns("ventas", "crm"))
        .withColumn(
            "earlier", F.lag(F.struct("anio", "ventas", "crm")).over(month_window)
        )
        .filter("earlier.anio = anio - 1")
        .groupBy("tienda", "anio")
        .agg(
            F.expr("count(*) AS months"),
            F.expr("sum(ventas) AS ventas"),
            F.expr("sum(earlier.ventas) AS previous_ventas"),
            F.expr("sum(crm) AS crm"),
            F.expr("sum(earlier.crm) AS previous_crm"),
        )
        .withColumn(
            "growth_pct", ratio("ventas - previous_ventas", "previous_ventas") * 100
        )
    )


def rollup(results: DataFrame) -> DataFrame:
    """Roll up all stores by month, by year and overall, with sales-weighted mean days to sale."""
    totals = _sum_columns("ventas", "meta", "crm", "reus")
    has_sale_duration = "ventas > 0 AND tiempo_venta > 0"
    grouped = _with_month_number(results).groupBy(*STORE_MONTH)
    monthly = grouped.agg(
        *totals,
        F.expr(f"sum(IF({has_sale_duration}, ventas * tiempo_venta, 0D)) AS sale_days"),
        F.expr(f"sum(IF({has_sale_duration}, ventas, 0D)) AS timed_sales"),
    )
    return monthly.rollup("anio", "month_number").agg(
        F.expr(f"count(DISTINCT nullif(tienda, '{MISSING_TEXT_DEFAULT}')) AS stores"),
        *totals,
        ratio("sum(sale_days)", "sum(timed_sales)").alias("tiempo_venta"),
    )


def no_sales_backtest(
    results: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Replay the no-sales rules on every past row, and count how often the next row had a sale.

    Within a month, rows are ordered by sales, so they form at most three blocks: negative, zero and
    positive. The backtest runs on these blocks (at most 39 per store and year) instead of on rows.
    """
    blocks = (
        _with_month_number(results.filter(f"tienda != '{MISSING_TEXT_DEFAULT}'"))
        .groupBy(*STORE_MONTH, F.expr("int(signum(ventas)) AS sign"))
        .agg(F.expr("count(*) AS size"))
    )
    year_window = Window.partitionBy("tienda", "anio").orderBy("month_number", "sign")
    indexed_blocks = blocks.withColumns(
        {
            "position": F.sum("size").over(year_window),
            "next_sign": F.lead("sign").over(year_window),
        }
    )
    last_nonzero_position = F.expr("max(IF(sign = 0, 0, position))").over(year_window)

    def build_alert_count_sql(limit: int) -> str:
        """Return SQL counting a block's trailing rows that have a streak of at least `limit`."""
        return (
            "size"
            if limit <= 0
            else f"least(size, greatest(last_streak - {limit} + 1, 0))"
        )

    critical = thresholds.meses_sin_venta_critico
    warning = thresholds.meses_sin_venta_atencion
    outcomes = (
        indexed_blocks.withColumn(
            "last_streak", F.col("position") - last_nonzero_position
        )
        .selectExpr(
            "*",
            f"{build_alert_count_sql(critical)} AS red",
            f"{build_alert_count_sql(min(critical, warning))} AS flagged",
        )
        .selectExpr(
            "*",
            f"stack(3, '{NO_SALES_CRITICAL.tipo}', red, true,"
            f" '{NO_SALES_WARNING.tipo}', flagged - red, red = 0,"
            " 'none', size - flagged, flagged = 0) AS (outcome, row_count, ends_block)",
        )
        .filter("row_count > 0")
        .selectExpr("*", "IF(ends_block, next_sign, sign) AS sign_after")
    )
    return (
        outcomes.groupBy("anio", "month_number", "outcome")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(row_count - 1) + count(sign_after) AS followed"),
            F.expr(
                "sum(IF(sign > 0, row_count - 1, 0)) + count_if(sign_after > 0) AS sold_next"
            ),
        )
        .withColumn("sold_next_share", ratio("sold_next", "followed"))
    )
