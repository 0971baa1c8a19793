"""Features for the alert rules: one row per store, and one per sales rep and store.

Both describe the latest values of a time series without collecting the series into one partition.
Before the shuffle, each store is reduced to at most thirteen monthly aggregates and each rep to
two records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.functions.figures import round_to_tenth
from storepulse.functions.months import MONTH_NAMES, month_number
from storepulse.operators.cleaning import filter_named_reps
from storepulse.operators.funnel import conversion_rates
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import expand_copies, join_lookup
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

REP_KEY = ("ejecutivo", "tienda")
MEAN_KPI_PERCENT = "(previous_kpi + last_kpi) / 2 * 100"


def latest_year(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the rows with the latest `anio` in the whole table, or within each scope."""
    if not scope:
        return df.filter(F.col("anio") == df.agg(F.max("anio")).scalar())
    latest_years = df.groupBy(*scope).agg(F.expr("max(anio) AS anio"))
    return join_lookup(df, latest_years, [*scope, "anio"], "left_semi")


def aggregate_by_month(
    results: DataFrame, scope: Sequence[str] = (), months: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Aggregate cleaned results to one row per store, year and month number.

    Rows within a month are ordered by sales, then leads; `last_row` holds both for the last row.
    """
    month_col = month_number("mes", months).alias("month_number")
    return results.groupBy(*scope, "tienda", "anio", month_col).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(ventas = 0) AS zero_rows"),
        F.expr("max(struct(ventas, crm)) AS last_row"),
    )


def merge_monthly_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates from `aggregate_by_month` into one row per store, year and month."""
    return aggregates.groupBy("tienda", "anio", "month_number").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(zero_rows) AS zero_rows"),
        F.expr("max(last_row) AS last_row"),
    )


def activity_from_aggregates(
    aggregates: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each store's trailing zero-sales `streak` and latest lead count.

    Expects one year of `aggregate_by_month` output. The streak counts every row after the last
    month with non-zero sales. That month's zero-sales rows count only if they sort last, which
    happens when its other rows are negative.
    """
    store_key = [*scope, "tienda"]
    last_break = F.expr("max(IF(zero_rows < row_count, month_number, 0))")
    in_streak = "month_number >= last_break AND last_row.ventas = 0"
    return (
        aggregates.withColumn(
            "last_break", last_break.over(Window.partitionBy(*store_key))
        )
        .groupBy(*store_key, "anio")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"sum(IF({in_streak}, zero_rows, 0)) AS streak"),
            F.expr("max_by(last_row.crm, month_number) AS last_crm"),
            F.expr("max(month_number) AS last_month"),
        )
    )


def store_activity(
    results: DataFrame, scope: Sequence[str] = (), months: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Compute each store's zero-sales streak and last lead count in the latest year.

    The streak counts rows, so a missing month doesn't break it and a duplicate row extends it.
    """
    return activity_from_aggregates(
        aggregate_by_month(latest_year(results, scope), scope, months), scope
    )


def store_features(
    results: DataFrame,
    funnel: DataFrame,
    scope: Sequence[str] = (),
    months: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Join `store_activity` with conversion metrics, which are null for stores without a funnel."""
    activity = store_activity(results, scope, months).drop("last_month")
    return activity.join(conversion_rates(funnel), [*scope, "tienda"], "left")


def _latest_first_window(scope: Sequence[str]) -> WindowSpec:
    """Order each rep's periods descending as strings, not dates, breaking ties by KPI."""
    return Window.partitionBy(*scope, *REP_KEY).orderBy(F.desc("fecha"), F.desc("kpi"))


def _kpi_drop(previous_col: str, last_col: str) -> Column:
    """Compute the KPI drop in percentage points.

    Scaling before subtracting affects floating-point rounding: 0.95 to 0.55 is just under 40.
    """
    return F.expr(f"{previous_col} * 100 - {last_col} * 100")


def last_two_records(kpis: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest two records per named rep and store; `recency` is 1 for the latest.

    Spark applies this limit in each task before the shuffle, so long series add no shuffle cost.
    """
    recency = F.row_number().over(_latest_first_window(scope)).alias("recency")
    return (
        filter_named_reps(kpis)
        .select(*scope, *REP_KEY, "fecha", "kpi", recency)
        .filter("recency <= 2")
    )


def rep_trends(kpis: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest two KPIs, their drop and mean, per rep and store with at least two."""
    return (
        last_two_records(kpis, scope)
        .withColumn("previous_kpi", F.lead("kpi").over(_latest_first_window(scope)))
        .filter("previous_kpi IS NOT NULL")
        .selectExpr(
            *scope, *REP_KEY, "fecha AS last_fecha", "previous_kpi", "kpi AS last_kpi"
        )
        .withColumns(
            {
                "caida": _kpi_drop("previous_kpi", "last_kpi"),
                "mean_pct": round_to_tenth(MEAN_KPI_PERCENT),
            }
        )
    )


def eligible_reps(kpis: DataFrame) -> DataFrame:
    """Return the named reps, per store, with the two or more records that the rep rules require."""
    record_counts = (
        filter_named_reps(kpis).groupBy(*REP_KEY).agg(F.expr("count(*) AS row_count"))
    )
    return record_counts.filter("row_count >= 2")


def rep_features(kpis: DataFrame) -> DataFrame:
    """Join `rep_trends` with the record count of each rep and store."""
    return eligible_reps(kpis).join(rep_trends(kpis), list(REP_KEY))


def kpi_history(
    kpis: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Number each named rep's records by period, adding the KPI drop and running low-KPI streak."""
    records = filter_named_reps(kpis)
    distinct = records.groupBy(*REP_KEY, "fecha", "kpi").agg(
        F.expr("count(*) AS copies")
    )
    is_low = f"kpi < double('{thresholds.kpi_rojo}')"
    series = (
        OrderedGroups.of(distinct, REP_KEY, ["fecha", "kpi"], sized_by=records)
        .running_sum("last_seq", "copies")
        .previous("kpi_before", "kpi")
        .running_max("last_sound_seq", f"IF({is_low}, 0, last_seq)")
    )
    return (
        expand_copies(series.result(), "copies", may_be_large=series.is_sliced)
        .selectExpr(
            "*",
            "last_seq - copies + copy AS seq",
            "IF(copy = 1, kpi_before, kpi) AS previous_kpi",
        )
        .select(
            *REP_KEY,
            "seq",
            "fecha",
            "kpi",
            "previous_kpi",
            _kpi_drop("previous_kpi", "kpi").alias("caida"),
            F.expr(f"IF({is_low}, seq - last_sound_seq, 0) AS low_run"),
        )
    )
