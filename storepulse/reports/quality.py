"""Data quality reports on the rows that cleaning drops and the values it replaces with zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.literals import quoted_list
from storepulse.operators.cleaning import has_valid_period, has_valid_year
from storepulse.operators.funnel import STAGE_COLUMNS, filter_funnel_leads, is_approved
from storepulse.operators.skew import join_lookup, union_all
from storepulse.sources.sheets import KPIS, LEADS, RESULTS, VISITS, Export, Sheet


def _find_invalid_rows(df: DataFrame, *checks: tuple[str, str, Column]) -> DataFrame:
    """Return the rows that fail a check, with the first failed check's `reason` and raw `cell`.

    Each check is a tuple of (reason, column name, condition that valid rows satisfy).
    """
    failures = (
        F.when(~is_valid, F.expr(f"struct('{reason}' AS reason, {column} AS cell)"))
        for reason, column, is_valid in checks
    )
    invalid_rows = df.withColumn("failure", F.coalesce(*failures)).filter(
        "failure IS NOT NULL"
    )
    return invalid_rows.select("failure.*", *df.columns)


def rejected_rows(
    results: DataFrame, kpis: DataFrame, leads: DataFrame, visits: DataFrame
) -> dict[str, DataFrame]:
    """Return the full raw rows excluded from the dashboard, with reasons, keyed by table name."""
    store_check = ("no_store", "tienda", cells.is_present("tienda"))
    funnel_stores = (
        filter_funnel_leads(leads).selectExpr("tienda", "true AS in_funnel").distinct()
    )
    flagged_visits = join_lookup(visits, funnel_stores, ["tienda"], "left")
    return {
        RESULTS.table: _find_invalid_rows(
            results, ("bad_year", "anio", has_valid_year())
        ),
        KPIS.table: _find_invalid_rows(
            kpis, ("bad_period", "fecha", has_valid_period())
        ),
        LEADS.table: _find_invalid_rows(
            leads,
            ("not_approved", "aprobacion", is_approved()),
            store_check,
            ("no_stage", "estado", cells.is_present("estado")),
            (
                "other_stage",
                "estado",
                F.expr(f"estado IN ({quoted_list(STAGE_COLUMNS)})"),
            ),
        ),
        VISITS.table: _find_invalid_rows(
            flagged_visits,
            store_check,
            ("store_not_in_funnel", "tienda", F.isnotnull("in_funnel")),
        ).select("reason", "cell", *visits.columns),
    }


def _count_cell_values(sheet: Sheet, df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct value in every string column, as `weight`.

    A null placeholder with weight 0 is added to every column, so empty tables are still profiled.
    """
    fields = [field for field in sheet.fields if field.type == "string"]
    column_names = [field.name for field in fields]
    placeholder = df.sparkSession.range(0, 1, 1, 1).selectExpr("0 AS weight")
    return (
        union_all([df.selectExpr(*column_names, "1 AS weight"), placeholder])
        .selectExpr(
            "weight",
            f"posexplode(array({', '.join(column_names)})) AS (position, cell)",
        )
        .groupBy("position", "cell")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr(
            f"'{sheet.table}' AS dataset",
            f"array({quoted_list(column_names)})[position] AS column_name",
            f"array({', '.join(str(field.numeric) for field in fields)})[position] AS is_numeric",
            "cell",
            "weight",
        )
    )


def profile_columns(export: Export) -> DataFrame:
    """Profile each string column: missing, distinct and unparseable counts, and numeric range.

    Values are counted first, so each distinct string is parsed and measured only once.
    """
    group_keys = ("dataset", "column_name", "is_numeric")
    value_counts = union_all(
        _count_cell_values(sheet, df) for sheet, df in export.by_sheet()
    ).select(
        *group_keys,
        "weight",
        cells.pushdown_barrier(
            cells.text("cell").alias("text"),
            F.when(F.col("is_numeric"), cells.number("cell")).alias("number"),
        ),
    )
    unparseable_count = "sum(IF(text IS NOT NULL AND number IS NULL, weight, 0))"
    profile = value_counts.groupBy(*group_keys).agg(
        F.expr("sum(weight) AS row_count"),
        F.expr("sum(IF(text IS NULL, weight, 0)) AS missing_count"),
        F.expr("count(text) AS distinct_count"),
        F.expr("max(length(text)) AS max_length"),
        F.expr(f"IF(is_numeric, {unparseable_count}, NULL) AS bad_count"),
        F.expr("min(number) AS min_number"),
        F.expr("max(number) AS max_number"),
    )
    return profile.drop("is_numeric")
