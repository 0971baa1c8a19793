"""The twelve market variables: eleven answer frequency counts, and mean farm size per store.

Each sheet is unpivoted and aggregated in one pass, regardless of the number of variables. Answers
are grouped by the exact text of the whole cell, and rows are counted regardless of approval status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.figures import precise_sum
from storepulse.functions.literals import quoted_list
from storepulse.operators.cleaning import LEAD_ANSWERS
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import union_all
from storepulse.storage.scratch import materialize

MEAN_HECTARES = "hectareas_promedio"
VISIT_ANSWERS = ("roi_meses", "intencion_compra", "limitantes_compra")
DEAL_ANSWERS = ("uso_dron", "segmento_venta", "financiamiento")
VARIABLES = (*LEAD_ANSWERS, MEAN_HECTARES, *VISIT_ANSWERS, *DEAL_ANSWERS)

# These have a long tail of rare answers, so the dashboard lists only the most frequent.
LONG_TAILED = ("interes_dron", "cultivos", "roi_meses", "limitantes_compra")
TOP_ANSWERS = 8
IS_LONG_TAILED = f"variable IN ({quoted_list(LONG_TAILED)})"


def unpivot_answers(
    df: DataFrame, variables: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-missing cell: column name as `variable`, text as `clave`.

    Columns missing from `df` produce no rows.
    """
    column_exprs = {name: name if name in df.columns else "NULL" for name in variables}
    structs_sql = ", ".join(
        f"struct('{name}' AS variable, string({expr}) AS clave)"
        for name, expr in column_exprs.items()
    )
    return df.selectExpr(*keep, f"inline(array({structs_sql}))").filter(
        cells.is_present("clave")
    )


def unpivot_all_answers(
    leads: DataFrame, visits: DataFrame, deals: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the eleven categorical variables from leads, visits and deals."""
    sources = ((leads, LEAD_ANSWERS), (visits, VISIT_ANSWERS), (deals, DEAL_ANSWERS))
    return union_all(unpivot_answers(df, variables, keep) for df, variables in sources)


def count_answers(answers: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row of unpivoted `answers` as `valor`."""
    return answers.groupBy(*answers.columns).agg(F.expr("count(*) AS valor"))


def count_answers_by_variable(
    df: DataFrame, variables: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Count answers per variable, grouping by index for speed and restoring the names afterwards."""
    values_sql = ", ".join(
        f"string({name if name in df.columns else 'NULL'})" for name in variables
    )
    indexed_answers = df.selectExpr(
        *scope, f"posexplode(array({values_sql})) AS (variable, clave)"
    )
    counts = count_answers(indexed_answers.filter(cells.is_present("clave")))
    return counts.withColumn(
        "variable", F.expr(f"array({quoted_list(variables)})[variable]")
    )


def farm_sizes(leads: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Extract numeric farm sizes as `size`, with the store as `clave`, for `MEAN_HECTARES`."""
    for name in {"tienda", "hectareas"} - set(leads.columns):
        leads = leads.withColumn(name, F.expr("string(NULL)"))
    size_col = cells.pushdown_barrier(cells.number("hectareas").alias("size"))
    sizes = leads.filter(cells.is_present("tienda")).select(*scope, "tienda", size_col)
    return sizes.filter("size IS NOT NULL").selectExpr(
        *scope, f"'{MEAN_HECTARES}' AS variable", "tienda AS clave", "size"
    )


def tally(
    sizes: DataFrame, *answer_dfs: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate farm sizes and unpivoted answers into an unranked `valor` per variable and `clave`.

    This is a single aggregation, so it can also be updated incrementally in a streaming query.
    """
    mean_sql = f"rint({precise_sum('size')} / count(*))"
    value_col = F.expr(
        f"IF(variable = '{MEAN_HECTARES}', {mean_sql}, count(*)) AS valor"
    )
    return (
        union_all([sizes, *answer_dfs])
        .groupBy(*scope, "variable", "clave")
        .agg(value_col)
    )


def top_answers(
    counts: DataFrame, top: int | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the `top` most frequent answers per variable (all if 0 or None), ranked in `rango`.

    Each task keeps only its local top N before the shuffle, regardless of answer cardinality.
    """
    if not top:
        return _rank_all_answers(materialize(counts), scope)
    rank_window = Window.partitionBy(*scope, "variable").orderBy(
        F.desc("valor"), "clave"
    )
    return counts.withColumn("rango", F.row_number().over(rank_window)).filter(
        f"rango <= {top}"
    )


def order_by_frequency(counts: DataFrame, scope: Sequence[str] = ()) -> OrderedGroups:
    """Number each variable's answers as `place` by descending frequency, breaking ties by text."""
    df = counts.selectExpr("*", "-valor AS rarity")
    return OrderedGroups.of(df, [*scope, "variable"], ["rarity", "clave"]).numbered(
        "place"
    )


def _rank_all_answers(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return (
        order_by_frequency(counts, scope)
        .result()
        .selectExpr(*counts.columns, "int(place) AS rango")
    )


def rank(
    aggregates: DataFrame, scope: Sequence[str] = (), top: int | None = TOP_ANSWERS
) -> DataFrame:
    """Build the market profile by ranking stored or materialized aggregates, except farm sizes."""
    is_mean = f"variable = '{MEAN_HECTARES}'"
    return union_all(
        [
            _rank_all_answers(
                aggregates.filter(f"NOT ({is_mean} OR {IS_LONG_TAILED})"), scope
            ),
            top_answers(aggregates.filter(IS_LONG_TAILED), top, scope),
            aggregates.filter(is_mean),
        ]
    )


def market_profile(
    leads: DataFrame,
    visits: DataFrame,
    deals: DataFrame,
    scope: Sequence[str] = (),
    top: int | None = TOP_ANSWERS,
) -> DataFrame:
    """Compute all twelve variables as rows of `variable`, `clave`, `valor` and `rango`."""
    sources = ((leads, LEAD_ANSWERS), (visits, VISIT_ANSWERS), (deals, DEAL_ANSWERS))
    counts = (
        count_answers_by_variable(df, variables, scope) for df, variables in sources
    )
    aggregates = union_all([tally(farm_sizes(leads, scope), scope=scope), *counts])
    return rank(materialize(aggregates), scope, top)


def variable_profile(
    df: DataFrame, variable: str, top: int | None = TOP_ANSWERS
) -> DataFrame:
    """Compute the `market_profile` rows for a single variable from its source sheet."""
    if variable == MEAN_HECTARES:
        return tally(farm_sizes(df)).selectExpr("*", "int(NULL) AS rango")
    counts = count_answers(unpivot_answers(df, [variable])).withColumn(
        "valor", F.expr("double(valor)")
    )
    if variable in LONG_TAILED:
        return top_answers(counts, top)
    return _rank_all_answers(materialize(counts))
