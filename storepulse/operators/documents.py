"""Serialize the dashboard as nested JSON documents.

A single-row document must fit in one task's memory. That holds for an uploaded folder, whose files
were each read as a single value, and for a store of typical size. For larger data, use
`build_document_lines` for the whole network or `build_store_document_pages` for a store, which
have no such limit.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.literals import quoted, quoted_list
from storepulse.functions.months import month_number
from storepulse.operators.alerts import ALERT_COLUMNS
from storepulse.operators.cleaning import RESULT_MEASURES
from storepulse.operators.dashboard import Dashboard
from storepulse.operators.funnel import rename_for_dashboard
from storepulse.operators.market import MEAN_HECTARES, VARIABLES
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.rules import AMBER, RED
from storepulse.operators.skew import (
    HotKeys,
    expand_copies,
    get_target_partitions,
    union_all,
)
from storepulse.storage.scratch import materialize

# The JSON arrays and objects populated from rows, in document order.
_SECTIONS = ("resultados", "kpi_ejecutivos", "funnel", RED, AMBER, *VARIABLES)
_ENTRY_ORDER = ("ejecutivo", "tienda", "position", "entry")
_PLACEHOLDER = "\0"

_RESULT_FIELDS = ("anio", "mes", *RESULT_MEASURES, "efectividad")
_RESULT_ORDER = ("anio", "month_number", *_RESULT_FIELDS[1:])


def _build_template_parts(dashboard: Dashboard) -> list[str]:
    """Return the JSON template, split at the placeholders for the date and each of `_SECTIONS`."""
    market = ",".join(f'"{variable}":{{{_PLACEHOLDER}}}' for variable in VARIABLES)
    thresholds_json = json.dumps(
        dashboard.thresholds.published(), separators=(",", ":")
    )
    return (
        f'{{"last_update":"{_PLACEHOLDER}","umbrales":{thresholds_json},'
        f'"resultados":[{_PLACEHOLDER}],"kpi_ejecutivos":[{_PLACEHOLDER}],"funnel":[{_PLACEHOLDER}],'
        f'"alertas":{{"{RED}":[{_PLACEHOLDER}],"{AMBER}":[{_PLACEHOLDER}]}},"mercado":{{{market}}}}}'
    ).split(_PLACEHOLDER)


def _entries(dashboard: Dashboard) -> DataFrame:
    """Serialize each dashboard row to a JSON `entry`, with its `section` and sort keys."""
    scope = dashboard.scope

    def serialize_rows(section: str, df: DataFrame) -> DataFrame:
        fields = ", ".join(name for name in df.columns if name not in scope)
        return df.selectExpr(
            *scope, f"'{section}' AS section", f"to_json(struct({fields})) AS entry"
        )

    alert_fields = ", ".join(name for name in ALERT_COLUMNS if name != "nivel")
    alerts = dashboard.alerts.selectExpr(
        *scope,
        "nivel AS section",
        "ejecutivo",
        "tienda",
        "rule_position AS position",
        f"to_json(struct({alert_fields})) AS entry",
    )
    json_object_sql = (
        f"IF(variable = '{MEAN_HECTARES}',"
        " to_json(map(clave, valor)), to_json(map(clave, bigint(valor))))"
    )
    market = dashboard.market.withColumn("braced", F.expr(json_object_sql)).selectExpr(
        *scope,
        "variable AS section",
        "rango AS position",
        "substring(braced, 2, length(braced) - 2) AS entry",
    )
    return union_all(
        [
            serialize_rows("resultados", dashboard.results),
            serialize_rows("kpi_ejecutivos", dashboard.kpis),
            serialize_rows("funnel", rename_for_dashboard(dashboard.funnel)),
            alerts,
            market,
        ]
    )


def build_snapshots(
    dashboard: Dashboard, scopes: DataFrame, run_date: Column
) -> DataFrame:
    """Build one JSON `document` per row of `scopes`, with the lengths of its five arrays.

    Sections without rows are included as empty arrays or objects.
    """
    scope = list(dashboard.scope)
    # Add a placeholder entry per scope so that scopes without rows still get a document.
    entries = union_all(
        [_entries(dashboard), scopes.selectExpr(*scope, "'' AS section")]
    )

    def concat_entries(section: str) -> Column:
        entry = f"struct({', '.join(_ENTRY_ORDER)})"
        section_entries = f"collect_list({entry}) FILTER (WHERE section = '{section}')"
        return F.expr(
            f"array_join(sort_array({section_entries}).entry, ',') AS {section}_text"
        )

    arrays = [section for section in _SECTIONS if section not in VARIABLES]
    lengths = (
        F.expr(f"count_if(section = '{section}') AS {section}") for section in arrays
    )
    by_scope = entries.repartition(get_target_partitions(entries.sparkSession), *scope)
    aggregated = by_scope.groupBy(*scope).agg(*lengths, *map(concat_entries, _SECTIONS))
    values = ["last_update", *(f"{section}_text" for section in _SECTIONS), "''"]
    concat_args = ", ".join(
        f"{quoted(part)}, {value}"
        for part, value in zip(_build_template_parts(dashboard), values)
    )
    return aggregated.withColumn("last_update", run_date.cast("string")).selectExpr(
        *scope, *arrays, f"concat_ws('', {concat_args}) AS document"
    )


def build_document_lines(dashboard: Dashboard, run_date: date) -> DataFrame:
    """Build the document for an unscoped dashboard of any size, as `line` rows numbered by `seq`.

    Writing the lines in `seq` order and concatenating the part files by name yields valid JSON.
    """
    before_date, after_date, *rest = _build_template_parts(dashboard)
    template_parts = [f"{before_date}{run_date.isoformat()}{after_date}", *rest]
    template_df = dashboard.results.sparkSession.range(
        0, len(template_parts), 1, 1
    ).selectExpr(
        "2 * id AS part", f"array({quoted_list(template_parts)})[int(id)] AS entry"
    )
    part_index = F.expr(
        f"2 * array_position(array({quoted_list(_SECTIONS)}), section) - 1"
    )
    order_by = ("part", *_ENTRY_ORDER)
    distinct = materialize(
        union_all([_entries(dashboard).withColumn("part", part_index), template_df])
        .groupBy(*order_by)
        .agg(F.expr("count(*) AS copies"))
    )
    lines = OrderedGroups.of(distinct, [], order_by).running_sum("last_seq", "copies")
    return expand_copies(
        lines.previous("part_before", "part").result(), "copies"
    ).selectExpr(
        "last_seq - copies + copy AS seq",
        "IF(copy > 1 OR part = part_before, ',', '') || entry AS line",
    )


def _nest_store_tables(
    results: DataFrame,
    funnel: DataFrame,
    alerts: DataFrame,
    key: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Nest the three tables by `key`, repeating each row of `results` `copies` times."""
    parts = [
        results.selectExpr(
            *key, f"struct({', '.join(_RESULT_ORDER)}, copies) AS result"
        ),
        funnel.selectExpr(
            *key, "struct(crm, demostracion, ventas, ventas_potenciales) AS funnel"
        ),
        alerts.selectExpr(
            *key, "struct(tipo, ejecutivo, nivel, valor, 1 AS copies) AS alert"
        ),
    ]

    def collect_sorted(column: str, fields: Sequence[str]) -> Column:
        struct_args = ", ".join(f"'{name}', row.{name}" for name in fields)
        repeat_sql = f"row -> array_repeat(named_struct({struct_args}), row.copies)"
        return F.expr(
            f"flatten(transform(sort_array(collect_list({column})), {repeat_sql}))"
        )

    return (
        union_all(parts)
        .groupBy(*key)
        .agg(
            F.lit(run_date.isoformat()).alias("last_update"),
            collect_sorted("result", _RESULT_FIELDS).alias("resultados"),
            F.first("funnel", ignorenulls=True).alias("funnel"),
            collect_sorted("alert", ("nivel", "tipo", "ejecutivo", "valor")).alias(
                "alertas"
            ),
        )
    )


def store_documents(
    results: DataFrame, funnel: DataFrame, alerts: DataFrame, run_date: date
) -> DataFrame:
    """Build one nested row per store with its cleaned results in time order, funnel and alerts.

    Results are shuffled once. Only hot keys are pre-aggregated into distinct rows with counts.
    """
    key = ["tienda"]
    with_month = results.withColumn("month_number", month_number("mes"))
    weighted_results = with_month.withColumn("copies", F.lit(1))
    if hot_keys := HotKeys.find(results, key):
        hot_groups = with_month.filter(hot_keys.holds(key)).groupBy(
            *key, *_RESULT_ORDER
        )
        hot_counts = hot_groups.agg(F.expr("int(count(*)) AS copies"))
        weighted_results = union_all(
            [weighted_results.filter(~hot_keys.holds(key)), hot_counts]
        )
    return _nest_store_tables(weighted_results, funnel, alerts, key, run_date)


def build_store_document_pages(
    results: DataFrame,
    funnel: DataFrame,
    alerts: DataFrame,
    run_date: date,
    page_size: int,
) -> DataFrame:
    """Build paginated store documents, with up to `page_size` results and as many alerts per row.

    Pages are numbered from 1, and the first holds the funnel. Concatenating a store's arrays in
    page order gives the same arrays as `store_documents`.
    """

    def paginate(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        distinct = materialize(
            df.groupBy("tienda", *order_by).agg(F.expr("count(*) AS copies"))
        )
        ordered = OrderedGroups.of(distinct, ["tienda"], order_by).running_sum(
            "last_seq", "copies"
        )
        page_sql = f"(last_seq - copies + copy - 1) div {page_size} + 1 AS page"
        return expand_copies(ordered.result(), "copies").selectExpr(
            "tienda", page_sql, *order_by
        )

    with_month = results.withColumn("month_number", month_number("mes"))
    return _nest_store_tables(
        paginate(with_month, _RESULT_ORDER).withColumn("copies", F.lit(1)),
        funnel.selectExpr("*", "1L AS page"),
        paginate(alerts, ("tipo", "ejecutivo", "nivel", "valor")),
        ["tienda", "page"],
        run_date,
    )
