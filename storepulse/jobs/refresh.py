"""Weekly job that builds and publishes the dashboard from the five exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.literals import nested_literal
from storepulse.functions.months import MONTH_NAMES
from storepulse.operators.alerts import ALERT_COLUMNS
from storepulse.operators.dashboard import Dashboard
from storepulse.operators.documents import build_document_lines
from storepulse.operators.funnel import rename_for_dashboard
from storepulse.operators.rules import AMBER, RED
from storepulse.operators.skew import union_all
from storepulse.session import run_concurrently
from storepulse.sources.csv_folder import CsvSheet, open_export_folder, refusing_exports
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import Export, Sheet
from storepulse.storage.scratch import stage
from storepulse.storage.table_set import TableSet, TableWrite, json_write
from storepulse.thresholds import DEFAULT_THRESHOLDS, PUBLISHED_TYPE, Thresholds

# Control totals for validating a run: dataset -> (section, row filter, column to sum).
DATASETS = {
    "resultados": ("resultados", "true", "ventas"),
    "kpi_ejecutivos": ("kpi_ejecutivos", "true", "kpi"),
    "funnel": ("funnel", "true", "ventas_potenciales"),
    RED: ("alertas", f"nivel = '{RED}'", "valor"),
    AMBER: ("alertas", f"nivel = '{AMBER}'", "valor"),
    "mercado": ("mercado", "true", "valor"),
}


def weekly_refresh(
    spark: SparkSession,
    input_folder: str,
    output: str,
    run_date: date | None = None,
    file_names: Mapping[str, str] | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    header_map: HeaderMap | None = None,
    months: Sequence[str] = MONTH_NAMES,
    single_document: bool = False,
) -> DataFrame:
    """Recompute the full dashboard from a folder of CSV exports and return the run summary.

    A single manifest commits all sections atomically, then each is renamed to its fixed path. A
    failure before the commit is invisible to readers. A failure during the renames can leave the
    fixed paths with a mix of old and new sections, or with one missing, although `TableSet` reads
    the complete new run. In both cases the job is safe to rerun.

    Args:
        spark: The Spark session.
        input_folder: The folder containing the five exports.
        output: The output folder, with one subfolder per section.
        run_date: The date to publish as `last_update`. Defaults to today.
        file_names: Export file name overrides, keyed by table name.
        thresholds: The alert thresholds.
        header_map: Header aliases, if the exports use non-standard headers.
        months: The twelve month names, if the results sheet spells them differently.
        single_document: Also publish everything as the lines of one JSON document.

    Raises:
        ExportError: An export is missing or unreadable, or lacks a column. Nothing is published.
    """
    csv_sheets = open_export_folder(spark, input_folder, file_names, header_map)
    observations = {csv.sheet: Observation() for csv in csv_sheets}

    def stage_sheet(csv: CsvSheet) -> DataFrame:
        return stage_as_parquet(
            csv.sheet,
            csv.rows().observe(observations[csv.sheet], F.expr("count(*) AS rows")),
        )

    with refusing_exports():
        export = Export(*run_concurrently(spark, stage_sheet, csv_sheets))
    row_counts = {
        sheet: observation.get["rows"] for sheet, observation in observations.items()
    }
    dashboard = Dashboard.of(export, thresholds, months=months)
    run_date = run_date or date.today()
    writes = sections(dashboard, run_date)
    if single_document:
        lines = build_document_lines(dashboard, run_date)
        writes["document"] = TableWrite(
            lines.orderBy("seq").select("line"), "text", fixed_path=True
        )
    return build_run_summary(
        export, TableSet(spark, output).commit(writes, drop_others=True), row_counts
    )


def stage_as_parquet(
    sheet: Sheet,
    df: DataFrame,
    extra_columns: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Stage the dashboard's columns as Parquet so that the CSV is parsed once for all sections."""
    available_columns = [name for name in sheet.dashboard_columns if name in df.columns]
    # The sales sheet has no required columns, but Parquet needs at least one to store the rows.
    return stage(
        df.selectExpr(*extra_columns, *by, *(available_columns or ["true AS is_row"])),
        sheet.table,
        by,
    )


def build_run_metadata(
    spark: SparkSession, run_date: date, thresholds: Thresholds
) -> DataFrame:
    """Return one row with the run date and the effective thresholds."""
    return spark.range(0, 1, 1, 1).select(
        F.lit(run_date.isoformat()).alias("last_update"),
        nested_literal(thresholds.published(), PUBLISHED_TYPE).alias("umbrales"),
    )


def build_scenario_thresholds(
    spark: SparkSession, scenarios: Mapping[str, Thresholds]
) -> DataFrame:
    """Return one row per scenario with its effective thresholds."""
    records = [
        {"escenario": name, "umbrales": t.published()} for name, t in scenarios.items()
    ]
    schema = f"array<struct<escenario: string, umbrales: {PUBLISHED_TYPE}>>"
    return spark.range(0, 1, 1, 1).select(F.inline(nested_literal(records, schema)))


def build_sections(dashboard: Dashboard) -> dict[str, DataFrame]:
    """Return the five sections by name, with the columns that the dashboard expects."""
    return {
        "resultados": dashboard.results,
        "kpi_ejecutivos": dashboard.kpis,
        "funnel": rename_for_dashboard(dashboard.funnel),
        "alertas": dashboard.alerts.select(*dashboard.scope, *ALERT_COLUMNS),
        "mercado": dashboard.market,
    }


def sections(dashboard: Dashboard, run_date: date) -> dict[str, TableWrite]:
    """Build the JSON writes for all dashboard sections and the run metadata, keyed by name."""
    run_metadata = build_run_metadata(
        dashboard.results.sparkSession, run_date, dashboard.thresholds
    )
    tables = build_sections(dashboard) | {"run": run_metadata}
    return {name: json_write(df) for name, df in tables.items()}


def publish_dashboard(
    dashboard: Dashboard, output: TableSet, run_date: date
) -> TableSet:
    """Replace all tables in `output` with the `sections`, each at `<output>/<name>`."""
    return output.commit(sections(dashboard, run_date), drop_others=True)


def build_run_summary(
    export: Export, published: TableSet, row_counts: Mapping[Sheet, int] | None = None
) -> DataFrame:
    """Return row counts for the five inputs, and counts and control totals for the published data.

    Pass `row_counts` if the inputs were counted on read, to avoid scanning them again.
    """
    if row_counts:
        count_records = [
            {"dataset": sheet.table, "row_count": n} for sheet, n in row_counts.items()
        ]
        counts_literal = nested_literal(
            count_records, "array<struct<dataset: string, row_count: bigint>>"
        )
        input_counts = published.spark.range(0, 1, 1, 1).select(
            F.inline(counts_literal)
        )
    else:
        input_counts = union_all(
            df.selectExpr(f"'{sheet.table}' AS dataset", "count(*) AS row_count")
            for sheet, df in export.by_sheet()
        )
    summaries = {
        "input": input_counts,
        "output": compute_control_totals(published.read),
    }
    return union_all(
        df.selectExpr(f"'{side}' AS side", "*") for side, df in summaries.items()
    )


def compute_control_totals(
    read_section: Callable[[str], DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and `total` for each of the `DATASETS`, loaded with `read_section`.

    Each section is scanned once. When grouping by `scope`, a group's empty datasets are omitted.
    """
    aggs_by_section: dict[str, list[Column]] = {}
    for name, (section, condition, column) in DATASETS.items():
        aggs_by_section.setdefault(section, []).append(
            F.struct(
                F.lit(name).alias("dataset"),
                F.expr(f"count_if({condition}) AS row_count"),
                F.expr(
                    f"double(coalesce(sum({column}) FILTER (WHERE {condition}), 0)) AS total"
                ),
            )
        )
    totals = union_all(
        read_section(section).groupBy(*scope).agg(F.array(*aggs).alias("datasets"))
        for section, aggs in aggs_by_section.items()
    ).select(*scope, F.inline("datasets"))
    return totals.filter("row_count > 0") if scope else totals
