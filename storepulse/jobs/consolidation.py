"""Consolidate zone uploads into the five standard exports that the weekly job reads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.literals import nested_literal
from storepulse.operators.skew import union_all
from storepulse.session import run_concurrently
from storepulse.sources.csv_folder import CsvSheet, CsvScan, refusing_exports
from storepulse.sources.sheets import SHEETS, ExportError, Sheet
from storepulse.sources.uploads import SheetUnion, Uploads
from storepulse.storage.scratch import materialize, stage
from storepulse.storage.table_set import PendingCommit, TableSet, TableWrite, json_write

SKIPPED_TABLE = "skipped_folders"

_COLUMN_KEY = ["semana", "column_number"]
_STAT_COLUMNS = ["record_count", "present_count", "distinct_count", "total_length"]


def consolidate(uploads: Uploads, output: TableSet) -> DataFrame:
    """Combine each week's valid folders into one folder of UTF-8 exports, `<output>/<week>`.

    Every column in the header map is written under its standard header, with cell text unchanged.
    A rerun overwrites a week's exports, and unpublishes them if the week no longer has a valid
    folder. `skipped_folders` lists the skipped folders and the reasons.

    Before publishing, the exports are read back with the weekly job's reader for reconciliation.
    Returns the record, non-missing and distinct counts and total text length per week and column.

    Raises:
        ExportError: These statistics don't match those of the uploads. Nothing is published.
    """
    spark = output.spark
    valid_folders = materialize(uploads.usable_folders())
    weeks = sorted(valid_folders.agg(F.collect_set("semana")).first()[0])
    headers = {
        sheet: uploads.header_map.standard_headers(sheet.file_name) for sheet in SHEETS
    }
    columns = [
        {"archivo": sheet.file_name, "columna": column, "encabezado": header}
        for sheet in SHEETS
        for column, header in headers[sheet].items()
    ]
    # Parse the uploads in one pass and partition them so each export reads only its own records.
    sheet_union = SheetUnion({sheet: list(headers[sheet]) for sheet in SHEETS})
    records = uploads.select(valid_folders).stacked(sheet_union).drop("zona", "file_id")
    records = stage(records, "records", by=["archivo", "semana"])
    records_by_sheet = {
        sheet: sheet_union.rows_of(sheet, records, ["semana"]) for sheet in SHEETS
    }
    exports = {week: TableSet(spark, f"{output.root}/{week}") for week in weeks}

    def stage_exports(week: date) -> PendingCommit:
        writes = {
            sheet.file_name: _export(records_by_sheet[sheet], week, headers[sheet])
            for sheet in SHEETS
        }
        return exports[week].draft(writes)

    pending_commits = dict(zip(weeks, run_concurrently(spark, stage_exports, weeks)))
    paths = [
        path for commit in pending_commits.values() for path in commit.folders.values()
    ]
    csv_scan = CsvScan.over(spark, paths) if paths else None

    def read_staged_cells(export_key: tuple[date, Sheet]) -> DataFrame:
        week, sheet = export_key
        path = pending_commits[week].folders[sheet.file_name]
        csv = CsvSheet.open(spark, path, sheet, uploads.header_map, csv_scan)
        return _unpivot_cells(
            csv.rows().withColumn("semana", F.lit(week)), sheet, columns
        )

    source_cells = union_all(
        _unpivot_cells(df, sheet, columns) for sheet, df in records_by_sheet.items()
    )
    staged_cells = union_all(
        [
            source_cells.limit(0),
            *run_concurrently(spark, read_staged_cells, product(weeks, SHEETS)),
        ]
    )
    with refusing_exports():
        expected, actual = run_concurrently(
            spark, _compute_column_stats, [source_cells, staged_cells]
        )
    if (
        mismatch := expected.exceptAll(actual)
        .unionByName(actual.exceptAll(expected))
        .first()
    ):
        file_name, column, _ = columns[mismatch.column_number].values()
        raise ExportError(
            f"{mismatch.semana}/{file_name} differs from the uploads in {column}"
        )

    for week, commit in pending_commits.items():
        exports[week].publish(commit)
    published_weeks = list(map(str, weeks))
    for stale_week in set(output.notes(SKIPPED_TABLE).get("weeks", ())) - set(
        published_weeks
    ):
        TableSet(spark, f"{output.root}/{stale_week}").commit({}, drop_others=True)
    output.commit(
        {SKIPPED_TABLE: json_write(uploads.faults()).noting(weeks=published_weeks)}
    )

    column_metadata = nested_literal(
        columns, "array<struct<archivo: string, columna: string, encabezado: string>>"
    )
    indexed_columns = F.posexplode(column_metadata).alias("column_number", "listed")
    week_columns = (
        valid_folders.select("semana").distinct().select("semana", indexed_columns)
    )
    stats = week_columns.join(actual, _COLUMN_KEY, "left").fillna(0, _STAT_COLUMNS)
    return stats.select("semana", "listed.*", *_STAT_COLUMNS)


def _export(pooled: DataFrame, week: date, headers: dict[str, str]) -> TableWrite:
    columns = (
        F.coalesce(name, F.lit("")).alias(header) for name, header in headers.items()
    )
    return TableWrite(
        pooled.filter(F.col("semana") == week).select(*columns), "csv", fixed_path=True
    )


def _unpivot_cells(
    records: DataFrame, sheet: Sheet, columns: Sequence[dict[str, str]]
) -> DataFrame:
    """Unpivot to one row per `cell`, keyed by index in `columns` (cheaper to group by than names)."""
    indexed_columns = [
        F.col(column["columna"]).alias(str(index))
        for index, column in enumerate(columns)
        if column["archivo"] == sheet.file_name
    ]
    return records.unpivot("semana", indexed_columns, "column_number", "cell")


def _compute_column_stats(long_form: DataFrame) -> DataFrame:
    value_counts = long_form.groupBy(
        *_COLUMN_KEY, cells.text("cell").alias("text")
    ).count()
    return materialize(
        value_counts.groupBy(
            "semana", F.expr("int(column_number) AS column_number")
        ).agg(
            F.expr("sum(count) AS record_count"),
            F.expr("sum(IF(text IS NULL, 0, count)) AS present_count"),
            F.expr("count(text) AS distinct_count"),
            F.expr("sum(count * coalesce(length(text), 0)) AS total_length"),
        )
    )
