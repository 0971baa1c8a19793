"""Build dashboards from the folders uploaded by franchise zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.jobs.refresh import sections, stage_as_parquet
from storepulse.operators.dashboard import Dashboard
from storepulse.operators.documents import build_snapshots
from storepulse.sources.sheets import SHEETS, Export
from storepulse.sources.uploads import FOLDER_KEY, SheetUnion, Uploads
from storepulse.storage.scratch import materialize
from storepulse.storage.table_set import TableSet, TableWrite, json_write
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Partition by zone name, or by its hash if the escaped name could be too long for a directory.
_ZONE_PARTITION_SQL = "IF(octet_length(zona) BETWEEN 1 AND 80, zona, sha(zona))"


def build_export(uploads: Uploads, folders: DataFrame) -> Export:
    """Load the five sheets from the given usable folders, tagging each row with zone and week."""
    sheet_union = SheetUnion({sheet: sheet.dashboard_columns for sheet in SHEETS})
    records = stage_as_parquet(
        sheet_union.sheet,
        uploads.select(folders).stacked(sheet_union),
        FOLDER_KEY,
        by=["archivo"],
    )
    return Export(
        *(sheet_union.rows_of(sheet, records, FOLDER_KEY) for sheet in SHEETS)
    )


def publish_snapshots(
    uploads: Uploads, output: TableSet, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish one JSON document per usable folder, and return them with their array lengths.

    `documents` contains one file per week and zone. `skipped_folders` lists the validation errors
    of the remaining folders.
    """
    folders = uploads.usable_folders()
    dashboard = Dashboard.of(
        build_export(uploads, folders), thresholds, FOLDER_KEY, keep_unbound=True
    )
    documents = materialize(
        build_snapshots(dashboard, folders, run_date=F.col("semana"))
    )
    output_rows = documents.selectExpr(
        "semana", f"{_ZONE_PARTITION_SQL} AS zona", "document"
    )
    documents_write = TableWrite(
        output_rows, "text", ("semana", "zona"), fixed_path=True, file_per_row=True
    )
    output.commit(
        {"documents": documents_write, "skipped_folders": json_write(uploads.faults())}
    )
    return documents


def refresh_network(
    uploads: Uploads,
    output: TableSet,
    run_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> TableSet:
    """Publish one dashboard for all zones, using each zone's latest usable folder.

    A zone with an invalid upload falls back to older data. `zones` records the week used for each
    zone, if any, and `skipped_folders` lists the validation errors of the unusable folders.
    """
    latest_usable = (
        uploads.usable_folders().groupBy("zona").agg(F.expr("max(semana) AS semana"))
    )
    dashboard = Dashboard.of(build_export(uploads, latest_usable), thresholds)
    latest_uploads = uploads.files.groupBy("zona").agg(
        F.expr("max(semana) AS latest_upload")
    )
    zone_status = latest_uploads.join(latest_usable, "zona", "left").selectExpr(
        "*",
        "CASE WHEN semana IS NULL THEN 'no_usable_folder' WHEN semana < latest_upload"
        " THEN 'fell_back' ELSE 'current' END AS status",
    )
    reports = {
        "zones": json_write(zone_status),
        "skipped_folders": json_write(uploads.faults()),
    }
    return output.commit(sections(dashboard, run_date) | reports, drop_others=True)
