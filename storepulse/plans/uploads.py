"""Plans that audit and ingest the zones' CSV uploads and refresh outputs from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.jobs import zones
from storepulse.jobs.alert_log import AlertLog
from storepulse.jobs.consolidation import consolidate
from storepulse.jobs.funnel_history import FunnelHistory
from storepulse.jobs.ingest import ingest
from storepulse.models.header_suggestions import proposed_headers, suggest_columns
from storepulse.operators.alerts import BRIEF_COLUMNS
from storepulse.plans.defaults import EXPORT_DATE, resolve_output_tables, publish
from storepulse.reports import week_changes
from storepulse.sources.recognition import Recognition
from storepulse.sources.sheets import DEALS, KPIS, LEADS, RESULTS, VISITS
from storepulse.sources.tables import Tables
from storepulse.sources.uploads import audit_uploads
from storepulse.storage.scratch import stage
from storepulse.storage.table_set import TableSet, TableWrite, json_write
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each upload's encoding, validity and size, and whether a later one superseded it."""
    return audit_uploads(Tables(spark, folder).files)


def export_folder_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a report of the missing or unreadable inputs in each weekly folder."""
    return publish(
        "folder_validation",
        TableWrite(Tables(spark, folder).uploads.validation()),
        output,
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect headers that were added or removed from one week to the next."""
    return week_changes.detect_header_drift(Tables(spark, folder).uploads)


def export_recognition(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect each upload's sheet type regardless of name; publish complete folders' file names."""
    tables = Tables(spark, folder)
    recognition = Recognition.of_uploads(tables.files, tables.header_map)
    publish("file_names", json_write(recognition.complete_folders()), output)
    return recognition.files()


def header_suggestions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
) -> DataFrame:
    """Suggest a match for each new or unmapped column, and publish proposed header additions."""
    uploads = Tables(spark, folder).uploads
    suggestions = stage(suggest_columns(uploads, run_date), "suggestions")
    proposals = proposed_headers(suggestions, uploads.header_map)
    publish("proposed_headers", json_write(proposals), output)
    return suggestions


def ingest_results_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all results files into one cleaned table."""
    return ingest(
        Tables(spark, folder).uploads, RESULTS, resolve_output_tables(spark, output)
    )


def ingest_kpi_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all KPI files into one cleaned table."""
    return ingest(
        Tables(spark, folder).uploads, KPIS, resolve_output_tables(spark, output)
    )


def ingest_crm_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all lead files into one typed table, preserving accents, quotes and long notes."""
    return ingest(
        Tables(spark, folder).uploads, LEADS, resolve_output_tables(spark, output)
    )


def ingest_visit_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all field visit files into one typed table."""
    return ingest(
        Tables(spark, folder).uploads, VISITS, resolve_output_tables(spark, output)
    )


def ingest_deal_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all closed sales files into one typed table."""
    return ingest(
        Tables(spark, folder).uploads, DEALS, resolve_output_tables(spark, output)
    )


def crm_export_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Detect leads that were added, removed or changed between successive weekly exports."""
    return week_changes.detect_lead_changes(Tables(spark, folder).uploads)


def dashboard_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the dashboard's JSON document for each usable folder."""
    uploads = Tables(spark, folder).uploads
    return zones.publish_snapshots(
        uploads, resolve_output_tables(spark, output), thresholds
    )


def network_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish one dashboard from every zone's latest usable folder, and return its alerts."""
    uploads = Tables(spark, folder).uploads
    published = zones.refresh_network(
        uploads, resolve_output_tables(spark, output), run_date, thresholds
    )
    return published.read("alertas").select(*BRIEF_COLUMNS)


def funnel_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the funnel for every zone and week, resuming where the previous run stopped."""
    history = FunnelHistory(resolve_output_tables(spark, output))
    history.backfill(Tables(spark, folder).uploads)
    return history.read()


def consolidate_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Combine each week's uploads into five standard CSV exports, and return read-back counts."""
    return consolidate(
        Tables(spark, folder).uploads, resolve_output_tables(spark, output)
    )


def alert_week_changes(
    spark: SparkSession, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify alerts as new, persisting or resolved since each zone's previous usable export."""
    return week_changes.detect_alert_changes(Tables(spark, folder).uploads, thresholds)


def alert_log_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Merge the alerts of all usable folders into the persistent log, one week at a time."""
    uploads = Tables(spark, folder).uploads
    folders = uploads.usable_folders()
    alerts = stage(
        week_changes.compute_folder_alerts(uploads, folders, thresholds), "alerts"
    )
    root = resolve_output_tables(spark, output).root
    # If there are no usable folders, run one empty merge so the log is still created.
    for week in sorted(folders.agg(F.collect_set("semana")).first()[0]) or [None]:
        in_week = F.col("semana") == F.lit(week)
        AlertLog(TableSet(spark, root)).merge(
            alerts.filter(in_week), folders.filter(in_week)
        )
    return AlertLog(TableSet(spark, root)).read()
