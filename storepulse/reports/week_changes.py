"""Detect changes in headers, leads and alerts between a zone's successive weekly exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.alerts import ALERT_KEY, BRIEF_COLUMNS, AlertFeatures
from storepulse.operators.cleaning import LEAD_STATE, texts
from storepulse.sources.sheets import KPIS, LEADS, RESULTS, VISITS
from storepulse.sources.uploads import FOLDER_KEY, Uploads
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

_ADJACENT_WEEK_COLUMNS = ("previous_week", "next_week")


def _with_adjacent_weeks(
    folders: DataFrame, partition_by: Sequence[str] = ("zona",)
) -> DataFrame:
    """Add the weeks of the previous and next folders within each partition."""
    window = Window.partitionBy(*partition_by).orderBy("semana")
    return folders.withColumns(
        {
            "previous_week": F.lag("semana").over(window),
            "next_week": F.lead("semana").over(window),
        }
    )


def _compare_successive_weeks(
    df: DataFrame, keys: Sequence[str], value_sql: str
) -> DataFrame:
    """Return the maximum `value_sql` as `before` and `after`, per key and pair of successive weeks.

    Each row is emitted once for each of its two comparisons. The input is therefore scanned once
    and shuffled once by key, whereas a self-join would do both twice.
    """
    stack_sql = (
        f"stack(2, semana, previous_week, NULL, {value_sql}, next_week, semana, {value_sql}, NULL)"
        " AS (semana, previous_week, before, after)"
    )
    return (
        df.selectExpr("zona", *keys, stack_sql)
        .filter("semana IS NOT NULL AND previous_week IS NOT NULL")
        .groupBy(*FOLDER_KEY, "previous_week", *keys)
        .agg(F.expr("max(before) AS before"), F.expr("max(after) AS after"))
    )


def detect_header_drift(uploads: Uploads) -> DataFrame:
    """Find headers added or removed since the zone's previous readable file of the same name."""
    readable = _with_adjacent_weeks(
        uploads.catalog.filter("status != 'broken'"), ("zona", "archivo")
    )
    headers = readable.selectExpr(
        "*", "inline(arrays_zip(headers, bound)) AS (encabezado, columna)"
    )
    compared = _compare_successive_weeks(
        headers, ("archivo", "encabezado", "columna"), "true"
    )
    return compared.filter("before IS NULL OR after IS NULL").selectExpr(
        "zona",
        "archivo",
        "semana",
        "previous_week",
        "encabezado",
        "IF(after, 'added', 'removed') AS kind",
        "columna",
    )


def detect_lead_changes(uploads: Uploads) -> DataFrame:
    """Find leads that were added, removed or changed between a zone's successive lead files."""
    uploads = uploads.of_sheet(LEADS)
    with_ids = (
        uploads.accepted()
        .filter("array_contains(bound, 'lead_id')")
        .select(*FOLDER_KEY)
    )
    records = uploads.select(_with_adjacent_weeks(with_ids)).records(
        LEADS, ("lead_id", *LEAD_STATE)
    )
    leads = records.select(
        *FOLDER_KEY, *_ADJACENT_WEEK_COLUMNS, *texts("lead_id", *LEAD_STATE)
    )
    state_sql = f"struct({', '.join(LEAD_STATE)})"
    compared = _compare_successive_weeks(
        leads.filter("lead_id IS NOT NULL"), ["lead_id"], state_sql
    )
    return compared.filter("NOT (before <=> after)").selectExpr(
        *FOLDER_KEY,
        "previous_week",
        "lead_id",
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'"
        " ELSE 'changed' END AS kind",
        *(f"before.{name} AS old_{name}" for name in LEAD_STATE),
        "after.*",
    )


def compute_folder_alerts(
    uploads: Uploads, folders: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute alerts independently for each of the given usable `folders`, keeping its columns."""
    sheets = map(uploads.select(folders).records, (RESULTS, KPIS, LEADS, VISITS))
    return AlertFeatures.of_sheets(*sheets, scope=folders.columns).alerts(
        thresholds, BRIEF_COLUMNS
    )


def detect_alert_changes(
    uploads: Uploads, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify alerts as new, persisting or resolved since the zone's previous usable folder."""
    # Wrap the adjacent weeks in a struct, because a null join key column would never match.
    folders = _with_adjacent_weeks(uploads.usable_folders()).select(
        *FOLDER_KEY, F.struct(*_ADJACENT_WEEK_COLUMNS).alias("neighbours")
    )
    alerts = compute_folder_alerts(uploads, folders, thresholds).select(
        "*", "neighbours.*"
    )
    return _compare_successive_weeks(alerts, ALERT_KEY, "valor").selectExpr(
        *FOLDER_KEY,
        "previous_week",
        *ALERT_KEY,
        "CASE WHEN before IS NULL THEN 'new' WHEN after IS NULL THEN 'resolved'"
        " ELSE 'persisting' END AS status",
        "before AS previous_valor",
        "after AS valor",
    )
