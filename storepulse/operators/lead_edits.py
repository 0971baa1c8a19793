"""Derive each lead's current state and stage history from the stream of edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.operators.cleaning import LEAD_STATE, texts
from storepulse.operators.funnel import LOST, WON
from storepulse.operators.ordered import OrderedGroups

DELETED_STAGE = "(deleted)"

_EDIT_ORDER = ("editado", "edit_id")


def exported_versions(leads: DataFrame) -> DataFrame:
    """Convert exported leads to baseline rows for `latest_versions`. Any edit supersedes them."""
    return leads.select(
        "lead_id",
        F.expr("CAST(NULL AS TIMESTAMP_NTZ) AS editado"),
        F.expr("CAST(NULL AS BIGINT) AS edit_id"),
        "creado",
        *texts(*LEAD_STATE),
        F.expr("false AS borrado"),
    )


def edited_versions(edits: DataFrame) -> DataFrame:
    """Convert edits to the schema that `latest_versions` expects."""
    created_at = F.expr("CAST(NULL AS TIMESTAMP_NTZ) AS creado")
    return edits.select(
        "lead_id", *_EDIT_ORDER, created_at, *texts(*LEAD_STATE), "borrado"
    )


def latest_versions(versions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each lead's latest edit, falling back to its most recently created exported row.

    Deletions are kept as tombstones so that an older, late-arriving edit can't restore a deleted
    lead.
    """
    precedence = F.struct(*_EDIT_ORDER, "creado", *LEAD_STATE, "borrado")
    latest = versions.groupBy(*scope, "lead_id").agg(F.max(precedence).alias("latest"))
    return latest.select(*scope, "lead_id", "latest.*")


def _order_edits(edits: DataFrame) -> OrderedGroups:
    """Deduplicate redelivered edits and order each lead's edits by time."""
    return OrderedGroups.of(edits.distinct(), ["lead_id"], _EDIT_ORDER, sized_by=edits)


def build_stage_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous interval a lead spent in a stage."""
    stage = F.when(F.col("borrado"), DELETED_STAGE).otherwise(
        cells.text_or_default("estado")
    )
    intervals = (
        _order_edits(edits.select("lead_id", *_EDIT_ORDER, stage.alias("stage")))
        .previous("stage_before", "stage")
        .following("next_edit", "struct(editado, stage)")
        .running_sum("stay", "IF(stage <=> stage_before, 0, 1)")
        .result()
        .groupBy("lead_id", "stay", "stage")
        .agg(
            F.expr("min(editado) AS valid_from"),
            F.expr(
                "max(IF(next_edit.stage != stage, next_edit.editado, NULL)) AS valid_to"
            ),
            F.expr("count(*) AS edits"),
        )
    )
    return intervals.selectExpr("lead_id", "int(stay) AS seq", *intervals.columns[2:])


def count_stage_transitions(edits: DataFrame) -> DataFrame:
    """Count each store's lead transitions from an open `estado` to a different `next_stage`.

    Each transition is attributed to the store that owned the lead before it.
    """
    is_valid = (
        ~F.col("borrado") & cells.is_present("tienda") & cells.is_present("estado")
    )
    valid_edits = edits.filter(is_valid).select(
        "lead_id", *_EDIT_ORDER, "tienda", "estado"
    )
    return (
        _order_edits(valid_edits)
        .following("next_stage", "estado")
        .result()
        .filter(f"next_stage != estado AND estado NOT IN ('{WON}', '{LOST}')")
        .groupBy("tienda", "estado", "next_stage")
        .agg(F.expr("count(*) AS moves"))
    )
