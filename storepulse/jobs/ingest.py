"""Ingest a sheet's uploaded files into a typed table partitioned by week."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame

from storepulse.functions import cells
from storepulse.operators.cleaning import (
    LEAD_ANSWERS,
    LEAD_STATE,
    clean_kpis,
    clean_results,
    texts,
)
from storepulse.operators.market import DEAL_ANSWERS, VISIT_ANSWERS
from storepulse.sources.sheets import DEALS, KPIS, LEADS, RESULTS, VISITS, Sheet
from storepulse.sources.uploads import FOLDER_KEY, Uploads
from storepulse.storage.table_set import TableSet, partitioned_write


def _parse_results(records: DataFrame) -> DataFrame:
    return clean_results(records, FOLDER_KEY, keep_unbound=True)


def _parse_kpis(records: DataFrame) -> DataFrame:
    return clean_kpis(records, FOLDER_KEY, keep_unbound=True)


def _parse_leads(records: DataFrame) -> DataFrame:
    return records.select(
        *FOLDER_KEY,
        *texts("lead_id", *LEAD_STATE, *LEAD_ANSWERS),
        cells.number("hectareas").alias("hectareas"),
        *texts("notas"),
    )


def _parse_visits(records: DataFrame) -> DataFrame:
    return records.select(
        *FOLDER_KEY,
        "file_id",
        *texts("tienda"),
        cells.number("ventas_potenciales").alias("ventas_potenciales"),
        *texts(*VISIT_ANSWERS),
    )


def _parse_deals(records: DataFrame) -> DataFrame:
    return records.select(
        *FOLDER_KEY, *texts("deal_id", "lead_id", "tienda", *DEAL_ANSWERS)
    )


_PARSERS_BY_SHEET: dict[Sheet, Callable[[DataFrame], DataFrame]] = {
    RESULTS: _parse_results,
    KPIS: _parse_kpis,
    LEADS: _parse_leads,
    VISITS: _parse_visits,
    DEALS: _parse_deals,
}


def read_typed_records(
    uploads: Uploads, sheet: Sheet, folders: DataFrame | None = None
) -> DataFrame:
    """Read typed rows from a sheet's accepted files, optionally restricted to `folders`."""
    columns = [field.name for field in sheet.fields]
    return _PARSERS_BY_SHEET[sheet](uploads.select(folders).records(sheet, columns))


def quarantine_table_name(sheet: Sheet) -> str:
    """Return the name of the table listing a sheet's rejected files and rejection reasons."""
    return f"{sheet.table}_quarantine"


def ingest(
    uploads: Uploads,
    sheet: Sheet,
    output: TableSet,
    weeks: Collection[date] | None = None,
) -> DataFrame:
    """Load a sheet's accepted files, quarantine the rejected ones and return the full table.

    Each file is validated independently of the rest of its folder. If `weeks` is given, only
    those weeks are read and their partitions overwritten.
    """
    uploads = uploads.of_sheet(sheet).of_weeks(weeks)
    output.commit(
        {
            sheet.table: partitioned_write(
                read_typed_records(uploads, sheet), "semana", weeks
            ),
            quarantine_table_name(sheet): partitioned_write(
                uploads.refused(), "semana", weeks
            ),
        }
    )
    return output.read(sheet.table)
