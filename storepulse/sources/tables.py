"""Reader for a directory of Parquet tables, each named `<table>.parquet`."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storepulse.session import run_concurrently
from storepulse.sources.settings import HeaderMap, read_scenarios
from storepulse.sources.sheets import (
    DEALS,
    KPIS,
    LEADS,
    RESULTS,
    SHEETS,
    VISITS,
    Export,
    Sheet,
)
from storepulse.sources.uploads import Uploads
from storepulse.thresholds import Thresholds


class Tables:
    """Loads source tables lazily, so only the tables that a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def sheet(self, sheet: Sheet) -> DataFrame:
        """Read a sheet's raw rows. Raises an error listing any missing required columns."""
        return sheet.conform(self._read(sheet.table))

    def as_given(self, sheet: Sheet) -> DataFrame:
        """Like `sheet`, but omit optional columns that are missing from the source table."""
        df = self._read(sheet.table)
        return sheet.conform(df).select(
            *(f.name for f in sheet.fields if f.name in df.columns)
        )

    def sheets(self, *sheets: Sheet) -> list[DataFrame]:
        """Read several sheets, listing their files concurrently."""
        return run_concurrently(self.spark, self.sheet, sheets)

    @cached_property
    def export(self) -> Export:
        """All five sheets."""
        return Export(*self.sheets(*SHEETS))

    @cached_property
    def results(self) -> DataFrame:
        """Monthly results per store."""
        return self.sheet(RESULTS)

    @cached_property
    def kpis(self) -> DataFrame:
        """KPI records per sales rep."""
        return self.sheet(KPIS)

    @cached_property
    def leads(self) -> DataFrame:
        """Leads."""
        return self.sheet(LEADS)

    @cached_property
    def visits(self) -> DataFrame:
        """Field visits."""
        return self.sheet(VISITS)

    @cached_property
    def deals(self) -> DataFrame:
        """Closed sales."""
        return self.sheet(DEALS)

    @cached_property
    def edits(self) -> DataFrame:
        """Lead inserts, updates and deletes since the export."""
        return self._read("lead_edits")

    @cached_property
    def files(self) -> DataFrame:
        """The CSV files that the zones uploaded, one per row."""
        return self._read("export_files")

    @cached_property
    def header_map(self) -> HeaderMap:
        """The header aliases allowed in uploaded files."""
        return HeaderMap.from_table(self._read("header_map"))

    @cached_property
    def uploads(self) -> Uploads:
        """The uploaded files, ready to be validated and read."""
        return Uploads(self.files, self.header_map)

    @cached_property
    def scenarios(self) -> dict[str, Thresholds]:
        """Alert thresholds by scenario name."""
        return read_scenarios(self._read("threshold_sets"))
