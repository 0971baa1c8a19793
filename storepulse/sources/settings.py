"""User-maintained settings stored in small tables: header mappings and alert threshold sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from storepulse.sources.sheets import SHEETS, Sheet, require_columns
from storepulse.thresholds import PUBLISHED_LIMITS, Thresholds

# Settings are inlined as query plan literals. A larger table is assumed to be passed by mistake.
MAX_SETTINGS_ROWS = 10_000


def _collect_settings_rows(table: DataFrame, name: str) -> list[Row]:
    rows = table.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"{name} is a settings table, but has over {MAX_SETTINGS_ROWS} rows"
        )
    return rows


@dataclass(frozen=True)
class HeaderMap:
    """Header-to-column mappings and required columns, keyed by standard file name."""

    columns: Mapping[str, Mapping[str, str]]
    required: Mapping[str, Sequence[str]]

    @classmethod
    def standard(cls) -> HeaderMap:
        """Build the default mapping, which accepts each column's standard header or its name."""
        return cls(
            {
                sheet.file_name: {
                    h: f.name for f in sheet.fields for h in (f.header, f.name)
                }
                for sheet in SHEETS
            },
            {sheet.file_name: sorted(sheet.required) for sheet in SHEETS},
        )

    @classmethod
    def from_table(cls, header_map: DataFrame) -> HeaderMap:
        """Load from a table with `archivo`, `encabezado`, `columna`, `requerida` and `alterno`."""
        columns = {sheet.file_name: {} for sheet in SHEETS}
        required = {sheet.file_name: set() for sheet in SHEETS}
        rows = _collect_settings_rows(header_map, "header_map")
        for row in sorted(
            rows, key=lambda row: (getattr(row, "alterno", False), row.encabezado)
        ):
            columns.setdefault(row.archivo, {})[row.encabezado] = row.columna
            if row.requerida:
                required.setdefault(row.archivo, set()).add(row.columna)
        return cls(columns, {name: sorted(names) for name, names in required.items()})

    def standard_headers(self, file_name: str) -> dict[str, str]:
        """Return the output header for each column, which is the first one mapped to it."""
        headers: dict[str, str] = {}
        for header, column in self.columns[file_name].items():
            headers.setdefault(column, header)
        return headers

    def positions(self, file_name: str, headers: Sequence[str]) -> dict[str, int]:
        """Return each mapped column's index in `headers`, using the first match for duplicates."""
        index_by_column: dict[str, int] = {}
        for position, header in enumerate(headers):
            if column := self.columns[file_name].get(header):
                index_by_column.setdefault(column, position)
        return index_by_column

    def bind(
        self, rows: DataFrame, sheet: Sheet, headers: Sequence[str] = ()
    ) -> DataFrame:
        """Rename the mapped columns of `rows` to the sheet's column names and drop the rest.

        `headers` lists the source header of each column and defaults to `rows.columns`. This is
        the entry point for sheets from non-CSV sources.
        """
        positions = self.positions(sheet.file_name, headers or rows.columns)
        require_columns(sheet.file_name, positions, self.required[sheet.file_name])
        positional_df = rows.toDF(*(f"cell_{i}" for i in range(len(rows.columns))))
        return positional_df.selectExpr(
            *(f"cell_{i} AS `{name}`" for name, i in positions.items())
        )


def read_scenarios(threshold_sets: DataFrame) -> dict[str, Thresholds]:
    """Load thresholds by scenario from rows with `escenario` and the eleven published limits."""
    return {
        row.escenario: Thresholds(**{name: row[name] for name in PUBLISHED_LIMITS})
        for row in _collect_settings_rows(threshold_sets, "threshold_sets")
    }
