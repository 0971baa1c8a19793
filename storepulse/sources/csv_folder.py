"""Read the five weekly CSV exports from a folder.

An export is a single file, or a folder of the same name containing part files with a header each.
Every file is parsed with its own encoding and header, and large files are read in parallel. All
headers and records follow the parsing rules in `csv_text`. A byte order mark is stripped only at
the start of a file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.cells import pushdown_barrier
from storepulse.functions.literals import nested_literal, quoted
from storepulse.session import run_concurrently
from storepulse.sources import csv_text
from storepulse.sources.csv_splits import MAX_HEADER_BYTES, SplitFiles, decoded
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import (
    SHEETS,
    Export,
    ExportError,
    Sheet,
    require_columns,
)
from storepulse.storage.paths import Folder


@dataclass(frozen=True)
class CsvScan:
    """Split metadata and `layouts` for the exports at `paths`, computed in one shared scan."""

    paths: Sequence[str]
    files: SplitFiles
    layouts: Sequence[Row]

    @classmethod
    def over(cls, spark: SparkSession, paths: Sequence[str]) -> CsvScan:
        """Scan the exports once. Validation errors are raised later by `CsvFiles.scan`."""
        files = SplitFiles.scan(spark, *paths)
        return cls(paths, files, _summarize_layouts(files.splits).collect())

    def of_export(self, path: str) -> tuple[SplitFiles, list[Row]]:
        """Return the files and layouts of the export at `path`."""
        index = self.paths.index(path)
        return self.files.of_export(index), [
            row for row in self.layouts if row.export == index
        ]


@dataclass(frozen=True)
class CsvFiles:
    """The validated files of one export, with `headers` and an example file for each layout."""

    path: str
    files: SplitFiles
    headers: Mapping[int, list[str]]
    examples: Mapping[int, str]
    split_count: int
    has_seams: bool
    spans_lines: bool

    @classmethod
    def scan(
        cls, spark: SparkSession, path: str, first_pass: CsvScan | None = None
    ) -> CsvFiles:
        """Validate a file or a folder of part files without writing any output.

        Pass a shared `first_pass` to reuse one scan across several exports.

        Raises:
            ExportError: The export is empty, or one of its files has no header, uses CR-only line
                endings, or is truncated inside a quoted field.
        """
        files, layouts = (first_pass or CsvScan.over(spark, [path])).of_export(path)
        if not layouts:
            raise ExportError(f"{path} is empty")
        if errors := [layout.fault for layout in layouts if layout.fault]:
            raise ExportError("; ".join(sorted(errors)))

        split_count = sum(layout.splits for layout in layouts)
        has_seams = any(layout.has_seams for layout in layouts)
        headers = {
            row.layout: row.headers for row in layouts if row.headers is not None
        }
        if any(layout.goes_on for layout in layouts):
            header_df = files.records(_layout_key(), split_count, has_seams).filter(
                "is_header"
            )
            headers = dict(
                header_df.select("layout", csv_text.fields("record"))
                .distinct()
                .collect()
            )
        examples = {row.layout: row.file for row in layouts}
        headers = dict(sorted(headers.items()))
        spans_lines = any(r.spans_lines for r in layouts)
        return cls(path, files, headers, examples, split_count, has_seams, spans_lines)

    def cells(self) -> DataFrame:
        """Return each record's `cells` and the index of its `layout` in `headers`.

        A record with more cells than its header, even empty ones, fails the job that reads it,
        because its values are probably misaligned with the columns. See `refusing_exports`.
        """
        layout_index = (
            F.array_position(
                nested_literal(list(self.headers), "array<bigint>"), _layout_key()
            )
            - 1
        )
        widths = list(map(len, self.headers.values()))
        width = nested_literal(widths, "array<int>")[F.expr("int(layout)")].alias(
            "width"
        )
        error_prefix = quoted(
            f"{self.path} has a record with more cells than its header: "
        )
        if self.spans_lines:
            records = self.files.records(
                layout_index, self.split_count, self.has_seams, widths
            )
        else:
            records = self.files.one_line_records(layout_index, self.split_count)
        cells = F.coalesce("cells", csv_text.fields("record")).alias("cells")
        return (
            records.filter("is_header IS NOT TRUE")
            .select("layout", "record", pushdown_barrier(width, cells))
            .filter(
                f"IF(size(cells) > width, raise_error({error_prefix} || left(record, 80)), true)"
            )
            .selectExpr("int(layout) AS layout", "cells")
        )


@dataclass(frozen=True)
class CsvSheet(CsvFiles):
    """An export whose headers map to all required columns of its sheet."""

    sheet: Sheet
    header_map: HeaderMap

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        sheet: Sheet,
        header_map: HeaderMap | None = None,
        first_pass: CsvScan | None = None,
    ) -> CsvSheet:
        """Run `scan`, and also raise `ExportError` if any file is missing a required column."""
        header_map = header_map or HeaderMap.standard()
        csv_files = CsvFiles.scan(spark, path, first_pass)
        for layout, headers in csv_files.headers.items():
            positions = header_map.positions(sheet.file_name, headers)
            require_columns(
                csv_files.examples[layout],
                positions,
                header_map.required[sheet.file_name],
            )
        return cls(**vars(csv_files), sheet=sheet, header_map=header_map)

    def rows(self) -> DataFrame:
        """Map the raw `cells` to the sheet's columns, omitting columns absent from every file."""
        layout_positions = [
            self.header_map.positions(self.sheet.file_name, h)
            for h in self.headers.values()
        ]
        columns = list(
            dict.fromkeys(name for positions in layout_positions for name in positions)
        )
        cell_indices = nested_literal(
            [
                [positions.get(name) for name in columns]
                for positions in layout_positions
            ],
            "array<array<int>>",
        )
        return (
            self.cells()
            .withColumn("places", cell_indices[F.col("layout")])
            .selectExpr(
                *(
                    f"get(cells, places[{i}]) AS `{name}`"
                    for i, name in enumerate(columns)
                )
            )
        )


@contextmanager
def refusing_exports() -> Iterator[None]:
    """Re-raise the Spark error for a record rejected by `CsvSheet.rows` as an `ExportError`."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ExportError(error.getMessageParameters()["errorMessage"]) from error


def open_export_folder(
    spark: SparkSession,
    folder: str,
    file_names: Mapping[str, str] | None = None,
    header_map: HeaderMap | None = None,
) -> list[CsvSheet]:
    """Validate all five exports and return them in `SHEETS` order, without writing any output.

    Args:
        spark: The Spark session.
        folder: Path of the folder containing the exports.
        file_names: Overrides for the standard file names, keyed by table name.
        header_map: Header-to-column mapping. Defaults to the standard mapping.

    Raises:
        ExportError: An export is missing, empty or unreadable, or lacks a required column.
    """
    names = {sheet.table: sheet.file_name for sheet in SHEETS}
    if unknown := sorted(set(file_names or {}) - set(names)):
        raise ExportError(f"unknown tables {unknown}; expected some of {sorted(names)}")
    names.update(file_names or {})

    export_folder = Folder(spark, folder)
    if missing := [name for name in names.values() if not export_folder.has(name)]:
        raise ExportError(f"{export_folder.path} lacks the files {', '.join(missing)}")

    paths = {sheet: f"{export_folder.path}/{names[sheet.table]}" for sheet in SHEETS}
    first_pass = CsvScan.over(spark, list(paths.values()))

    def open_sheet(sheet: Sheet) -> CsvSheet:
        return CsvSheet.open(spark, paths[sheet], sheet, header_map, first_pass)

    return run_concurrently(spark, open_sheet, SHEETS)


def read_export_folder(
    spark: SparkSession,
    folder: str,
    file_names: Mapping[str, str] | None = None,
    header_map: HeaderMap | None = None,
) -> Export:
    """Read the five sheets found by `open_export_folder` as DataFrames of raw strings."""
    csv_sheets = open_export_folder(spark, folder, file_names, header_map)
    return Export(*run_concurrently(spark, CsvSheet.rows, csv_sheets))


def _has_multiline_header() -> Column:
    """Check whether the header of a split's file spans multiple lines."""
    return csv_text.ends_inside_quotes(F.col("first_line").cast("string"))


def _layout_key() -> Column:
    """Build a hash key shared by files with the same single-line header and encoding."""
    return F.xxhash64(
        "first_line", "is_utf8", F.when(_has_multiline_header(), F.col("file"))
    )


def _summarize_layouts(splits: DataFrame) -> DataFrame:
    """Aggregate to one row per export and layout, with an example file and any error in `fault`."""
    error_sql = rf"""
        CASE WHEN string(first_line) RLIKE '\\r(?!\\z)' THEN ' ends its lines with CR alone'
             WHEN length(first_line) >= {MAX_HEADER_BYTES} THEN ' has an overlong header'
             WHEN is_last AND first_line IS NULL THEN ' has no header'
             WHEN is_last AND ends_inside THEN ' ends inside a quoted cell' END"""
    header_line = F.expr(f"{decoded('first_line')} AS line")
    layouts = splits.groupBy("export", _layout_key().alias("layout"), header_line).agg(
        F.expr("min(file) AS file"),
        F.expr(f"min(file || {error_sql}) AS fault"),
        F.expr("count(*) AS splits"),
        F.expr("bool_or(starts_inside) AS has_seams"),
        F.expr("bool_or(spans_lines) AS spans_lines"),
        F.bool_or(_has_multiline_header()).alias("goes_on"),
    )
    return layouts.withColumn("headers", csv_text.fields("line"))
