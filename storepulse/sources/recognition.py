"""Detect which sheet a file contains from its headers, regardless of the file name.

A file's score for a sheet is the number of distinct columns its headers map to in that sheet. The
file matches the highest-scoring sheet, unless that score is 0 or tied. Its status is the first that
applies of `broken`, `unknown` (no matching sheet), `lacks_columns` (a required column is missing),
`used` (the latest valid file for that sheet in its folder) and `superseded`. A folder with five
used files is complete, and the weekly job can run on it with the detected file names.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.literals import nested_literal
from storepulse.operators.skew import join_lookup, repartition_small_scan
from storepulse.session import run_concurrently
from storepulse.sources import csv_text
from storepulse.sources.csv_folder import CsvFiles, refusing_exports
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import SHEETS, ExportError
from storepulse.sources.uploads import FILE_KEY, FOLDER_KEY, current, inspect_files
from storepulse.storage.paths import Folder
from storepulse.storage.scratch import materialize

_FILE_METADATA_SCHEMA = (
    "file_id bigint, zona string, semana date, archivo string, subido bigint,"
    " headers array<string>, record_count bigint, reason string"
)
# Spark error classes for a corrupt file, a missing path and conflicting directory structures.
_READ_ERROR_CLASSES = ("FAILED_READ_FILE", "PATH_NOT_FOUND", "CONFLICTING_")
_SHEETS_TYPE = (
    "array<struct<name: string, columns: map<string, string>, required: array<string>>>"
)


@dataclass(frozen=True)
class Recognition:
    """Classification results: each file's `sheet`, and the file `used` per folder and sheet."""

    scored: DataFrame
    folders: DataFrame

    @classmethod
    def of_uploads(cls, files: DataFrame, header_map: HeaderMap) -> Recognition:
        """Classify the current upload for each file name, in one pass over the content."""
        record_count = F.when(
            ~F.col("is_broken"), csv_text.record_count("text") - 1
        ).cast("bigint")
        file_metadata = inspect_files(repartition_small_scan(files, "file_id")).select(
            "file_id",
            *FILE_KEY,
            "subido",
            "headers",
            record_count.alias("record_count"),
        )
        return cls._of(current(file_metadata), header_map)

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, header_map: HeaderMap | None = None
    ) -> Recognition:
        """Classify the files and part-file folders in `folder`, reading each in parallel.

        The folder path is used as the zone and today's date as the week. If several files match a
        sheet, the most recently modified one is used. A broken file is reported with a `reason` and
        doesn't block the others.
        """
        export_folder = Folder(spark, folder)
        today = date.today()
        if not export_folder.has("."):
            raise ExportError(f"{export_folder.path} doesn't exist")
        mtimes = export_folder.modification_times()
        summaries = run_concurrently(
            spark,
            lambda name: _inspect_export(spark, f"{export_folder.path}/{name}"),
            mtimes,
        )
        rows = [
            (file_id, export_folder.path, today, name, mtimes[name], *summary)
            for file_id, (name, summary) in enumerate(zip(mtimes, summaries))
        ]
        return cls._of(
            spark.createDataFrame(rows, _FILE_METADATA_SCHEMA),
            header_map or HeaderMap.standard(),
        )

    @classmethod
    def _of(cls, file_metadata: DataFrame, header_map: HeaderMap) -> Recognition:
        scored = materialize(_classify_files(file_metadata, header_map))
        latest_file = F.expr("max(struct(subido, file_id, archivo)) AS file")
        used_files = (
            scored.filter("fault IS NULL")
            .groupBy(*FOLDER_KEY, "sheet")
            .agg(latest_file)
        )
        files_by_sheet = F.expr(
            "sort_array(collect_list(struct(sheet, file.*))) AS used"
        )
        return cls(scored, used_files.groupBy(*FOLDER_KEY).agg(files_by_sheet))

    def files(self) -> DataFrame:
        """Return each file with its `sheet`, `status`, `record_count` and `folder_complete`."""
        selection_status = (
            "IF(array_contains(used.file_id, file_id), 'used', 'superseded')"
        )
        return join_lookup(self.scored, self.folders, FOLDER_KEY, "left").selectExpr(
            "file_id",
            *FILE_KEY,
            "sheet",
            f"coalesce(fault, {selection_status}) AS status",
            "record_count",
            f"size(used) <=> {len(SHEETS)} AS folder_complete",
            *({"reason"} & set(self.scored.columns)),
        )

    def complete_folders(self) -> DataFrame:
        """Return each complete folder with its `file_names` by table, for `weekly_refresh`."""
        table_by_sheet = nested_literal(
            {sheet.file_name: sheet.table for sheet in SHEETS}, "map<string, string>"
        )
        keys = F.transform(
            "used.sheet", lambda sheet: F.coalesce(table_by_sheet[sheet], sheet)
        )
        complete = self.folders.filter(F.size("used") == len(SHEETS))
        return complete.select(
            *FOLDER_KEY, F.map_from_arrays(keys, "used.archivo").alias("file_names")
        )


def detect_file_names(
    spark: SparkSession, folder: str, header_map: HeaderMap | None = None
) -> dict[str, str]:
    """Detect the five exports in a folder and return their `file_names` for `weekly_refresh`.

    Raises:
        ExportError: The folder is incomplete. The message lists the status of each file.
    """
    recognition = Recognition.of_folder(spark, folder, header_map)
    if complete := recognition.complete_folders().first():
        return complete.file_names
    status_sql = (
        "concat_ws(' ', archivo || ':', status, 'as ' || sheet, '(' || reason || ')')"
    )
    statuses = sorted(
        row[0] for row in recognition.files().selectExpr(status_sql).collect()
    )
    raise ExportError("; ".join([f"{folder} doesn't hold all five sheets", *statuses]))


def _inspect_export(
    spark: SparkSession, path: str
) -> tuple[list[str], int | None, str | None]:
    """Return an export's headers and record count, or an error message if it is unreadable."""
    try:
        with refusing_exports():
            files = CsvFiles.scan(spark, path)
            return max(files.headers.values(), key=len), files.cells().count(), None
    except ExportError as error:
        return [], None, str(error)
    except (PySparkException, Py4JJavaError) as error:
        # Re-raise other errors: they indicate a cluster failure rather than a bad file.
        if not any(error_class in str(error) for error_class in _READ_ERROR_CLASSES):
            raise
        return [], None, f"{path} can't be opened or unpacked"


def _classify_files(file_metadata: DataFrame, header_map: HeaderMap) -> DataFrame:
    """Replace `headers` with the matching `sheet` and, for unusable files, a `fault` code."""
    sheets = [
        {
            "name": name,
            "columns": columns,
            "required": header_map.required.get(name, []),
        }
        for name, columns in header_map.columns.items()
    ]
    matched_columns = "array_distinct(array_compact(transform(headers, header -> sheet.columns[header])))"
    scores = f"""
        transform(sheets, sheet -> struct(
            IF(record_count IS NULL, 0, size({matched_columns})) AS score,
            sheet.name AS name,
            size(array_except(sheet.required, {matched_columns})) > 0 AS lacks))"""
    ranked = file_metadata.withColumn(
        "sheets", nested_literal(sheets, _SHEETS_TYPE)
    ).withColumn("ranked", F.expr(f"sort_array({scores}, false)"))
    has_unique_match = "ranked[0].score > coalesce(get(ranked, 1).score, 0)"
    return ranked.selectExpr(
        *file_metadata.drop("headers").columns,
        f"IF({has_unique_match}, ranked[0].name, NULL) AS sheet",
        f"CASE WHEN record_count IS NULL THEN 'broken' WHEN NOT {has_unique_match} THEN 'unknown'"
        " WHEN ranked[0].lacks THEN 'lacks_columns' END AS fault",
    )
