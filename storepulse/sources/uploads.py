"""Validation and parsing of CSV files uploaded by franchise zones, stored one file per row.

A *folder* is one zone and week, and should contain all five sheets. When a file name is uploaded
more than once, the latest upload is *current*. A current file is *accepted* if it is well-formed
and its headers map to every required column. A folder with five accepted files is *usable*.

Content is read twice. The first pass reduces each file to a catalog row without a shuffle; all
validation and selection use that catalog. The second pass parses the selected files into records.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.cells import pushdown_barrier
from storepulse.functions.literals import nested_literal, quoted, quoted_list
from storepulse.operators.skew import (
    fits_broadcast,
    repartition_small_scan,
    get_target_partitions,
)
from storepulse.sources import csv_text
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import SHEETS, Field, Sheet
from storepulse.storage.scratch import materialize

UPLOAD_SCHEMA = (
    "file_id bigint, zona string, semana date, archivo string, subido timestamp_ntz,"
    " contenido binary"
)
FOLDER_KEY = ("zona", "semana")
FILE_KEY = (*FOLDER_KEY, "archivo")
READ_TASK_KEY = ("file_id", "lane")
ACCEPTED = "ok"

# Larger files are split into blocks, so one large zone is processed by many tasks in parallel.
LARGE_FILE_BYTES = 256 * 1024
BLOCK_RECORDS = 500

# Bytes of text per task, small enough to count its distinct cells in memory.
TASK_TEXT_BYTES = 8 * 1024 * 1024

_FILE_NAMES = quoted_list(sheet.file_name for sheet in SHEETS)
_ANY_FILE = "*"


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's decoded `text`, its `headers` and an `is_broken` flag for malformed CSV."""
    return (
        files.withColumn("text", csv_text.decoded("contenido"))
        .withColumn("header_record", csv_text.first_record("text"))
        .withColumn("headers", csv_text.fields("header_record"))
        .withColumn("is_broken", ~csv_text.is_well_formed("text", "size(headers)"))
    )


def current(files: DataFrame) -> DataFrame:
    """Return the latest upload for each zone, week and file name.

    Each task deduplicates its own rows before the shuffle, however often a file was uploaded.
    """
    latest_window = Window.partitionBy(*FILE_KEY).orderBy(
        F.desc("subido"), F.desc("file_id")
    )
    return (
        files.withColumn("age", F.row_number().over(latest_window))
        .filter("age = 1")
        .drop("age")
    )


def audit_uploads(files: DataFrame) -> DataFrame:
    """Report each upload's encoding, validity, dimensions and whether it is current."""
    latest_df = current(files).selectExpr("file_id", "true AS is_current")
    is_well_formed = ~F.col("is_broken")
    stats_df = inspect_files(repartition_small_scan(files, "file_id")).select(
        "file_id",
        csv_text.charset("contenido").alias("charset"),
        "is_broken",
        F.when(is_well_formed, F.size("headers")).alias("column_count"),
        F.when(is_well_formed, csv_text.record_count("text") - 1)
        .cast("bigint")
        .alias("record_count"),
    )
    return stats_df.join(latest_df, "file_id", "left").selectExpr(
        "file_id", "is_current IS NOT NULL AS is_current", *stats_df.columns[1:]
    )


@dataclass(frozen=True)
class Uploads:
    """Uploaded files in `UPLOAD_SCHEMA`, with their allowed header aliases.

    Pass a previously persisted `catalog` as `known` to skip inspecting the files. When building a
    catalog to persist, set `lists_strays` to include unrecognized files in the same pass.
    """

    files: DataFrame
    header_map: HeaderMap
    known: DataFrame | None = None
    lists_strays: bool = False

    def of_sheet(self, sheet: Sheet) -> Uploads:
        """Filter to one sheet's files, for jobs that don't need the rest of the folder."""
        return replace(self, files=self.files.filter(_is_file_of(sheet)))

    def of_weeks(self, weeks: Collection[date] | None) -> Uploads:
        """Filter to the given weeks, or keep all files if `weeks` is None."""
        if weeks is None:
            return self
        return replace(self, files=self.files.filter(F.col("semana").isin(list(weeks))))

    @cached_property
    def catalog(self) -> DataFrame:
        """One metadata row per current file that has one of the five expected names.

        `bound` holds the column that each of the `headers` maps to, or null. `status` is `broken`,
        `lacks_columns` or `ok`; for `lacks_columns`, `lacking` lists the missing required columns.
        Unrecognized files (unexpected name or null key) aren't parsed and have a null `status`.
        """
        if self.known is not None:
            return self.known
        should_parse = f"archivo IN ({_FILE_NAMES})"
        if self.lists_strays:
            should_parse += "".join(
                f" AND {k} IS NOT NULL" for k in (*FILE_KEY, "file_id", "subido")
            )
            files = self.files.withColumn(
                "contenido", F.expr(f"IF({should_parse}, contenido, NULL)")
            )
        else:
            files = self.files.filter(should_parse)
        column_map = nested_literal(
            self.header_map.columns, "map<string, map<string, string>>"
        )
        required_columns = nested_literal(
            self.header_map.required, "map<string, array<string>>"
        )
        validated_df = (
            inspect_files(repartition_small_scan(files, "file_id"))
            .withColumn("lanes", _read_task_count())
            .withColumn("known", column_map[F.col("archivo")])
            .withColumn("bound", F.expr("transform(headers, header -> known[header])"))
            .withColumn(
                "unbound", F.array_except(required_columns[F.col("archivo")], "bound")
            )
            .selectExpr(
                *FILE_KEY,
                "file_id",
                "subido",
                "lanes",
                "headers",
                "bound",
                "CASE WHEN is_broken THEN 'broken' WHEN size(unbound) > 0 THEN 'lacks_columns'"
                f" WHEN {should_parse} THEN '{ACCEPTED}' END AS status",
                "CASE WHEN NOT is_broken AND size(unbound) > 0"
                " THEN array_join(sort_array(unbound), ',') END AS lacking",
            )
        )
        return materialize(current(validated_df))

    def accepted(self) -> DataFrame:
        """Return the catalog rows of files that passed validation."""
        return self.catalog.filter(f"status = '{ACCEPTED}'")

    def refused(self) -> DataFrame:
        """Return the current files that failed validation, with the rejection reason."""
        rejected_df = self.catalog.filter(f"status != '{ACCEPTED}'")
        return rejected_df.select(*FILE_KEY, "file_id", "status", "lacking")

    def validation(self) -> DataFrame:
        """Return the status of all five sheets per folder, even if no file in it is recognized."""
        folders = self.files.select(*FOLDER_KEY).distinct()
        expected_df = folders.selectExpr(
            *FOLDER_KEY, f"explode(array({_FILE_NAMES})) AS archivo"
        )
        return expected_df.join(self.catalog, list(FILE_KEY), "left").selectExpr(
            *FILE_KEY,
            "file_id",
            "coalesce(status, 'no_file') AS status",
            "lacking",
            f"min(status <=> '{ACCEPTED}') OVER (PARTITION BY zona, semana) AS folder_usable",
        )

    def faults(self) -> DataFrame:
        """Return the validation failures of each unusable folder."""
        return self.validation().filter(f"status != '{ACCEPTED}'").drop("folder_usable")

    def usable_folders(self) -> DataFrame:
        """Return the zone and week of every folder with five accepted files."""
        counts_df = self.accepted().groupBy(*FOLDER_KEY).count()
        return counts_df.filter(f"count = {len(SHEETS)}").select(*FOLDER_KEY)

    def select(self, folders: DataFrame | None = None) -> FileSelection:
        """Select the accepted files for parsing, optionally restricted to `folders`."""
        selected_df = self.accepted().select(*FILE_KEY, "file_id", "lanes", "bound")
        if folders is None:
            return FileSelection.of(self.files, selected_df, FOLDER_KEY)
        selected_df = materialize(selected_df.join(folders, list(FOLDER_KEY)))
        return FileSelection.of(self.files, selected_df, folders.columns)

    def select_readable(self) -> FileSelection:
        """Select the well-formed files, accepted or not, with all their catalog columns."""
        return FileSelection.of(
            self.files, self.catalog.filter("status != 'broken'"), FOLDER_KEY
        )


@dataclass(frozen=True)
class SheetUnion:
    """A positional union of selected `columns` from each sheet, to read all files in one pass.

    `archivo` identifies a record's sheet, whose columns map in order to `cell_0`, `cell_1`, etc.
    """

    columns: Mapping[Sheet, Sequence[str]]

    @property
    def sheet(self) -> Sheet:
        """The union as a single sheet that matches all five file names."""
        positional_names = (
            f"cell_{i}" for i in range(max(map(len, self.columns.values())))
        )
        return Sheet(
            "records", _ANY_FILE, tuple(Field(name, name) for name in positional_names)
        )

    def places(self, sheet: Sheet) -> dict[str, str]:
        """Map a sheet's column names to the union's positional column names."""
        return dict(zip(self.columns[sheet], self.sheet.dashboard_columns))

    def rows_of(
        self, sheet: Sheet, union_df: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        """Extract one sheet's records from the union and restore its column names."""
        aliased_columns = (
            F.col(positional_name).alias(name)
            for name, positional_name in self.places(sheet).items()
        )
        return union_df.filter(_is_file_of(sheet)).select(*keep, *aliased_columns)


@dataclass(frozen=True)
class FileSelection:
    """Files selected for parsing. `folder_columns` are folder attributes added to each record."""

    files: DataFrame
    chosen: DataFrame
    folder_columns: Sequence[str]

    @classmethod
    def of(
        cls, files: DataFrame, selected_df: DataFrame, folder_columns: Sequence[str]
    ) -> FileSelection:
        """Create a selection, dropping other files before decoding if the IDs can be broadcast.

        Otherwise the join in `records` drops them, after the shuffle.
        """
        file_ids_df = selected_df.select("file_id")
        if fits_broadcast(file_ids_df):
            files = files.join(F.broadcast(file_ids_df), "file_id", "left_semi")
        return cls(files, selected_df, folder_columns)

    def records(self, sheet: Sheet, columns: Sequence[str] = ()) -> DataFrame:
        """Return a sheet's raw records, with their folder columns and `file_id`.

        `columns` defaults to those that the dashboard reads. Short records are padded with empty
        strings. Null means that the column is missing from the file.
        """
        columns = columns or sheet.dashboard_columns
        metadata_columns = (*self.folder_columns, "file_id")
        positions_sql = ", ".join(
            f"int(array_position(bound, {quoted(name)}))" for name in columns
        )
        parsed_df = self._split(
            _is_file_of(sheet), *metadata_columns, f"array({positions_sql}) AS places"
        )
        return parsed_df.selectExpr(
            *metadata_columns,
            *(
                f"IF(places[{i}] > 0, coalesce(get(cells, places[{i}] - 1), ''), NULL) AS {name}"
                for i, name in enumerate(columns)
            ),
        )

    def stacked(self, sheet_union: SheetUnion) -> DataFrame:
        """Return all sheets' `records`, tagged with `archivo`, using one scan and one shuffle."""
        column_maps = {
            sheet.file_name: sheet_union.places(sheet) for sheet in sheet_union.columns
        }
        column_map = nested_literal(column_maps, "map<string, map<string, string>>")[
            F.col("archivo")
        ]
        selected_df = self.chosen.withColumn(
            "bound", F.transform("bound", lambda name: column_map[name])
        )
        return FileSelection(
            self.files, selected_df, (*self.folder_columns, "archivo")
        ).records(sheet_union.sheet)

    def cells(self) -> DataFrame:
        """Return every `cell`, mapped or not, with its `file_id`, `lane` and 1-based `position`.

        Each shard (`lane`) stays in one partition, and the partition count scales with input size.
        Cells can thus be grouped by file and shard without a shuffle, in bounded memory per task.
        """
        is_sheet = f"archivo IN ({_FILE_NAMES})"
        size_bytes = (
            self.files.filter(is_sheet)
            .agg(F.sum(F.octet_length("contenido")))
            .first()[0]
        )
        tasks = max(
            get_target_partitions(self.files.sparkSession),
            (size_bytes or 0) // TASK_TEXT_BYTES,
        )
        parsed_df = self._split(is_sheet, "file_id", tasks=tasks)
        exploded_df = parsed_df.selectExpr(
            *READ_TASK_KEY, "posexplode(cells) AS (place, cell)"
        )
        return exploded_df.selectExpr(*READ_TASK_KEY, "place + 1 AS position", "cell")

    def lanes(self) -> DataFrame:
        """Explode each selected file's catalog row into one row per shard (`lane`)."""
        return self.chosen.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")

    def _split(self, condition: str, *catalog_exprs: str, tasks: int = 0) -> DataFrame:
        """Parse matching files into a `cells` array per record, alongside `catalog_exprs`."""
        metadata_df = self.lanes().filter(condition).selectExpr(*catalog_exprs, "lane")
        # One shuffle both distributes a large file's shards and partitions the text for the join.
        # Without the hint, Spark might broadcast the text based on its compressed size.
        blocks_df = _split_into_blocks(self.files.filter(condition))
        join_keys = (
            [*READ_TASK_KEY, "archivo"]
            if "archivo" in catalog_exprs
            else list(READ_TASK_KEY)
        )
        blocks_df = (
            blocks_df.repartition(tasks, *join_keys)
            if tasks
            else blocks_df.repartition(*join_keys)
        )
        return (
            blocks_df.join(metadata_df.hint("shuffle_hash"), join_keys)
            .select(
                "*", F.posexplode(csv_text.records("block")).alias("position", "record")
            )
            .filter("block_number > 0 OR position > 0")
            .select(
                *metadata_df.columns,
                pushdown_barrier(csv_text.fields("record").alias("cells")),
            )
        )


def _is_file_of(sheet: Sheet) -> str:
    if sheet.file_name == _ANY_FILE:
        return f"archivo IN ({_FILE_NAMES})"
    return f"archivo = {quoted(sheet.file_name)}"


def _read_task_count() -> Column:
    """Return the number of parallel read tasks for a file, based on its size."""
    return F.expr(f"int(octet_length(contenido) div {LARGE_FILE_BYTES}) + 1")


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split large files into blocks, sharded round-robin. A small file is a single `block`."""
    blocks = F.when(F.expr("lanes > 1"), csv_text.blocks("text", BLOCK_RECORDS))
    indexed_blocks = F.posexplode(blocks.otherwise(F.array("text"))).alias(
        "block_number", "block"
    )
    return (
        files.withColumns(
            {"lanes": _read_task_count(), "text": csv_text.decoded("contenido")}
        )
        .select("file_id", "archivo", "lanes", indexed_blocks)
        .withColumn("lane", F.expr("block_number % lanes"))
    )
