"""Atomic commits across multiple tables.

Spark's `overwrite` mode deletes the old files before it writes the new ones, so a job that fails
halfway leaves the dashboard with no data, or with this week's funnel and last week's alerts.
Here every write goes to a new folder, and a small manifest, written last, lists the folders that
make up each table::

    <root>/_manifests/00000002.json
    <root>/_versions/history/version=00000001-0b7d44c1/semana=2026-11-02/part-*.parquet
    <root>/_versions/funnel/version=00000001-0b7d44c1/part-*.json
    <root>/funnel/part-*.json

The manifest with the highest version defines the current snapshot. Once it is written, tables meant
for external readers are moved to their fixed paths, like `funnel` above. Nothing is ever deleted
or overwritten; `TableSet.unused_folders` lists what a retention job can delete. Assumes a single
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Set
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storepulse.session import run_concurrently
from storepulse.storage.paths import Folder, literal_path
from storepulse.storage.row_files import NULL_PARTITION, write_row_files
from storepulse.storage.showcase import VERSIONS, PublishedFolder, version_folder

_MANIFESTS = "_manifests"
_WHOLE_TABLE = ""

# By default Spark truncates timestamps to milliseconds and trims whitespace from CSV values.
_WRITE_OPTIONS = {
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "csv": {
        "header": True,
        "escape": '"',
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class NotPublishedError(LookupError):
    """Raised when the requested table has not been published."""


@dataclass(frozen=True)
class TableWrite:
    """The data and options for a write to one table.

    Attributes:
        rows: The DataFrame to write.
        format: A Spark file format.
        partition_by: Partition columns. The first, a date or an integer, is the unit of overwrite.
        replaces: Values of the first partition column to overwrite. Other partitions are unchanged,
            and a listed partition with no rows becomes empty. None overwrites the whole table.
        appends: Append to the existing rows instead of overwriting them.
        notes: JSON metadata to store with the table, merged over its existing metadata.
        fixed_path: Publish the files at `<root>/<name>`. Requires a full table overwrite.
        file_per_row: Write one file per row. Requires `text` format and rows unique on `partition_by`.
        options: Additional options for the Spark writer.
    """

    rows: DataFrame
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    replaces: Collection[Any] | None = None
    appends: bool = False
    notes: Mapping[str, Any] = field(default_factory=dict)
    fixed_path: bool = False
    file_per_row: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def noting(self, **notes: Any) -> TableWrite:
        """Return a copy of this write with `notes` merged into its metadata."""
        return replace(self, notes={**self.notes, **notes})


@dataclass(frozen=True)
class PendingCommit:
    """The manifest entries and new folders of tables that are staged but not yet committed."""

    entries: Mapping[str, dict[str, Any]]
    folders: Mapping[str, str]


class TableSet:
    """A snapshot of the tables under one root, as of this object's creation or last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._manifest = {"version": 0, "tables": {}}
        if latest := self._folder.last_name(f"{_MANIFESTS}/*.json"):
            self._manifest = json.loads(
                self._folder.read_text(f"{_MANIFESTS}/{latest}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise NotPublishedError(
                f"no table {name!r} has been published under {self.root}"
            )
        return self._manifest["tables"][name]

    def notes(self, name: str) -> dict[str, Any]:
        """Return a table's metadata, or an empty dict before the first write."""
        return dict(self._entry(name)["notes"]) if name in self else {}

    def schema(self, name: str) -> StructType:
        """Return the schema of a table's latest write."""
        return StructType.fromJson(self._entry(name)["schema"])

    def size(self, name: str) -> int:
        """Return a partitioned table's current size in bytes, or 0 before the first write."""
        return sum(self._sizes(name).values())

    def partition_sizes(self, name: str) -> list[tuple[str, int]]:
        """Return the partition value, as a string, and the size in bytes of each current folder."""
        return [
            (path.rpartition("=")[2], size) for path, size in self._sizes(name).items()
        ]

    def _sizes(self, name: str) -> dict[str, int]:
        return self._manifest["tables"].get(name, {}).get("bytes", {})

    def folders(
        self, name: str, partitions: Collection[Any] | None = None
    ) -> list[str]:
        """Return a table's current data folders, optionally limited to `partitions`."""
        entry = self._entry(name)
        parts = entry["folders"]
        selected = (
            parts
            if partitions is None
            else _partition_names(entry["partition_by"], partitions)
        )
        paths = [path for part in sorted(selected) for path in parts.get(part, [])]
        if entry.get("shown"):
            base_paths = PublishedFolder(self._folder, name).places(entry["shown"])
            candidates = (
                f"{base}/{part}".rstrip("/")
                for base in base_paths
                for part in sorted(selected)
            )
            paths = filter(self._folder.has, candidates)
        return [f"{self.root}/{path}" for path in paths]

    def read(self, name: str, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read a table's current rows, optionally limited to `partitions`."""
        schema = self.schema(name)
        folders = self.folders(name, partitions)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(self._entry(name)["format"]).schema(schema)
        df = reader.load(list(map(literal_path, folders)), basePath=self.root)
        return df.select(*schema.names)

    def commit(
        self, writes: Mapping[str, TableWrite], *, drop_others: bool = False
    ) -> TableSet:
        """Write the tables concurrently, then commit them atomically.

        Raises:
            FileExistsError: Another writer committed since this object read the manifest.
        """
        return self.publish(self.draft(writes), drop_others=drop_others)

    def draft(self, writes: Mapping[str, TableWrite]) -> PendingCommit:
        """Stage the writes without committing, so a job can validate the files before publishing."""
        attempt_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        entries = run_concurrently(
            self.spark, lambda name: self._write(name, writes[name], attempt_id), writes
        )
        folders = {
            name: f"{self.root}/{version_folder(name, attempt_id)}" for name in writes
        }
        return PendingCommit(dict(zip(writes, entries)), folders)

    def publish(self, pending: PendingCommit, *, drop_others: bool = False) -> TableSet:
        """Commit the writes staged by this object's most recent call to `draft`."""
        version = self.version + 1
        previous = self._manifest["tables"]
        tables = ({} if drop_others else previous) | pending.entries
        manifest = {"version": version, "tables": tables}
        self._folder.create_text(
            f"{_MANIFESTS}/{version:08d}.json", json.dumps(manifest)
        )
        self._manifest = manifest
        for name in {
            n for n, entry in (*previous.items(), *tables.items()) if entry.get("shown")
        }:
            PublishedFolder(self._folder, name).show(tables.get(name, {}).get("shown"))
        return self

    def _write(self, name: str, write: TableWrite, attempt_id: str) -> dict[str, Any]:
        """Write one table's files and return its manifest entry."""
        folder = version_folder(name, attempt_id)
        part_sizes = self._save(write, folder)
        if write.fixed_path:
            PublishedFolder(self._folder, name).label(attempt_id)

        written, sizes = {_WHOLE_TABLE: folder}, self._sizes(name)
        if write.partition_by:
            written = {part: f"{folder}/{part}" for part in sorted(part_sizes)}
            sizes = sizes | {written[part]: size for part, size in part_sizes.items()}
        retained = self._kept_folders(name, write, written.keys())
        folders = retained | {
            part: [*retained.get(part, []), path] for part, path in written.items()
        }
        return {
            "format": write.format,
            "schema": write.rows.schema.jsonValue(),
            "partition_by": write.partition_by,
            "folders": folders,
            "bytes": {
                path: sizes.get(path, 0) for paths in folders.values() for path in paths
            },
            "shown": attempt_id if write.fixed_path else None,
            "notes": {**self.notes(name), **write.notes},
        }

    def _save(self, write: TableWrite, folder: str) -> dict[str, int]:
        """Write the data to a new folder and return each partition's size in bytes."""
        if write.file_per_row and (mount := self._folder.mounted_at):
            sizes = write_row_files(write.rows, f"{mount}/{folder}", write.partition_by)
            self._folder.create_text(f"{folder}/_SUCCESS", "")
            return sizes
        writer = write.rows.write.format(write.format).partitionBy(*write.partition_by)
        options = {**_WRITE_OPTIONS.get(write.format, {}), **write.options}
        writer.save(f"{self.root}/{folder}", **options)
        parts = self._folder.names(f"{folder}/*=*") if write.partition_by else []
        return {part: self._folder.size(f"{folder}/{part}") for part in parts}

    def _kept_folders(
        self, name: str, write: TableWrite, written: Set[str]
    ) -> dict[str, list[str]]:
        """Return the existing folders that the table retains after a write, keyed by partition."""
        existing = self._entry(name)["folders"] if name in self else {}
        if write.replaces is None:
            return existing if write.appends else {}
        replaced = _partition_names(write.partition_by, write.replaces)
        if unexpected := written - replaced:
            raise ValueError(
                f"{name} has rows outside the replaced partitions: {unexpected}"
            )
        return {part: paths for part, paths in existing.items() if part not in replaced}

    def unused_folders(self) -> list[str]:
        """Return folders from superseded or aborted writes that no current table references."""
        in_use = {
            "/".join(path.split("/")[:3])
            for entry in self._manifest["tables"].values()
            for paths in entry["folders"].values()
            for path in paths
        }
        next_attempt = f"version={self.version + 1:08d}"
        return [
            f"{self.root}/{VERSIONS}/{name}/{attempt}"
            for name in self._folder.names(f"{VERSIONS}/*")
            for attempt in self._folder.names(f"{VERSIONS}/{name}/version=*")
            if attempt < next_attempt and f"{VERSIONS}/{name}/{attempt}" not in in_use
        ]


def _partition_names(
    partition_by: tuple[str, ...], values: Collection[Any]
) -> set[str]:
    return {
        f"{partition_by[0]}={NULL_PARTITION if value is None else value}"
        for value in values
    }


def json_write(df: DataFrame) -> TableWrite:
    """Build a full overwrite at the table's fixed path as UTF-8 JSON Lines, omitting null fields."""
    return TableWrite(df, "json", fixed_path=True)


def partitioned_write(
    df: DataFrame, column: str, replaces: Collection[Any] | None = None
) -> TableWrite:
    """Build a Parquet write partitioned by `column`.

    There is no shuffle, so each task writes one file per partition value it holds. That is fine for
    weeks and months. For a column with thousands of distinct values, rebalance on it first.
    """
    return TableWrite(df, "parquet", (column,), replaces)
