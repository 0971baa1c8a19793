"""Publish a table's current files at a stable path for readers that don't use this library."""

from __future__ import annotations

import json
from dataclasses import dataclass

from storepulse.storage.paths import Folder, literal_path

VERSIONS = "_versions"

_VERSION_MARKER_PREFIX = "_version-"


def version_folder(table: str, version_id: str) -> str:
    """Return the folder where a version's files are staged, and archived once superseded."""
    return f"{VERSIONS}/{table}/version={version_id}"


@dataclass(frozen=True)
class PublishedFolder:
    """The folder `<root>/<table>`, which holds one fully written version at a time.

    Versions are swapped using only renames. A hidden marker file moves with the data and records
    its version ID and file list, so the next swap can complete an interrupted one. Whole folders
    are renamed unless they contain unmanaged files, which are left in place.
    """

    root: Folder
    table: str

    def label(self, version_id: str) -> None:
        """Write the marker file that lists a version's files."""
        folder = version_folder(self.table, version_id)
        self.root.create_text(
            f"{folder}/{_VERSION_MARKER_PREFIX}{version_id}",
            json.dumps(self._names(folder)),
        )

    def places(self, version_id: str) -> list[str]:
        """Return the folders holding a version's files: one, unless a swap was interrupted."""
        folder = version_folder(self.table, version_id)
        if not self.root.has(f"{self.table}/{_VERSION_MARKER_PREFIX}{version_id}"):
            return [folder]
        return [self.table, folder] if self._names(folder) else [self.table]

    def show(self, version_id: str | None) -> None:
        """Archive the published version and publish `version_id`. Pass None to only unpublish."""
        for marker in self.root.names(
            f"{literal_path(self.table)}/{_VERSION_MARKER_PREFIX}*"
        ):
            if (
                published_id := marker.removeprefix(_VERSION_MARKER_PREFIX)
            ) != version_id:
                files_then_marker = self._label_and_files(published_id)[::-1]
                self._move(
                    files_then_marker,
                    self.table,
                    version_folder(self.table, published_id),
                )
        if version_id:
            marker_then_files = self._label_and_files(version_id)
            self._move(
                marker_then_files, version_folder(self.table, version_id), self.table
            )

    def _move(self, names: list[str], source: str, target: str) -> None:
        source_names = set(self._names(source))
        if source_names <= set(names) and not self.root.has(target):
            self.root.rename(source, target)
            return
        self.root.create_folder(target)
        for name in filter(source_names.__contains__, names):
            self.root.rename(f"{source}/{name}", f"{target}/{name}")

    def _names(self, folder: str) -> list[str]:
        return self.root.names(f"{literal_path(folder)}/*")

    def _label_and_files(self, version_id: str) -> list[str]:
        marker = f"{_VERSION_MARKER_PREFIX}{version_id}"
        return [
            marker,
            *json.loads(self.root.read_text(f"{self.places(version_id)[0]}/{marker}")),
        ]
