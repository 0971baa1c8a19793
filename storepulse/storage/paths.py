"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hadoop can't build the checksum path for a local file whose name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def literal_path(path: str) -> str:
    """Escape glob metacharacters in `path` so that readers treat it literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", str(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of a file or a folder's part files, with its `file` and split `offset`.

    Spark skips hidden files even when given their exact path, and may parse a colon as a URI
    scheme separator. Such files are read through a Hadoop ViewFs mount under a safe alias, so
    nothing is copied or renamed.
    """
    name = str(path).rstrip("/").rpartition("/")[2]
    reader = spark.read.options(**_NO_CHECKSUM_OPTIONS)
    file_col = F.col("_metadata.file_path")
    if name.startswith(("_", ".")) or name.endswith("._COPYING_") or ":" in name:
        # Keep the extension, since it determines the compression codec.
        alias = "file" + "".join(re.findall(r"\.[A-Za-z0-9]+$", name))
        reader.option(
            f"fs.viewfs.mounttable.shown.link./{alias}", Folder(spark, path).uri
        )
        reader.option("fs.viewfs.impl.disable.cache", "true")
        path, file_col = f"viewfs://shown/{alias}", F.lit(str(path))
    lines_df = reader.text(literal_path(path), lineSep="\n")
    return lines_df.select(file_col, "_metadata.file_block_start", "value").toDF(
        "file", "offset", "line"
    )


class Folder:
    """A folder on a local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def mounted_at(self) -> str | None:
        """The local file system path, or None on HDFS or an object store."""
        uri = self._files.makeQualified(self._at(".")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def modification_times(self) -> dict[str, int]:
        """Return each entry's modification time in epoch milliseconds, keyed and sorted by name."""
        statuses = self._files.listStatus(self._hadoop_path(self.path))
        return dict(
            sorted(
                (status.getPath().getName(), status.getModificationTime())
                for status in statuses
            )
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """List the base names that match a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last base name in sort order that matches a glob, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        glob = self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
        return self._files.globStatus(glob) or []

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a folder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def create_folder(self, name: str) -> None:
        """Create a folder if it doesn't exist."""
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. It must not already exist."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Like `create_text`, but for binary content."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.has(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"{self.path}/{target}")
