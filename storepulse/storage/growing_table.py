"""Append-only tables partitioned by time."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from storepulse.storage.table_set import TableSet, TableWrite, partitioned_write

# Each batch adds a folder to every partition it writes. Partitions are compacted at this limit.
MAX_FOLDERS_PER_PARTITION = 16


@dataclass(frozen=True)
class TimePartitionedTable:
    """An append-only table in a `TableSet`, partitioned by the time column `period`.

    A batch reads only the specified partitions and writes only its own rows, so its cost doesn't
    grow with the table's history.
    """

    tables: TableSet
    name: str
    period: str

    def unseen(self, rows: DataFrame, periods: Collection[Any]) -> DataFrame:
        """Return distinct `rows` not yet stored. They must be in `periods` and have no nulls."""
        if self.name not in self.tables:
            return rows.distinct()
        return rows.distinct().join(
            self.tables.read(self.name, periods), rows.columns, "left_anti"
        )

    def together_with(self, rows: DataFrame, periods: Collection[Any]) -> DataFrame:
        """Union `rows` with the existing rows in `periods`, filling missing columns with null."""
        if self.name not in self.tables:
            return rows
        return rows.unionByName(
            self.tables.read(self.name, periods), allowMissingColumns=True
        )

    def add(self, rows: DataFrame, periods: Collection[Any]) -> TableWrite:
        """Build a write that appends `rows`, which must all fall within `periods`."""
        if self.name in self.tables and any(
            len(self.tables.folders(self.name, [period])) >= MAX_FOLDERS_PER_PARTITION
            for period in periods
        ):
            return partitioned_write(
                self.together_with(rows, periods), self.period, periods
            )
        return replace(partitioned_write(rows, self.period), appends=True)
