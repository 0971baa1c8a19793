"""Skew-tolerant window functions over ordered groups of any size.

A Spark window processes each group in a single task. That is the best plan for typical groups, but
not for skewed ones, such as all red alerts or one rep with a third of the records. Skewed groups
are range-partitioned into slices. The window is evaluated per slice and then adjusted with partial
aggregates from the preceding or following slices, which take only one small row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.operators.skew import HotKeys, get_target_partitions
from storepulse.storage.scratch import materialize

_SLICE = "group_slice"
_UNSLICED = -1
# Slices are hash-partitioned, so using several per task evens out the load despite collisions.
_SLICES_PER_TASK = 4

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`. Each window method adds one column.

    Values are SQL expressions over the input columns and any previously added ones. `order` should
    be unique within a group; collapse exact duplicates into counts first and expand them afterwards.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect hot keys and slice their groups. If `keys` is empty, all rows form one group.

        Group sizes are estimated from `rows`. Pass `sized_by` to use another DataFrame that is
        cheaper to read and has at least as many rows for each key.
        """
        hot_keys = HotKeys.find(rows if sized_by is None else sized_by, keys)
        if hot_keys:
            num_slices = _SLICES_PER_TASK * get_target_partitions(rows.sparkSession)
            partitioned_df = rows.filter(hot_keys.holds(keys)).repartitionByRange(
                num_slices, *keys, *order
            )
            # Range bounds are sampled, so materialize to give all downstream reads the same slices.
            sliced_df = materialize(
                partitioned_df.withColumn(_SLICE, F.spark_partition_id())
            )
            unsliced_df = rows.filter(~hot_keys.holds(keys)).withColumn(
                _SLICE, F.lit(_UNSLICED)
            )
            rows = unsliced_df.unionByName(sliced_df)
        return cls(rows, tuple(keys), tuple(order), bool(hot_keys))

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self.rows.drop(_SLICE) if self.is_sliced else self.rows

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add the 1-based row number within each group, as a bigint."""
        return self.running_sum(output_col, "1")

    def running_sum(self, output_col: str, expr: str) -> OrderedGroups:
        """Add the cumulative sum of a non-null `expr`, including the current row."""
        return self._add(
            output_col,
            local=F.sum(F.expr(expr)).over(
                self._window().rowsBetween(*_CUMULATIVE_FRAME)
            ),
            summary=f"sum({expr})",
            carry=lambda window: F.sum("summary").over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combined="in_slice + coalesce(carry, 0)",
        )

    def running_max(self, output_col: str, expr: str) -> OrderedGroups:
        """Add the cumulative maximum of `expr`, including the current row and ignoring nulls."""
        return self._add(
            output_col,
            local=F.max(F.expr(expr)).over(
                self._window().rowsBetween(*_CUMULATIVE_FRAME)
            ),
            summary=f"max({expr})",
            carry=lambda window: F.max("summary").over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combined="greatest(in_slice, carry)",
        )

    def total(self, output_col: str, expr: str) -> OrderedGroups:
        """Add the sum of `expr` over the whole group."""
        return self._add(
            output_col,
            local=F.sum(F.expr(expr)).over(
                self._window().rowsBetween(*_UNBOUNDED_FRAME)
            ),
            summary=f"sum({expr})",
            carry=lambda window: F.sum("summary").over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            combined="coalesce(carry, in_slice)",
        )

    def previous(self, output_col: str, expr: str) -> OrderedGroups:
        """Add the one-row lag of a non-null `expr`. The first row of each group gets null."""
        return self._add(
            output_col,
            local=F.lag(F.expr(expr)).over(self._window()),
            summary=f"max_by({expr}, struct({', '.join(self.order)}))",
            carry=lambda window: F.lag("summary").over(window),
            combined="coalesce(in_slice, carry)",
        )

    def following(self, output_col: str, expr: str) -> OrderedGroups:
        """Add the one-row lead of a non-null `expr`. The last row of each group gets null."""
        return self._add(
            output_col,
            local=F.lead(F.expr(expr)).over(self._window()),
            summary=f"min_by({expr}, struct({', '.join(self.order)}))",
            carry=lambda window: F.lead("summary").over(window),
            combined="coalesce(in_slice, carry)",
        )

    def _window(self) -> WindowSpec:
        partition_cols = (*self.keys, _SLICE) if self.is_sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _add(
        self,
        output_col: str,
        local: Column,
        summary: str,
        carry: Callable[[WindowSpec], Column],
        combined: str,
    ) -> OrderedGroups:
        """Add a column that combines the per-slice result with the carry-over from other slices."""
        if not self.is_sliced:
            return replace(self, rows=self.rows.withColumn(output_col, local))
        # Using a struct as the join key makes the join null-safe.
        slice_id = F.struct(*self.keys, _SLICE).alias("slice_id")
        summary_df = (
            self.rows.filter(f"{_SLICE} != {_UNSLICED}")
            .groupBy(*self.keys, _SLICE)
            .agg(F.expr(summary).alias("summary"))
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        # At most one row per slice plus one per hot key, regardless of data size.
        # Materialize so the upstream plan does not appear twice in the next step's plan.
        carry_df = materialize(
            summary_df.select(slice_id, carry(cross_slice_window).alias("carry"))
        )
        result_df = (
            self.rows.select("*", slice_id, local.alias("in_slice"))
            .join(F.broadcast(carry_df), "slice_id", "left")
            .select(*self.rows.columns, F.expr(combined).alias(output_col))
        )
        return replace(self, rows=result_df)
