"""Default settings and output helpers for the predefined queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storepulse.storage.scratch import new_scratch_path
from storepulse.storage.table_set import TableSet, TableWrite

# Export date of the source tables (a Monday).
EXPORT_DATE = date(2026, 11, 9)

# Models are trained on leads created before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2026, 7, 1)


def resolve_output_tables(spark: SparkSession, output: str | None) -> TableSet:
    """Return the table set at `output`, defaulting to an empty one in a new scratch directory."""
    return TableSet(spark, output or new_scratch_path(spark, "output"))


def publish(table_name: str, table_write: TableWrite, output: str | None) -> DataFrame:
    """Overwrite the table `<output>/<table_name>` and read it back."""
    tables = resolve_output_tables(table_write.rows.sparkSession, output)
    return tables.commit({table_name: replace(table_write, fixed_path=True)}).read(
        table_name
    )
