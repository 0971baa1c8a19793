"""Helpers for comparing results regardless of row order and running the reference SQL."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from storepulse.plans.plain_sql import load_sql
from tests.support.made_up import SCHEMAS, make_arrow_table


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in records(df)]


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        # Round because floating-point sums depend on summation order.
        return round(float(f"{value:.11g}"), 11)
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value, records(rows) if isinstance(rows, DataFrame) else rows
            )
        )
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).items())[:3]
    missing = list((expected_counts - actual_counts).items())[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nabsent: {missing}"


def run_sql(sql: str, data_dir: str, tables=SCHEMAS) -> list[dict]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_reference_query(query_name: str, tables: dict[str, list[dict]]) -> list[dict]:
    """Run a query's reference SQL in DuckDB against in-memory tables."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table, rows in tables.items():
            connection.from_arrow(make_arrow_table(table, rows)).create(table)
        return connection.sql(load_sql(query_name)).to_arrow_table().to_pylist()
