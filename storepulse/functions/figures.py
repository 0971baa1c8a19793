"""Expressions for sums, rates and rounding.

Alert rules compare rounded metrics, so the last digit decides whether an alert fires. The dashboard
rounds half to even on binary doubles. Spark's `round` rounds half up and `bround` uses the
decimal representation of a double, so neither matches the dashboard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def precise_sum(value: str) -> str:
    """Build SQL for a sum of doubles whose last digit doesn't depend on row order.

    Naively summing 0.1 120 times gives less than 12. Each value is therefore split into a multiple
    of 2 ** -20, which sums exactly, and a remainder whose rounding error is negligible.
    """
    high_part = f"({value} + {2**32}D - {2**32}D)"
    return f"(sum({high_part}) + sum({value} - {high_part}))"


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage to one decimal, or 0 unless `denominator` is positive."""
    return F.expr(
        f"IF({denominator} > 0, rint({numerator} / {denominator} * 100 * 10) / 10, 0D)"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or null unless `denominator` is positive."""
    return F.expr(
        f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"
    )


def round_to_tenth(value: str) -> Column:
    """Round the exact binary value of a SQL expression to one decimal place, half to even."""
    return F.expr(f"coalesce(try_cast({format_one_decimal(value)} AS DOUBLE), {value})")


def format_one_decimal(value: str) -> str:
    """Build SQL that formats `value` with exactly one decimal place."""
    return f"format_number({value}, '0.0')"


def format_rounded(value: str) -> str:
    """Build SQL that formats `value` rounded half to even. Adding zero turns -0 into 0."""
    return f"format_number(rint({value}) + 0D, '0')"


def format_truncated(value: str) -> str:
    """Build SQL that formats `value` truncated to an integer, at any magnitude."""
    return format_rounded(f"({value}) - ({value}) % 1")
