"""Normalise phone numbers and email addresses for matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import cells


def phone(column: str) -> Column:
    """Return the cell's digits, or null if it is missing or an all-zero placeholder."""
    is_valid = cells.is_present(column) & F.col(column).rlike("[1-9]")
    return F.when(is_valid, F.regexp_replace(column, "[^0-9]+", ""))


def email(column: str) -> Column:
    """Trim the address and lowercase its ASCII letters. Return null if it has no `@`."""
    normalised = F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)
    return F.when(F.col(column).contains("@"), normalised)
