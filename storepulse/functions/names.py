"""Normalise names for matching regardless of case, accents and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no function for Unicode normalisation, but it ships ICU for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def folded(column: str) -> Column:
    """Strip accents, convert to lowercase, and collapse and trim whitespace.

    This makes one reflection call per row, so deduplicate the names before applying it.
    """
    decomposed = F.expr(f"java_method('{_NORMALIZER}', 'decompose', `{column}`, false)")
    normalised = F.lower(F.regexp_replace(decomposed, r"\p{Mn}+", ""))
    return F.when(
        F.isnotnull(column), F.trim(F.regexp_replace(normalised, r"(?U)\s+", " "))
    )
