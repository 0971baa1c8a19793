"""Convert Python values to Spark literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping `$` so that Spark doesn't expand `${...}`."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(quoted, values))


def nested_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal with the given `schema`."""
    return F.from_json(F.lit(json.dumps(value)), schema)
