"""Month names and their sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.literals import quoted

# Month names as spelled in the results sheet, in calendar order.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Setiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# An unrecognised value sorts after December, so it counts as a store's latest month.
UNKNOWN_MONTH = 13


def month_number(column: str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return 1 to 12 for an exact match in the twelve `names`, otherwise `UNKNOWN_MONTH`."""
    if len(names) != len(MONTH_NAMES):
        raise ValueError(f"expected twelve month names, got {len(names)}")
    cases = " ".join(
        f"WHEN {quoted(name)} THEN {n}" for n, name in enumerate(names, start=1)
    )
    return F.expr(f"CASE `{column}` {cases} ELSE {UNKNOWN_MONTH} END")
