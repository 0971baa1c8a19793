"""Parse raw cells as missing values, text, numbers or lists of choices.

The sheets are filled in manually, so cells can contain arbitrary text. Each parser takes a column
name and returns an expression that never fails, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.literals import quoted, quoted_list

# Null markers that spreadsheet and DataFrame tools write to exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Dashboard placeholder for a missing store, rep, month or category.
MISSING_TEXT_DEFAULT = "0"

# A multiple-choice cell with this prefix contains free text instead of choices.
FREE_TEXT_PREFIX = "Otro:"

# Stricter than Spark's cast, which also accepts "5d", "0x1p3", "inf" and "nan".
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_PADDED_WORD_PATTERN = r"(?U)\A\s*+(\S*+)\s*+\z"
_MISSING_TOKENS_SQL = quoted_list(MISSING_TOKENS)


def _cast_string_sql(column: str) -> str:
    return f"CAST(`{column}` AS STRING)"


def _clean_text_sql(cell_sql: str) -> str:
    return f"CASE WHEN {cell_sql} NOT IN ({_MISSING_TOKENS_SQL}) THEN {cell_sql} END"


def _parse_number_sql(cell_sql: str) -> str:
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    finite_sql = f"nanvl(try_cast({cell_sql} AS DOUBLE) % double('Infinity'), NULL)"
    return (
        f"CASE WHEN {cell_sql} RLIKE {quoted(_DECIMAL_PATTERN)} THEN {finite_sql} END"
    )


def is_present(column: str) -> Column:
    """Return true unless the cell is null or one of `MISSING_TOKENS`. Never returns null."""
    return F.expr(
        f"`{column}` IS NOT NULL AND {_cast_string_sql(column)} NOT IN ({_MISSING_TOKENS_SQL})"
    )


def text(column: str) -> Column:
    """Return the cell's text unchanged, or null if it is missing."""
    return F.expr(_clean_text_sql(_cast_string_sql(column)))


def text_or_default(column: str) -> Column:
    """Return the cell's text unchanged, or `MISSING_TEXT_DEFAULT` if it is missing."""
    return F.expr(
        f"coalesce({_clean_text_sql(_cast_string_sql(column))}, {quoted(MISSING_TEXT_DEFAULT)})"
    )


def number(column: str) -> Column:
    """Parse the cell as a finite double, or null if invalid (e.g. `1,5`, `85%` or `8 ha`)."""
    return F.expr(_parse_number_sql(_cast_string_sql(column)))


def number_or_zero(column: str) -> Column:
    """Parse the cell as a finite double, defaulting to 0."""
    return F.expr(f"coalesce({_parse_number_sql(_cast_string_sql(column))}, 0D)")


def percent(column: str) -> Column:
    """Parse a percentage on a 0-100 scale: ` 66.7 % ` becomes 66.7. Invalid values become 0."""
    stripped_sql = f"regexp_extract(replace({_cast_string_sql(column)}, '%'), {quoted(_PADDED_WORD_PATTERN)}, 1)"
    return F.expr(f"coalesce({_parse_number_sql(stripped_sql)}, 0D)")


def year(column: str) -> Column:
    """Parse a year, truncating any fraction (`2026.0` becomes 2026). Null if invalid or below 1."""
    value_sql = f"try_cast({_cast_string_sql(column)} AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {_cast_string_sql(column)} RLIKE {quoted(_DECIMAL_PATTERN)}"
        f" AND {value_sql} >= 1 AND {value_sql} < power(2, 63) THEN try_cast({value_sql} AS BIGINT) END"
    )


def choices(column: str) -> Column:
    """Split a multiple-choice cell into distinct choices. Empty for missing cells and free text."""
    cell_sql = _cast_string_sql(column)
    choices_sql = f"transform(split({cell_sql}, ','), piece -> trim(piece))"
    return F.expr(
        f"CASE WHEN NOT startswith({cell_sql}, {quoted(FREE_TEXT_PREFIX)})"
        f" THEN array_distinct(filter({choices_sql}, piece -> piece NOT IN ({_MISSING_TOKENS_SQL})))"
        " ELSE array() END"
    )


def pushdown_barrier(*exprs: Column) -> Column:
    """Project the aliased `exprs` so that downstream filters don't re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    would parse a cell once per predicate. A generator blocks this predicate pushdown.
    """
    return F.inline(F.array(F.struct(*exprs)))
