"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The files in `sql/` are concise specifications, and the tests validate the Spark queries against them.
In each file, `{name}` expands to the query in `name.sql`; `_MACROS` defines how cells are parsed.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# Null markers and months are duplicated on purpose, so tests catch errors in the library's lists.
_NULL_MARKERS = """[
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
]"""
_MONTHS = """[
    'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Setiembre',
    'Octubre', 'Noviembre', 'Diciembre'
]"""
_IS_PRESENT_SQL = f"coalesce(NOT list_contains({_NULL_MARKERS}, $1), false)"
_OPTIONAL_WHITESPACE_REGEX = r"[ \t\n\x0B\f\r]*"
_DECIMAL_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PARSE_DOUBLE_SQL = f"try_cast(regexp_extract($1, '^{_OPTIONAL_WHITESPACE_REGEX}({_DECIMAL_REGEX}){_OPTIONAL_WHITESPACE_REGEX}$', 1) AS DOUBLE)"
_UNICODE_SPACE_REGEX = r"[\p{Z}\t-\r\x{85}]"

_MACROS = {
    "present": _IS_PRESENT_SQL,
    "text": f"CASE WHEN {_IS_PRESENT_SQL} THEN $1 END",
    "label": f"CASE WHEN {_IS_PRESENT_SQL} THEN $1 ELSE '0' END",
    "number": f"CASE WHEN isfinite({_PARSE_DOUBLE_SQL}) THEN {_PARSE_DOUBLE_SQL} END",
    "measure": f"CASE WHEN isfinite({_PARSE_DOUBLE_SQL}) THEN {_PARSE_DOUBLE_SQL} ELSE 0 END",
    "whole_year": f"CASE WHEN {_PARSE_DOUBLE_SQL} >= 1 THEN try_cast(trunc({_PARSE_DOUBLE_SQL}) AS BIGINT) END",
    "bare_percent": f"regexp_replace(replace($1, '%', ''), '^{_UNICODE_SPACE_REGEX}+|{_UNICODE_SPACE_REGEX}+$', '', 'g')",
    "month_number": f"coalesce(list_position({_MONTHS}, $1), 13)",
    "folded": f"trim(regexp_replace(lower(strip_accents($1)), '{_UNICODE_SPACE_REGEX}+', ' ', 'g'), ' ')",
    "choices": "CASE WHEN NOT starts_with($1, 'Otro:') THEN list_sort(list_distinct("
    f"[trim(p, ' ') FOR p IN split($1, ',') IF NOT list_contains({_NULL_MARKERS}, trim(p, ' '))]"
    ")) ELSE [] END",
    "rate": "CASE WHEN $2 > 0 THEN round_even($1 / $2 * 100 * 10, 0) / 10 ELSE 0 END",
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)(?:, (\w+))?\)")


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_sql(name: str) -> str:
    """Load the named query and expand it into a single statement over the raw tables."""
    return expand_sql((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Expand the macros in `sql` and inline referenced queries as subqueries."""

    def expand_macro(match: re.Match) -> str:
        return _MACROS[match[1]].replace("$1", match[2]).replace("$2", match[3] or "")

    expanded_sql = _MACRO_PATTERN.sub(expand_macro, sql)
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", expanded_sql
    )
