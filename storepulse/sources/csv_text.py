"""Column expressions for parsing CSV text stored in a DataFrame column.

Spark's CSV reader works on paths, with one encoding and one column order per scan, and `from_csv`
takes a single record. Neither detects a file truncated inside a quoted field. These regular
expressions parse each value inside the JVM, using the following rules:

- Commas delimit fields; LF or CRLF terminates records; empty lines are skipped.
- A field that starts with a quote may contain commas, line breaks and `""` as an escaped quote.
- Any other quote, a backslash, a lone CR and any text after a closing quote are literal.

The quantifiers don't backtrack, so matching takes linear time and constant stack space. Repeated
character classes use atomic groups, `(?>[^x]+)`, which are faster in Java than the equivalent
`[^x]++`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.literals import quoted

_INSIDE_QUOTES = r'(?:(?>[^"]+)|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?>[^,\r\n]*)(?:\r(?!\n)(?>[^,\r\n]*))*+'
_NOT_EMPTY = r"(?!\r?\n|\z)"
# Matches a mid-field quote or a complete quoted section, which is enough to find record boundaries.
_QUOTING = rf'(?<=[^,\n])"|"{_INSIDE_QUOTES}"'
_RECORD = rf'(?:(?>[^"\r\n]+)|\r(?!\n)|{_QUOTING})++'
_EMPTY_LINES = r"(?:\r?\n)*+"
_RECORD_END = rf"(?:\r?\n|\z){_EMPTY_LINES}"
_QUOTED_AND_REST = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'

BYTE_ORDER_MARK = "X'EFBBBF'"


def charset(content: str) -> Column:
    """Detect the encoding: `utf-8`, `utf-8-bom`, or `latin-1` if the bytes aren't valid UTF-8."""
    return F.expr(
        f"CASE WHEN NOT is_valid_utf8(CAST({content} AS STRING)) THEN 'latin-1'"
        f" WHEN startswith({content}, {BYTE_ORDER_MARK}) THEN 'utf-8-bom' ELSE 'utf-8' END"
    )


def decoded(content: str) -> Column:
    """Decode the bytes using their detected `charset`, stripping the byte order mark."""
    return F.expr(
        f"CASE WHEN NOT is_valid_utf8(CAST({content} AS STRING))"
        f" THEN decode({content}, 'ISO-8859-1')"
        f" WHEN startswith({content}, {BYTE_ORDER_MARK})"
        f" THEN CAST(substring({content}, 4) AS STRING) ELSE CAST({content} AS STRING) END"
    )


def first_record(text: str) -> Column:
    """Extract the first record, or an empty string if there is none."""
    return F.regexp_extract(text, rf"\A{_EMPTY_LINES}({_RECORD})", 1)


def records(text: str) -> Column:
    """Split well-formed CSV text into an array of unparsed records."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def record_count(text: str) -> Column:
    """Count the records in well-formed CSV text, including the header."""
    return F.regexp_count(text, F.lit(_RECORD))


def blocks(text: str, size: int) -> Column:
    """Split well-formed CSV text into chunks of up to `size` complete records."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_RECORD}{_EMPTY_LINES}){{1,{size}}}+"), 0
    )


def fields(record: str) -> Column:
    """Parse one record into an array of unquoted fields.

    Regex matching is slower than substring search, so it is used only as a fallback. A record with
    no quotes, or with exactly one pair around each field and no others, is split on the delimiter.
    """
    quoted_pattern = quoted(_QUOTED_AND_REST)
    unescaped = (
        f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')"""
        f" || regexp_extract(field, {quoted_pattern}, 2)"
    )
    unquoted = (
        """CASE WHEN NOT startswith(field, '"') THEN field"""
        f""" WHEN contains({_strip_outer_bytes("field")}, '"') THEN {unescaped} ELSE {_strip_outer_bytes("field")} END"""
    )
    raw_fields = f"regexp_extract_all({record} || ',', {quoted(f'({_FIELD}),')}, 1)"
    is_all_quoted = (
        f"""startswith({record}, '"') AND endswith({record}, '"') AND {record} != '"' AND"""
        f""" NOT contains(replace({_strip_outer_bytes(record)}, '","'), '"')"""
    )
    return F.expr(
        f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')"""
        f""" WHEN {is_all_quoted} THEN split({_strip_outer_bytes(record)}, '","')"""
        f" ELSE transform({raw_fields}, field -> {unquoted}) END"
    )


def _strip_outer_bytes(text: str) -> str:
    """Build SQL that removes the first and last byte of `text`."""
    return f"string(substring(binary({text}), 2, octet_length({text}) - 2))"


def is_well_formed(text: str, max_fields: str) -> Column:
    """Check that `text` has a record, no unclosed quotes and no record exceeding `max_fields`."""
    pattern_prefix = rf"\A{_EMPTY_LINES}(?:{_NOT_EMPTY}{_FIELD}(?:,{_FIELD}){{0,"
    pattern_suffix = rf"}}+{_RECORD_END})++\z"
    pattern = (
        f"concat({quoted(pattern_prefix)}, {max_fields} - 1, {quoted(pattern_suffix)})"
    )
    return F.expr(f"{text} RLIKE {pattern}")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary ends inside a quoted field."""
    return ~text.rlike(rf'\A(?:(?>[^"]+)|{_QUOTING})*+\z')
