"""Strict CSV parsing expressions.

Spark's CSV parser silently accepts a line truncated inside its last quoted field. Loads must
detect truncated lines, so lines are split here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Match a quoted field (inner quotes doubled) or an unquoted one. Possessive to avoid backtracking.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,]*+)'


def strip_carriage_return(line: str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field is malformed."""
    return expr(rf"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
                THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),')
        END""")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field; null if text follows a closing quote."""
    is_unclosed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )
    return when(is_unclosed, True).when(
        line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z"), False
    )


def parse_field(field: str) -> Column:
    """Unquote a field without trimming it. Empty fields become null, quoted or not."""
    return expr(_build_unquote_sql(field))


def parse_fields(fields: str) -> Column:
    """Parse each element of an array of fields, as in ``parse_field``."""
    return expr(f"transform({fields}, field -> {_build_unquote_sql('field')})")


def _build_unquote_sql(field: str) -> str:
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"')
            THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""
