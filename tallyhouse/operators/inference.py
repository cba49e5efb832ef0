"""Schema inference from a full scan of a table of string columns.

Unlike Spark's CSV inference, this preserves decimal precision for money, accepts padded numbers
and never converts a value to null.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from tallyhouse.functions.conversion import NUMBER_PATTERN
from tallyhouse.functions.sql_text import quoted_name

_MAX_DECIMAL_DIGITS = 38
_MAX_BIGINT_DIGITS = 18


@dataclass(frozen=True)
class InferredColumn:
    """A column's inferred type and counts. ``value_kind`` is ``number``, ``boolean`` or ``other``."""

    column_name: str
    row_count: int
    null_count: int
    value_kind: str
    stored_type: str

    @property
    def is_exact(self) -> bool:
        """Whether the stored type preserves full precision."""
        return self.stored_type != "double"

    def as_text(self) -> InferredColumn:
        """Return a copy with the stored type set to ``string``."""
        return replace(self, stored_type="string")


def infer_columns(raw_df: DataFrame) -> list[InferredColumn]:
    """Infer the type of each column from all of its values in a single pass."""
    profiles = raw_df.agg(*map(_profile_column, raw_df.columns)).first()
    return [
        InferredColumn(
            name, profile.rows, profile.rows - profile.filled, *_infer_type(profile)
        )
        for name, profile in zip(raw_df.columns, profiles, strict=True)
    ]


def apply_types(raw_df: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """Cast each column to its inferred type."""
    types = {column.column_name: column.stored_type for column in columns}
    return raw_df.withColumns(
        {name: col(quoted_name(name)).cast(types[name]) for name in types}
    )


def _profile_column(name: str) -> Column:
    quoted_column = quoted_name(name)
    is_number = rf"{quoted_column} RLIKE r'\A *{NUMBER_PATTERN} *\z'"
    digits = f"IF({is_number}, btrim({quoted_column}, ' +-'), NULL)"
    return expr(rf"""named_struct(
            'rows', count(*),
            'filled', count({quoted_column}),
            'numbers', bool_and({is_number}),
            'flags', bool_and({quoted_column} RLIKE r'(?i)\A(true|false)\z'),
            'whole_digits', max(length(split_part({digits}, '.', 1))),
            'scale', max(length(split_part({digits}, '.', 2)))
        )""")


def _infer_type(profile: Row) -> tuple[str, str]:
    if profile.flags:
        return "boolean", "boolean"
    if not profile.numbers:
        return "other", "string"
    precision = profile.whole_digits + profile.scale
    if profile.scale == 0 and precision <= _MAX_BIGINT_DIGITS:
        return "number", "bigint"
    if precision <= _MAX_DECIMAL_DIGITS:
        return "number", f"decimal({precision},{profile.scale})"
    return "number", "double"
