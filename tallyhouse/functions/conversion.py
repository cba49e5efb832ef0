"""Rules for validating staged strings and casting them to warehouse types.

Spark's built-in casts are too permissive for bank data: they accept ``1e3`` as money, ``2024`` as a
date and ``yes`` as true. Strings are therefore matched against a strict pattern before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, when

from tallyhouse.schema import DATE, BOOLEAN, MONEY, TIMESTAMP, Entity, Field

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_PATTERNS = {
    MONEY: NUMBER_PATTERN,
    DATE: _DATE_PATTERN,
    TIMESTAMP: rf"{_DATE_PATTERN}([T ]{_TIME_OF_DAY_PATTERN})?",
}
_INVALID_VALUE_REASONS = {MONEY: "bad_number", DATE: "bad_date", TIMESTAMP: "bad_date"}


def cast_columns(entity: Entity, *column_names: str) -> list[Column]:
    """Cast the given staged columns (all by default) to their target types, in schema order.

    Malformed amounts, dates and timestamps become null. Amounts are rounded half away from zero to
    cents. Booleans are true only for an unpadded, case-insensitive ``true``. Strings are unchanged.
    """
    return [
        expr(f"{_build_cast_sql(field)} AS {field.name}")
        for field in entity.fields
        if not column_names or field.name in column_names
    ]


def is_valid_row(entity: Entity) -> Column:
    """Check that every value in a staged row is valid for its target column. Nulls are valid."""
    return expr(" AND ".join(map(_build_validation_sql, entity.fields)))


def is_valid_converted_row(entity: Entity, raw_struct: str) -> Column:
    """Like ``is_valid_row``, for a converted row whose staged values are in ``raw_struct``."""
    conditions = [
        (
            f"({raw_struct}.{field.name} IS NULL OR {field.name} IS NOT NULL)"
            if field.type in _PATTERNS
            else _build_validation_sql(field)
        )
        for field in entity.fields
    ]
    return expr(" AND ".join(conditions))


def rejection_reason(entity: Entity) -> Column:
    """Return a staged row's rejection reason (``null_key`` or ``bad_value``), or null if valid."""
    return when(isnull(entity.key), "null_key").when(~is_valid_row(entity), "bad_value")


def invalid_value_details(entity: Entity) -> Column:
    """Return an array with one (``column_name``, ``bad_value``, ``reason``) per invalid value."""
    errors_sql = ", ".join(
        f"IF({_build_validation_sql(field)}, NULL, named_struct("
        f"'column_name', '{field.name}', 'bad_value', {field.name}, "
        f"'reason', '{_INVALID_VALUE_REASONS.get(field.type, 'too_long')}'))"
        for field in entity.fields
    )
    return expr(f"array_compact(array({errors_sql}))")


def _build_cast_sql(field: Field) -> str:
    if field.type == BOOLEAN:
        return rf"coalesce({field.name} RLIKE r'(?i)\Atrue\z', false)"
    if field.type in _PATTERNS:
        well_formed = rf"{field.name} RLIKE r'\A *{_PATTERNS[field.type]} *\z'"
        cast_sql = f"try_cast(trim({field.name}) AS {field.type.simpleString()})"
        return f"IF({well_formed}, {cast_sql}, NULL)"
    return field.name


def _build_validation_sql(field: Field) -> str:
    if field.type in _PATTERNS:
        return f"({field.name} IS NULL OR {_build_cast_sql(field)} IS NOT NULL)"
    if field.max_length is not None:
        return f"({field.name} IS NULL OR length({field.name}) <= {field.max_length})"
    return "true"
