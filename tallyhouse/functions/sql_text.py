"""Quoting helpers for Spark SQL identifiers and literals."""


def quoted_name(name: str) -> str:
    """Quote an identifier with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Escape and quote ``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
