"""SQL quoting helpers for catalog statements that cannot be parameterized."""

from __future__ import annotations

from collections.abc import Mapping


def quote_identifier(*parts: str) -> str:
    """Quote and join ``parts`` into a qualified SQL identifier, such as ``database.table``."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_partition_clause(values: Mapping[str, object]) -> str:
    """Build a ``PARTITION (...)`` clause from a mapping of partition columns to values."""
    terms = (
        f"{quote_identifier(column)} = {quote_literal(str(value))}"
        for column, value in values.items()
    )
    return f"PARTITION ({', '.join(terms)})"
