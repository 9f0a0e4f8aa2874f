"""Safe quoting of identifiers and literals for Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | bool | date | datetime | None) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.replace(tzinfo=value.tzinfo or UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escaping the brace keeps Spark from substituting ${...} as a variable.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_in(expression: str, values: Iterable) -> str:
    """Build an ``IN`` predicate for ``expression``, or ``FALSE`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "FALSE"


def with_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``rows``."""
    present = set(rows.columns)
    missing = [name for name in dict.fromkeys(names) if name not in present]
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")
