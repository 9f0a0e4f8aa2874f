"""Supported descriptor types and the SQL expressions that parse raw strings into them.

Spark's casts are too permissive for source data (``1e3``, ``NaN``, ``2024-1-5 noon``), so each
value is first validated against its type's pattern. Leading and trailing spaces are ignored.
Invalid non-null values are *unparseable* and become null; they never fail a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from vaultloom.functions.sql import literal
from vaultloom.functions.times import utc_day, from_utc_ntz, utc_midnight

SPARK_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "BOOL": BooleanType(),
}

# Accepted string formats for each type.
_TYPE_PATTERNS = {
    "INTEGER": r"[+-]?\d+",
    "FLOAT": r"[+-]?\d+(\.\d+)?",
    "NUMERIC": r"[+-]?\d+(\.\d+)?",
    "DATE": r"(?!0000)\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"(?!0000)\d{4}(-\d\d(-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?)?)?",
    "BOOL": r"(?i:true|false)",
}


def parse(expr: str, declared_type: str) -> str:
    """Parse a string as the declared type. Partial timestamps resolve to the period start in UTC."""
    if declared_type == "STRING":
        return expr
    normalized = f"trim({expr})"
    if declared_type == "TIMESTAMP":
        normalized = f"concat({normalized}, substr('0000-01-01 00:00:00', length({normalized}) + 1), 'Z')"
    pattern = literal(rf"\A *{_TYPE_PATTERNS[declared_type]} *\z")
    return f"IF({expr} RLIKE {pattern}, {_try_cast(normalized, declared_type)}, NULL)"


def convert(expr: str, source_type: DataType, declared_type: str) -> str:
    """Convert an expression of any Spark type to the declared type, parsing it if it is a string."""
    if source_type == SPARK_TYPES[declared_type]:
        return expr
    match source_type, declared_type:
        case StringType(), _:
            return parse(expr, declared_type)
        case TimestampNTZType(), "TIMESTAMP":
            return from_utc_ntz(expr)
        case DateType(), "TIMESTAMP":
            return utc_midnight(expr)
        case TimestampType(), "DATE":
            return utc_day(expr)
    return _try_cast(expr, declared_type)


def is_unparseable(expr: str, declared_type: str) -> str:
    """Build a predicate matching non-null strings that cannot be parsed as the declared type."""
    return f"({expr} IS NOT NULL AND {parse(expr, declared_type)} IS NULL)"


def _try_cast(expr: str, declared_type: str) -> str:
    return f"try_cast({expr} AS {SPARK_TYPES[declared_type].simpleString()})"
