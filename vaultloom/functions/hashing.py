"""Compute hash keys and hash diffs.

A hash is the lowercase hex MD5 of the values, serialized as strings and joined by a delimiter. Each
type has one canonical format, so a hash is independent of source formatting and of other rows. The
delimiter is not escaped: ``("a|b", "c")`` and ``("a", "b|c")`` collide, as do null and the
string ``None``. :func:`vaultloom.operators.integrity.find_hash_collisions` detects such keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from vaultloom.functions.floats import format_float
from vaultloom.functions.sql import literal, quoted, require_columns, with_columns
from vaultloom.functions.times import to_utc_ntz

# Stored keys depend on these values; changing them invalidates existing hashes.
DELIMITER = "|"
NULL_TOKEN = "None"


def to_hash_input(value: str, data_type: DataType) -> str:
    """Return SQL that converts a value to its canonical string for hashing."""
    match data_type:
        case StringType():
            return value
        case IntegralType() | DateType() | NullType():
            return f"CAST({value} AS STRING)"
        case DoubleType() | FloatType():
            return format_float(f"double({value})")
        case DecimalType(scale=0):
            return f"try_cast({value} AS STRING)"
        case DecimalType():
            return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM try_cast({value} AS STRING)))"
        case BooleanType():
            return f"CASE {value} WHEN TRUE THEN 'True' WHEN FALSE THEN 'False' END"
        case TimestampNTZType():
            # Avoid date_format: it uses the session time zone, which shifts times that fall in a DST gap.
            timestamp_str = f"CAST({value} AS STRING)"
            return f"rpad(IF(contains({timestamp_str}, '.'), {timestamp_str}, {timestamp_str} || '.'), 26, '0')"
        case TimestampType():
            return to_hash_input(to_utc_ntz(value), TimestampNTZType())
        case BinaryType():
            return f"hex({value})"
    raise TypeError(
        f"{value} is of type {data_type.simpleString()}, which has no hash text"
    )


def add_hashes(
    rows: DataFrame,
    hashes: Mapping[str, Sequence[str]],
    *,
    delimiter: str = DELIMITER,
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Add a hash column for each entry in ``hashes``, which maps output names to input columns.

    Entries with no input columns are skipped. Raises an error naming any column missing from ``rows``.
    """
    input_columns = list(
        dict.fromkeys(name for columns in hashes.values() for name in columns)
    )
    require_columns(rows, input_columns)
    schema = rows.schema
    hash_inputs = {
        name: to_hash_input(quoted(name), schema[name].dataType)
        for name in input_columns
    }

    def build_hash_expr(columns: Sequence[str]) -> str:
        parts = ", ".join(
            f"coalesce({hash_inputs[name]}, {literal(null_token)})" for name in columns
        )
        return f"md5(concat_ws({literal(delimiter)}, {parts}))"

    hash_exprs = {
        name: build_hash_expr(columns) for name, columns in hashes.items() if columns
    }
    return with_columns(rows, hash_exprs)


def add_fingerprint(
    rows: DataFrame, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add a row hash of ``columns`` to any DataFrame, defaulting to all columns in schema order."""
    return add_hashes(rows, {name: rows.columns if columns is None else columns})
