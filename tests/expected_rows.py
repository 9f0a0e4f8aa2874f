"""Compare a job's output with the result of its reference SQL query in DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows like {unexpected[:2]}; {len(missing)} missing like {missing[:2]}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    tz_naive_types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, tz_naive_types)))


def _to_row_multiset(table: pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to twelve significant digits."""
    columns = (
        [
            f"{value:.12g}" if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))
