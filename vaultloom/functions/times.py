"""SQL expressions for UTC date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SECONDS_PER_DAY = 86_400


def floor_div(dividend: str, divisor: int) -> str:
    """Build an integer division that rounds towards negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) DIV {divisor})"


def period_number(timestamp: str, seconds: int) -> str:
    """Return the index of the epoch-aligned window of length ``seconds`` containing a timestamp."""
    return floor_div(f"unix_micros({timestamp})", seconds * 1_000_000)


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return (
        f"date_from_unix_date(CAST({period_number(timestamp, SECONDS_PER_DAY)} AS INT))"
    )


def utc_midnight(date: str) -> str:
    """Convert a date to a timestamp at the start of that day in UTC."""
    return f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L)"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"({_EPOCH_NTZ} + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def from_utc_ntz(timestamp_ntz: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    elapsed = f"CAST({timestamp_ntz} - {_EPOCH_NTZ} AS INTERVAL SECOND)"
    return f"timestamp_seconds(CAST({elapsed} AS DECIMAL(20, 6)))"
