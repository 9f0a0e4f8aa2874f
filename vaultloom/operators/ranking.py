"""Deduplicate rows by selecting the top-ranked row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import identifier_list, quoted

# Offsets that make every value non-negative, and null sentinels that sort after all shifted values.
_TIME_SHIFT, _NO_TIME = 1 << 61, 1 << 62
_NUMBER_SHIFT, _NO_NUMBER = 1 << 31, 9_999_999_999


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    least: Iterable[str] = (),
    greatest: Iterable[str] = (),
) -> DataFrame:
    """Return the first row per key, ordered by ``least`` ascending and then ``greatest`` descending.

    Null sorts as the lowest value. Spark applies a partial ``WindowGroupLimit`` before the
    shuffle, so each input task shuffles only one row per key, even for hot keys.
    """
    order_sql = ", ".join(
        [*map(quoted, least), *(f"{quoted(name)} DESC" for name in greatest)]
    )
    rank_sql = (
        f"row_number() OVER (PARTITION BY {identifier_list(keys)} ORDER BY {order_sql})"
    )
    return rows.selectExpr("*", f"{rank_sql} AS _rank").where("_rank = 1").drop("_rank")


def earliest_with_count(
    rows: DataFrame, keys: Sequence[str], time: str, tiebreak: str, count_alias: str
) -> DataFrame:
    """Return each key's row count and minimum (timestamp ``time``, 32-bit ``tiebreak``) pair, nulls last.

    Both values are packed into a single decimal, so Spark can use a hash aggregate instead of
    the sort aggregate that a struct would require.
    """
    time_sql = f"coalesce(unix_micros({quoted(time)}) + {_TIME_SHIFT}, {_NO_TIME})"
    tiebreak_sql = f"coalesce(int({quoted(tiebreak)}) + {_NUMBER_SHIFT}, {_NO_NUMBER})"
    min_packed = F.expr(
        f"min(CAST({time_sql} AS DECIMAL(19, 0)) * {_NO_NUMBER + 1} + {tiebreak_sql}) AS _first"
    )
    return (
        rows.groupBy(*keys)
        .agg(min_packed, F.count("*").alias(count_alias))
        .selectExpr(
            *map(quoted, keys),
            f"timestamp_micros(nullif(_first DIV {_NO_NUMBER + 1}, {_NO_TIME}) - {_TIME_SHIFT}) AS {quoted(time)}",
            f"int(nullif(bigint(_first % {_NO_NUMBER + 1}), {_NO_NUMBER}) - {_NUMBER_SHIFT}) AS {quoted(tiebreak)}",
            quoted(count_alias),
        )
    )
