"""Operators for multi-active satellites, where a key has multiple active rows at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import quoted
from vaultloom.functions.times import utc_day
from vaultloom.model import Table
from vaultloom.operators.ranking import first_per_key

# Start positions of two 60-bit slices of a hash diff. Their sums form an order-independent set digest.
_DIGEST_PARTS = {"_low": 1, "_high": 17}


def find_new_members(
    rows: DataFrame, stored_df: DataFrame, satellite: Table, member_column: str
) -> DataFrame:
    """Return rows not yet in the satellite, deduplicated by key, load time and ``member_column``."""
    member_keys = [satellite.key, satellite.load_time, member_column]
    incoming_df = first_per_key(rows, member_keys, greatest=[satellite.hash_diff])
    return incoming_df.join(stored_df.select(member_keys), member_keys, "left_anti")


def deduplicate_daily_members(rows: DataFrame, satellite: Table) -> DataFrame:
    """Return the earliest row for each key, UTC ``load_date`` and hash diff."""
    dated_df = rows.selectExpr(
        "*", f"{utc_day(quoted(satellite.load_time))} AS load_date"
    )
    member_keys = [satellite.key, "load_date", satellite.hash_diff]
    return first_per_key(
        dated_df, member_keys, least=[satellite.load_time, *satellite.attributes]
    )


def find_changed_sets(members_df: DataFrame, satellite: Table) -> DataFrame:
    """Return the sets from :func:`deduplicate_daily_members` that changed since the key's previous load date.

    Adds ``member_no``, in hash diff order, and ``set_size``. To avoid collecting a whole set in one
    task, members are split into 256 buckets by hash prefix and aggregated per bucket. Only those
    aggregates are combined to compare dates and compute each bucket's row number offset.
    ``members_df`` is read twice.
    """
    key = quoted(satellite.key)
    hash_diff = quoted(satellite.hash_diff)
    members_df = members_df.selectExpr("*", f"left({hash_diff}, 2) AS _range")
    bucket_keys = [satellite.key, "load_date", "_range"]
    digest_sums = (
        F.expr(
            f"sum(CAST(conv(substr({hash_diff}, {start}, 15), 16, 10) AS DECIMAL(28, 0)))"
        ).alias(name)
        for name, start in _DIGEST_PARTS.items()
    )
    set_window = f"PARTITION BY {key}, load_date"
    digest_sql = ", ".join(
        f"sum({name}) OVER ({set_window})" for name in ("_members", *_DIGEST_PARTS)
    )
    prior_days_window = f"PARTITION BY {key} ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    changed_buckets_df = (
        members_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_members"), *digest_sums)
        .repartition(satellite.key)
        .selectExpr(
            *map(quoted, bucket_keys),
            f"sum(_members) OVER ({set_window} ORDER BY _range) - _members AS _members_before",
            f"sum(_members) OVER ({set_window}) AS set_size",
            f"struct({digest_sql}) AS _digest",
        )
        .selectExpr(
            "*", f"last(_digest) OVER ({prior_days_window}) <=> _digest AS _unchanged"
        )
        .where("NOT _unchanged")
    )
    bucket_window = f"PARTITION BY {key}, load_date, _range ORDER BY {hash_diff}"
    return (
        members_df.join(changed_buckets_df, bucket_keys)
        .selectExpr(
            "*", f"_members_before + row_number() OVER ({bucket_window}) AS member_no"
        )
        .drop("_range", "_members_before", "_digest", "_unchanged")
    )
