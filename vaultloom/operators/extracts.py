"""Compare successive full extracts, treating missing keys as deletes.

A *delivery* is the set of rows that share a timestamp. Rows are first deduplicated by key and
delivery, so no window partition has more rows than there are deliveries, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal, identifier_list, quoted
from vaultloom.model import Run, Table
from vaultloom.operators.history import get_current_versions
from vaultloom.operators.skew import lookup_small
from vaultloom.operators.staging import add_audit_columns
from vaultloom.operators.targets import target_rows, valid_rows


def diff_extracts(
    records: DataFrame,
    deliveries: DataFrame,
    key: str,
    time: str,
    compare_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each delivery's changes, with a ``change_type`` of ``added``, ``removed`` or ``changed``.

    Args:
        records: One row per ``key`` and ``time``.
        deliveries: The ``time`` of every delivery, including those with no records.
        compare_columns: The columns to compare. Those that differ are listed in ``changed_fields``.

    All keys in the first delivery are reported as added and flagged with ``is_first_delivery``.
    """
    time_sql = quoted(time)
    time_window = f"OVER (ORDER BY {time_sql})"
    delivery_times = (
        deliveries.select(time)
        .distinct()
        .selectExpr(
            time_sql,
            f"lag({time_sql}) {time_window} AS _before",
            f"lead({time_sql}) {time_window} AS _after",
        )
    )
    key_window = f"OVER (PARTITION BY {quoted(key)} ORDER BY {time_sql})"
    windowed = lookup_small(records, delivery_times, [time]).selectExpr(
        "*",
        f"lag(struct({identifier_list([time, *compare_columns])})) {key_window} AS _old",
        f"lead({time_sql}) {key_window} AS _seen_next",
    )
    diff_exprs = (
        f"IF({quoted(c)} <=> _old.{quoted(c)}, NULL, {literal(c)})"
        for c in compare_columns
    )
    events_sql = f"""stack(2,
        {time_sql}, CASE WHEN _changed IS NULL THEN 'added' WHEN _changed != '' THEN 'changed' END,
        _changed, _before IS NULL,
        _after, IF(_after <=> _seen_next, NULL, 'removed'), NULL, FALSE)"""
    changed_fields_sql = f"IF(_old.{time_sql} = _before, concat_ws(',', array({', '.join(diff_exprs)})), NULL)"
    return (
        windowed.selectExpr("*", f"{changed_fields_sql} AS _changed")
        .selectExpr(
            quoted(key),
            f"{events_sql} AS ({time_sql}, change_type, changed_fields, is_first_delivery)",
        )
        .where("change_type IS NOT NULL")
    )


def build_status_rows(
    staged: DataFrame, stored: DataFrame, satellite: Table, record_source: str, run: Run
) -> DataFrame:
    """Build status tracking satellite rows for keys that are inserted, deleted or reinserted.

    The satellite has no attributes. Its active keys in ``stored`` act as a baseline delivery at its
    latest load time. Deliveries up to that watermark are already recorded and are skipped.
    """
    key = satellite.key
    time = satellite.load_time
    deliveries = staged.select(time)
    present_keys = valid_rows(staged, satellite).select(key, time).distinct()
    (watermark_micros,) = stored.agg(F.unix_micros(F.max(time))).first()
    if watermark_micros is not None:
        watermark = F.timestamp_micros(F.lit(watermark_micros))
        baseline_keys = get_current_versions(stored, satellite).select(
            key, watermark.alias(time)
        )
        deliveries = deliveries.where(F.col(time) > watermark).union(
            stored.select(F.max(time))
        )
        present_keys = present_keys.where(F.col(time) > watermark).unionByName(
            baseline_keys
        )
    events = diff_extracts(present_keys, deliveries, key, time)
    if watermark_micros is not None:
        events = events.where("NOT is_first_delivery")
    deleted_field = satellite.audit.deleted.column
    audited = add_audit_columns(events, satellite.audit, record_source, run, time)
    is_deleted = F.expr("change_type = 'removed'").cast(deleted_field.dataType)
    return target_rows(audited.withColumn(deleted_field.name, is_deleted), satellite)


def compute_change_rates(
    records: DataFrame, key: str, time: str, attributes: Sequence[str]
) -> DataFrame:
    """Measure how often each attribute changes between consecutive records of a key.

    ``records`` must have one row per ``key`` and ``time``. Returns one row per ``attribute`` with
    ``comparisons``, ``changes``, ``sole_changes`` (no other attribute changed),
    ``keys_changed`` and ``change_rate``.
    """
    window = f"OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(time)})"
    indices = range(len(attributes))
    change_flags = [
        f"int(NOT ({quoted(name)} <=> _old.{quoted(name)}))" for name in attributes
    ]
    counts_per_key = (
        records.selectExpr(
            "*", f"lag(struct({identifier_list(attributes)})) {window} AS _old"
        )
        .where("_old IS NOT NULL")
        .selectExpr(
            quoted(key),
            f"{' + '.join(change_flags)} = 1 AS _sole",
            *(f"{change_flags[i]} AS _changed_{i}" for i in indices),
        )
        .groupBy(key)
        .agg(
            F.expr("count(*) AS _compared"),
            *(F.expr(f"sum(_changed_{i}) AS _changes_{i}") for i in indices),
            *(
                F.expr(f"count_if(_sole AND _changed_{i} = 1) AS _sole_{i}")
                for i in indices
            ),
        )
    )
    totals_sql = ", ".join(
        f"""struct({literal(name)} AS attribute,
                   coalesce(sum(_compared), 0) AS comparisons,
                   coalesce(sum(_changes_{i}), 0) AS changes,
                   coalesce(sum(_sole_{i}), 0) AS sole_changes,
                   count_if(_changes_{i} > 0) AS keys_changed)"""
        for i, name in enumerate(attributes)
    )
    return (
        counts_per_key.selectExpr(f"array({totals_sql}) AS totals")
        .selectExpr("inline(totals)")
        .selectExpr("*", "try_divide(changes, comparisons) AS change_rate")
    )
