"""Operators for satellite version history: deduplication, change detection and end-dating."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import identifier_list, quoted, with_columns
from vaultloom.model import Table
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.skew import lookup_small
from vaultloom.operators.staging import SEQUENCE_COLUMN
from vaultloom.operators.targets import is_valid, valid_rows
from vaultloom.operators.timeline import Step, Timeline, unchanged


def get_tiebreak_columns(rows: DataFrame, satellite: Table) -> list[str]:
    """Return the columns that break ties, in descending order, for the same key and load time.

    Staged rows are ordered by source sequence. Stored rows have no sequence, so they are ordered
    by hash diff and then by their remaining columns in layout order.
    """
    if SEQUENCE_COLUMN in rows.columns:
        return [SEQUENCE_COLUMN, satellite.hash_diff]
    version_columns = (satellite.key, satellite.load_time, satellite.hash_diff)
    return [
        satellite.hash_diff,
        *(name for name in satellite.layout.columns if name not in version_columns),
    ]


def get_state_columns(satellite: Table) -> list[str]:
    """Return the columns compared between consecutive versions to detect a change."""
    return [satellite.hash_diff, satellite.audit.deleted.name]


def is_deleted(table: Table) -> str:
    """Return a SQL predicate that is true for tombstone (soft-delete) rows."""
    return f"boolean({quoted(table.audit.deleted.name)})"


def versions(
    rows: DataFrame, satellite: Table, greatest: Sequence[str] = ()
) -> Timeline:
    """Deduplicate by key and load time, ranking descending by ``greatest`` or else :func:`get_tiebreak_columns`."""
    timeline = Timeline.of(rows, [satellite.key], satellite.load_time)
    return timeline.one_per_time(greatest or get_tiebreak_columns(rows, satellite))


def changes(
    rows: DataFrame,
    satellite: Table,
    greatest: Sequence[str] = (),
    arrange: Step = unchanged,
) -> DataFrame:
    """Reduce unordered rows to the versions at which a key's attributes change."""
    change_timeline = versions(rows, satellite, greatest).changes(
        get_state_columns(satellite)
    )
    return change_timeline.drop(SEQUENCE_COLUMN).rows(arrange)


def get_latest_versions(rows: DataFrame, satellite: Table) -> DataFrame:
    """Return the latest version of each key, including tombstones."""
    order_columns = [satellite.load_time, *get_tiebreak_columns(rows, satellite)]
    return first_per_key(rows, [satellite.key], greatest=order_columns)


def get_latest_states(
    rows: DataFrame,
    satellite: Table,
    cache_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return the key, load time and :func:`get_state_columns` of each key's latest version.

    Attributes make up most of a satellite's size, but only affect the state when a tombstone ties
    with an active row at a key's latest load time. A single aggregation finds the states and these
    ties, so attributes are fetched only for tied keys. ``cache_fn`` may cache that aggregation.
    """
    key = satellite.key
    load_time = satellite.load_time
    deleted_flag = quoted(satellite.audit.deleted.name)
    columns = [key, load_time, *get_state_columns(satellite)]
    version_sql = identifier_list([load_time, satellite.hash_diff])
    if rows.where(is_deleted(satellite)).isEmpty():
        return first_per_key(rows.select(columns), [key], greatest=columns[1:])
    summary_df = cache_fn(
        rows.groupBy(key)
        .agg(
            F.expr(f"max(struct({version_sql}, {deleted_flag})) AS _marked"),
            F.expr(
                f"max(struct({version_sql}, NOT {is_deleted(satellite)} AS _live))._live AS _live"
            ),
        )
        .select(key, "_marked.*", "_live")
    )
    is_tied = f"_live AND {is_deleted(satellite)}"
    tied_keys_df = summary_df.where(is_tied).select(key, load_time)
    tie_count, earliest_tie_micros = tied_keys_df.agg(
        F.count("*"), F.unix_micros(F.min(load_time))
    ).first()
    resolved_df = summary_df.where(f"NOT ({is_tied})").select(columns)
    if not tie_count:
        return resolved_df
    recent_df = rows.where(
        f"{quoted(load_time)} >= timestamp_micros({earliest_tie_micros})"
    )
    candidates_df = lookup_small(
        recent_df, tied_keys_df, [key, load_time], "left_semi", tie_count
    )
    return resolved_df.union(
        get_latest_versions(candidates_df, satellite).select(columns)
    )


def get_current_versions(rows: DataFrame, satellite: Table) -> DataFrame:
    """Return the latest version of each key, excluding deleted keys."""
    return get_latest_versions(rows, satellite).where(f"NOT {is_deleted(satellite)}")


def add_end_dates(rows: DataFrame, satellite: Table) -> DataFrame:
    """Add SCD Type 2 columns: ``valid_from``, exclusive ``valid_to``, ``version_no`` and ``is_current``."""
    load_time = quoted(satellite.load_time)
    timeline = (
        versions(rows, satellite)
        .with_next(valid_to=load_time)
        .with_number("version_no")
    )
    return timeline.rows().selectExpr(
        "*",
        f"{load_time} AS valid_from",
        f"valid_to IS NULL AND NOT {is_deleted(satellite)} AS is_current",
    )


def build_validity_periods(rows: DataFrame, satellite: Table) -> DataFrame:
    """Collapse consecutive equal versions into rows of key, ``valid_from``, ``valid_to`` and attributes.

    Compares attribute values rather than hashes, so null is distinct from a string with the same hash.
    """
    load_time = quoted(satellite.load_time)
    periods = (
        versions(rows, satellite)
        .changes(satellite.attributes)
        .with_next(valid_to=load_time)
    )
    return periods.rows().selectExpr(
        quoted(satellite.key),
        f"{load_time} AS valid_from",
        "valid_to",
        *map(quoted, satellite.attributes),
    )


def build_link_effectivity(
    staged_df: DataFrame, link: Table, driving_hub: Table
) -> DataFrame:
    """Compute each link's effectivity periods, assuming one active link per driving key.

    A row missing the other parent keys closes the current period without opening a new one.
    """
    key_columns = [link.key, *link.parent_keys]
    sequence_columns = [SEQUENCE_COLUMN] if SEQUENCE_COLUMN in staged_df.columns else []
    key_override = {
        link.key: f"IF({is_valid(staged_df, link)}, {quoted(link.key)}, NULL)"
    }
    links_df = with_columns(valid_rows(staged_df, driving_hub), key_override)
    periods = (
        Timeline.of(
            links_df.select(*key_columns, link.load_time, *sequence_columns),
            [driving_hub.key],
            link.load_time,
        )
        .one_per_time([*sequence_columns, link.key])
        .changes([link.key])
        .with_next(valid_to=quoted(link.load_time))
        .where(f"{quoted(link.key)} IS NOT NULL")
    )
    return (
        periods.rows()
        .drop(SEQUENCE_COLUMN)
        .withColumnRenamed(link.load_time, "valid_from")
    )


def diff_histories(
    stored_df: DataFrame, expected_df: DataFrame, satellite: Table
) -> DataFrame:
    """Return the rows to ``insert`` or ``delete`` (see ``action``) to make ``stored_df`` match ``expected_df``."""
    join_keys = [satellite.key, satellite.load_time, satellite.hash_diff]

    def pack_into_struct(rows: DataFrame, alias: str) -> DataFrame:
        columns_sql = ", ".join(map(quoted, satellite.layout.columns))
        return rows.selectExpr(
            *map(quoted, join_keys), f"struct({columns_sql}) AS {alias}"
        )

    return (
        pack_into_struct(stored_df, "_stored")
        .join(pack_into_struct(expected_df, "_true"), join_keys, "full")
        .where("_stored IS NULL OR _true IS NULL")
        .selectExpr("coalesce(_true, _stored) AS _row", "_true IS NULL AS _surplus")
        .selectExpr("_row.*", "IF(_surplus, 'delete', 'insert') AS action")
    )
