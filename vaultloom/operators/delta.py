"""Delta detection: find the incoming rows that are missing from a vault table.

Delta detection is idempotent: rerunning it after its result has been stored yields nothing to insert.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from vaultloom.functions.sql import identifier_list, quoted
from vaultloom.model import Table
from vaultloom.operators.history import (
    changes,
    get_latest_states,
    get_tiebreak_columns,
    get_state_columns,
)
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.staging import SEQUENCE_COLUMN
from vaultloom.operators.timeline import Timeline


class SatelliteDelta(NamedTuple):
    """The new versions and late-arriving rows of a satellite load.

    Attributes:
        versions: Both :attr:`inserts` and :attr:`late_versions`, so they can share one cache.
        late: All late-arriving rows, meaning those no newer than their key's latest stored version.
    """

    versions: DataFrame
    late: DataFrame

    @property
    def inserts(self) -> DataFrame:
        """The versions to append."""
        return self.versions.where("NOT _is_late").drop("_is_late")

    @property
    def late_versions(self) -> DataFrame:
        """The late-arriving rows, deduplicated by key and load time."""
        return self.versions.where("_is_late").drop("_is_late")


def deduplicate(rows: DataFrame, table: Table) -> DataFrame:
    """Deduplicate the rows within one load, as if the target table were empty.

    For a satellite, keep only changes. For a hub or link, keep the earliest row per key, breaking
    ties by lowest record source, then lowest sequence, then highest remaining values.
    """
    if table.is_satellite:
        return changes(rows, table)
    sequence_columns = [SEQUENCE_COLUMN] if SEQUENCE_COLUMN in rows.columns else []
    asc_columns = [table.load_time, table.audit.record_source.name, *sequence_columns]
    desc_columns = [*table.parent_keys, *table.attributes]
    return first_per_key(rows, [table.key], asc_columns, desc_columns).drop(
        SEQUENCE_COLUMN
    )


def deduplicate_stored(
    stored: DataFrame, table: Table, trust_keys: bool = False
) -> DataFrame:
    """Deduplicate a table that was appended to without duplicate checks, using its existing hashes.

    Links are also deduplicated on their parent keys, so incorrect link keys do not drop relationships.
    With ``trust_keys``, only the link's own key is used, as in a regular load.
    """
    if table.is_satellite:
        return changes(stored, table)
    dedup_keys = [table.key] if trust_keys else [table.key, *table.parent_keys]
    tiebreak_columns = [
        name for name in stored.columns if name not in (*dedup_keys, table.load_time)
    ]
    return first_per_key(stored, dedup_keys, least=[table.load_time, *tiebreak_columns])


def new_keys(rows: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Return the earliest row for each hub or link key that is not yet stored.

    Both sides are deduplicated by key first, and the anti join reuses their partitioning.
    Only the key column is read from the stored table.
    """
    existing_keys = stored.select(table.key).distinct()
    return deduplicate(rows, table).join(existing_keys, table.key, "left_anti")


def compute_satellite_delta(
    rows: DataFrame,
    stored: DataFrame,
    satellite: Table,
    cache: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> SatelliteDelta:
    """Detect changes and late-arriving rows, starting from each key's latest stored version.

    A key whose latest version is a tombstone is reinserted, even if its attributes are unchanged.
    ``cache`` is an optional hook for caching DataFrames that are used twice.
    """
    time_sql = quoted(satellite.load_time)
    state_sql = f"struct({identifier_list(get_state_columns(satellite))})"
    latest = get_latest_states(stored, satellite, cache).selectExpr(
        quoted(satellite.key),
        f"{time_sql} AS _stored_time",
        f"{state_sql} AS _stored_state",
    )
    is_late = f"coalesce({time_sql} <= _stored_time, FALSE)"
    timeline = Timeline.of(rows, [satellite.key], satellite.load_time).join(latest)
    versions = (
        timeline.one_per_time(get_tiebreak_columns(rows, satellite))
        .with_previous(_before=f"IF({is_late}, NULL, {state_sql})")
        .where(f"{is_late} OR NOT (coalesce(_before, _stored_state) <=> {state_sql})")
        .rows()
        .selectExpr("*", f"{is_late} AS _is_late")
    )
    temp_columns = ("_stored_time", "_stored_state", "_before")
    return SatelliteDelta(
        versions.drop(*temp_columns, SEQUENCE_COLUMN),
        timeline.where(is_late).rows().drop(*temp_columns),
    )


def find_changes_against_history(
    rows: DataFrame, stored: DataFrame, satellite: Table
) -> DataFrame:
    """Interleave rows of any load time with the stored history and return those that change the state.

    A stored version takes precedence over a row with the same load time. This cannot recover rows that
    earlier loads dropped as unchanged; use :func:`vaultloom.plans.upkeep.repair_history` for that.
    """
    merged = rows.selectExpr("*", "FALSE AS _is_stored").unionByName(
        stored.selectExpr("*", "TRUE AS _is_stored"), allowMissingColumns=True
    )
    tiebreak_columns = [
        "_is_stored",
        *get_tiebreak_columns(rows, satellite),
        *get_tiebreak_columns(stored, satellite),
    ]
    new_versions = (
        Timeline.of(merged, [satellite.key], satellite.load_time)
        .one_per_time(list(dict.fromkeys(tiebreak_columns)))
        .changes(get_state_columns(satellite))
        .where("NOT _is_stored")
    )
    return new_versions.rows().drop("_is_stored", SEQUENCE_COLUMN)
