"""Store late-arriving satellite rows in a side table."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.execution import cached
from vaultloom.functions.sql import quoted
from vaultloom.model import Table
from vaultloom.operators.temporal import as_of_join
from vaultloom.plans.setup import create_missing_tables
from vaultloom.warehouse import TableStore

logger = logging.getLogger(__name__)


def late_table(satellite: Table) -> Table:
    """Return a satellite's late-row table (same layout), e.g. ``address_late`` for ``address_sat``."""
    return replace(satellite, name=f"{satellite.name.removesuffix('_sat')}_late")


def append_late_rows(
    store: TableStore,
    satellite: Table,
    late_df: DataFrame,
    history_df: DataFrame,
    keep_unchanged: bool,
) -> int:
    """Append non-redundant late rows to the side table and return the number written.

    A row is redundant if the ``history_df`` version effective at its load time has the same
    attributes, so reloading old data appends nothing. ``keep_unchanged`` retains these rows too,
    since a subsequent late row can turn them into changes. They are still skipped if the matching
    version has the same load time or was written by the same run.
    """
    key = satellite.key
    time = satellite.load_time
    job_id = satellite.audit.job_id.name
    dedup_keys = [key, time, satellite.hash_diff, *[job_id] * keep_unchanged]
    matches = {
        name: f"_version.{quoted(name)} <=> {quoted(name)}" for name in dedup_keys[1:]
    }
    is_redundant = matches[satellite.hash_diff] + (
        f" AND ({matches[time]} OR {matches[job_id]})" if keep_unchanged else ""
    )
    joined_df = as_of_join(
        late_df, history_df.select(dedup_keys), [key], time, time, "_version"
    )
    side_table = late_table(satellite)
    with cached(
        joined_df.where(f"NOT ({is_redundant})").select(side_table.layout.columns)
    ) as rows:
        (bounds,) = (
            rows.agg(F.min(time).alias("first"), F.max(time).alias("last"))
            .toArrow()
            .to_pylist()
        )
        if bounds["first"] is None:
            return 0
        create_missing_tables(store, [side_table.layout], extend=True)
        existing_df = store.read_loaded_between(
            side_table, bounds["first"], bounds["last"] + timedelta(microseconds=1)
        )
        rows = rows.join(existing_df, dedup_keys, "left_anti")
        if count := rows.count():
            store.append(side_table.layout, rows)
            logger.warning(
                "%d rows came too late for %s, and are kept in %s",
                count,
                satellite.name,
                side_table.name,
            )
        return count
