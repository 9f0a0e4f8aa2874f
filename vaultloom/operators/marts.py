"""Information marts built from a vault: bridge tables, denormalized records and rollup reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal, identifier_list, quoted
from vaultloom.model import Table
from vaultloom.operators.history import get_current_versions
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.skew import skew_join, lookup_small
from vaultloom.warehouse import TableStore


def business_keys(rows: DataFrame, hub: Table) -> DataFrame:
    """Return one row per hub key, with its minimum non-null business key."""
    if missing_fields := set(hub.key_fields) - set(hub.attributes):
        raise ValueError(
            f"{hub.name} does not store its key fields {sorted(missing_fields)}"
        )
    has_key = " OR ".join(f"{quoted(name)} IS NOT NULL" for name in hub.key_fields)
    min_key = F.expr(
        f"min(struct({identifier_list(hub.key_fields)})) FILTER (WHERE {has_key}) AS _least"
    )
    return rows.groupBy(hub.key).agg(min_key).select(hub.key, "_least.*")


def bridge(store: TableStore, hub: Table, links: Sequence[Table]) -> DataFrame:
    """Build a bridge table of all paths across ``links`` through stored ``hub`` keys, with ``known_from``.

    Each link is first deduplicated on its parent keys, so duplicates cannot fan out the join.
    """
    paths_df = store.read(hub.layout).select(hub.key).distinct()
    paths_df = paths_df.selectExpr("*", "CAST(NULL AS TIMESTAMP) AS known_from")
    for link in links:
        relationships = store.read(link.layout).groupBy(*link.parent_keys)
        relationships = relationships.agg(F.min(link.load_time).alias("_since"))
        paths_df = skew_join(relationships, paths_df, [hub.key], "inner").selectExpr(
            "* EXCEPT (known_from, _since)",
            "greatest(known_from, _since) AS known_from",
        )
    return paths_df


def flatten(
    store: TableStore, satellite: Table, links: Sequence[Table], as_of: datetime
) -> DataFrame:
    """Reconstruct source records from the vault's state at ``as_of``.

    Joins each key's current version to its hub's business key and to those of the other hubs in its
    latest row of each link. Missing hub or link rows produce nulls rather than dropping records.
    """

    def read_as_of(table: Table) -> DataFrame:
        return store.read_loaded_until(table, as_of)

    (hub,) = satellite.parents
    records_df = get_current_versions(
        read_as_of(satellite), satellite
    ).withColumnRenamed(satellite.key, hub.key)
    records_df = records_df.join(business_keys(read_as_of(hub), hub), hub.key, "left")
    for link in links:
        other_hubs = [parent for parent in link.parents if parent != hub]
        other_keys = [parent.key for parent in other_hubs]
        related_df = first_per_key(
            read_as_of(link), [hub.key], greatest=[link.load_time, *other_keys]
        )
        related_df = related_df.select(hub.key, *other_keys)
        for parent in other_hubs:
            related_df = lookup_small(
                related_df, business_keys(read_as_of(parent), parent), [parent.key]
            )
        records_df = records_df.join(related_df.drop(*other_keys), hub.key, "left")
    return records_df


def build_rollup_report(
    rows: DataFrame,
    levels: Sequence[str],
    measures: Mapping[str, str],
    total: str = "all",
) -> DataFrame:
    """Roll up the SQL ``measures`` over ``levels``, labelling rolled-up levels with ``total``."""
    rollup_df = rows.rollup(*levels).agg(
        F.grouping_id().alias("_rolled_up"),
        *(F.expr(measure).alias(name) for name, measure in measures.items()),
    )
    label_exprs = (
        f"IF(bit_get(_rolled_up, {len(levels) - 1 - position}) = 1, {literal(total)}, {quoted(name)})"
        f" AS {quoted(name)}"
        for position, name in enumerate(levels)
    )
    return rollup_df.selectExpr(*label_exprs, *map(quoted, measures))


def exact_mean_sql(value_sql: str) -> str:
    """Return SQL for the mean of a decimal expression as a double, independent of row order.

    Falls back to summing doubles only if the decimal sum overflows.
    """
    sum_sql = f"coalesce(double(try_sum({value_sql})), sum(double({value_sql})))"
    return f"try_divide({sum_sql}, count({value_sql}))"
