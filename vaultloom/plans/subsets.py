"""Purge or sample a subset of a hub's keys, along with all dependent rows."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.execution import run_in_parallel, union_all
from vaultloom.functions.sql import literal, quoted
from vaultloom.model import Descriptor, DescriptorError, Kind, Run, Table
from vaultloom.operators.history import is_deleted, get_latest_versions
from vaultloom.operators.skew import lookup_small
from vaultloom.plans.load import group_by_load_order
from vaultloom.plans.upkeep import count_rows_per_day
from vaultloom.storage import materialize, temporary_folder
from vaultloom.warehouse import NumberedTable, Snapshot, TableStore, Warehouse


def purge_deleted(
    warehouse: Warehouse, descriptor: Descriptor, satellite: Table, run: Run
) -> DataFrame:
    """Hard-delete the keys whose latest version in ``satellite`` is a tombstone.

    The delete cascades from the hub to all dependent tables. An audit record is written first: key,
    ``deleted_at`` and a ``<table>_rows`` count for the hub and each child. Retrying ``run`` resumes
    the purge from that record, even if the tombstones are already deleted. The old files of
    rewritten partitions remain until :meth:`~vaultloom.warehouse.Warehouse.retired_files` are expired.
    """
    hub = satellite.parents[0] if satellite.is_satellite else None
    if hub is None or hub.kind is not Kind.HUB:
        raise DescriptorError(f"{satellite.name} is not the satellite of a hub")
    audit_table = NumberedTable(
        warehouse, hub.namespace, f"{hub.name}_purges", "job_id"
    )
    if run.job_id not in audit_table.numbers():
        audit_table.write(
            run.job_id,
            _build_purge_record(warehouse, satellite, descriptor.key_holders(hub)),
        )
    audit_df = audit_table.read(run.job_id)
    with temporary_folder(warehouse.spark) as temp_dir:
        _delete_rows(
            warehouse,
            descriptor,
            hub,
            _collect_keys_to_purge(
                warehouse, descriptor, hub, audit_df.select(hub.key), temp_dir
            ),
        )
    return audit_df


def purge_keys(
    warehouse: Warehouse,
    descriptor: Descriptor,
    hub: Table,
    keys_df: DataFrame,
    run: Run,
) -> DataFrame:
    """Hard-delete the hub keys in ``keys_df``, cascading to dependent rows at any depth.

    An audit record is written first, and returned: each purged ``table_name`` and ``hash_key``,
    its originating ``hub_key``, and its ``rows_removed``. Retrying ``run`` resumes the purge from
    that record and ignores ``keys_df``. The old files of rewritten partitions remain until
    :meth:`~vaultloom.warehouse.Warehouse.retired_files` are expired.
    """
    audit_table = NumberedTable(
        warehouse, hub.namespace, f"{hub.name}_erasures", "job_id"
    )
    is_recorded = run.job_id in audit_table.numbers()
    keys_df = (
        audit_table.read(run.job_id).select("hub_key")
        if is_recorded
        else keys_df.select(hub.key)
    )
    with temporary_folder(warehouse.spark) as temp_dir:
        keys_to_purge = _collect_keys_to_purge(
            warehouse, descriptor, hub, keys_df, temp_dir
        )
        if not is_recorded:
            to_delete_df = union_all(
                _split_by_purge_keys(
                    warehouse.read(table.layout), table, keys_to_purge
                )[0].selectExpr(
                    f"{literal(table.name)} AS table_name",
                    f"{quoted(table.key)} AS hash_key",
                    "_origin AS hub_key",
                )
                for table in descriptor.beneath(hub)
            )
            audit_table.write(
                run.job_id,
                to_delete_df.groupBy(to_delete_df.columns).agg(
                    F.count("*").alias("rows_removed")
                ),
            )
        _delete_rows(warehouse, descriptor, hub, keys_to_purge)
    return audit_table.read(run.job_id)


def sample_vault(
    source: TableStore,
    target: Warehouse,
    namespace: str,
    descriptor: Descriptor,
    hub: Table,
    share: float,
) -> Snapshot:
    """Write a deterministic sample of a hub's keys to ``namespace``, and return the new tables.

    The fraction ``share`` of keys with the lowest hashes is selected, along with all dependent rows.
    The hub's direct children only need a filter on each scan. Other hubs and links, and their
    satellites, keep the keys referenced by sampled link rows, without cascading any further.
    The sample therefore introduces no new orphans.
    """

    def read_matching_rows(table: Table, column: str, keys_df: DataFrame) -> DataFrame:
        return lookup_small(
            source.read(table.layout),
            keys_df.distinct().toDF(column),
            [column],
            "left_semi",
        )

    # Every hex hash sorts below "g", so a share of 1 selects all keys.
    upper_bound = "g" if share >= 1 else f"{int(share * 16**8):08x}".rstrip("0")
    key_columns = descriptor.key_holders(hub)
    samples, filter_columns = {}, {}
    for table in descriptor.beneath(hub):
        if table in key_columns:
            filter_columns[table] = key_columns[table]
            samples[table] = source.read(table.layout).where(
                f"{quoted(key_columns[table])} < {literal(upper_bound)}"
            )
        else:
            filter_columns[table], parent = next(
                item for item in table.parent_keys.items() if item[1] in samples
            )
            samples[table] = read_matching_rows(
                table, filter_columns[table], samples[parent].select(parent.key)
            )

    for parent in sorted(descriptor.tables, key=lambda table: -table.depth):
        children = descriptor.children(parent)
        referencing_links = [
            t
            for t in children
            if t in samples
            and not t.is_satellite
            and filter_columns.get(t) != parent.key
        ]
        if referencing_links:
            keys_df = union_all(
                samples[table].select(parent.key)
                for table in (parent, *referencing_links)
                if table in samples
            )
            for table in (parent, *(child for child in children if child.is_satellite)):
                samples[table] = read_matching_rows(table, table.key, keys_df)
            filter_columns.pop(parent, None)

    def write_sample(table: Table) -> tuple[str, DataFrame]:
        layout = replace(table.layout, namespace=namespace)
        target.replace(layout, samples[table])
        return table.name, target.read(layout)

    return Snapshot(
        target.spark, dict(run_in_parallel(target.spark, write_sample, samples))
    )


class _KeySet(NamedTuple):
    """A table's distinct keys, each with its originating hub key, and the key count."""

    rows: DataFrame
    size: int


def _collect_keys_to_purge(
    store: TableStore,
    descriptor: Descriptor,
    hub: Table,
    keys_df: DataFrame,
    temp_dir: str,
) -> dict[Table, _KeySet]:
    """Resolve the keys to purge from the hub and each dependent link with children, before any deletes."""

    def materialize_key_set(rows: DataFrame) -> _KeySet:
        rows = materialize(rows, temp_dir)
        return _KeySet(rows, rows.count())

    keys_to_purge = {
        hub: materialize_key_set(
            keys_df.distinct().toDF("key").selectExpr("key", "key AS _origin")
        )
    }
    for link in filter(descriptor.children, descriptor.beneath(hub)[1:]):
        to_delete_df, remaining_df = _split_by_purge_keys(
            store.read(link.layout), link, keys_to_purge
        )
        link_keys_df = to_delete_df.groupBy(link.key).agg(
            F.min("_origin").alias("_origin")
        )
        # An incorrectly hashed link key may be shared with a relationship that is not being purged.
        keys_to_purge[link] = materialize_key_set(
            link_keys_df.join(
                remaining_df.select(link.key).distinct(), link.key, "left_anti"
            )
        )
    return keys_to_purge


def _delete_rows(
    warehouse: Warehouse,
    descriptor: Descriptor,
    hub: Table,
    keys_to_purge: dict[Table, _KeySet],
) -> None:
    """Delete matching rows by rewriting their date partitions, processing children before parents."""

    def purge_table(table: Table) -> None:
        layout = table.layout
        affected_days = count_rows_per_day(
            _split_by_purge_keys(warehouse.read(layout), table, keys_to_purge)[0], table
        )
        _, remaining_df = _split_by_purge_keys(
            warehouse.read_partitions(layout, affected_days), table, keys_to_purge
        )
        warehouse.replace_partitions(layout, affected_days, remaining_df)

    for tier in reversed(group_by_load_order(descriptor.beneath(hub))):
        run_in_parallel(warehouse.spark, purge_table, tier)


def _split_by_purge_keys(
    rows: DataFrame, table: Table, keys_to_purge: dict[Table, _KeySet]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that have or reference a key to purge (with its ``_origin``) and the rest."""
    to_delete_dfs = []
    for column, parent in (table.parent_keys or {table.key: table}).items():
        if parent in keys_to_purge:
            keys_df = keys_to_purge[parent].rows.toDF(column, "_origin")
            key_count = keys_to_purge[parent].size
            to_delete_dfs.append(
                lookup_small(rows, keys_df, [column], "inner", key_count)
            )
            rows = lookup_small(rows, keys_df, [column], "left_anti", key_count)
    return union_all(to_delete_dfs), rows


def _build_purge_record(
    store: TableStore, satellite: Table, key_columns: dict[Table, str]
) -> DataFrame:
    hub_key = quoted(satellite.parents[0].key)
    deleted_df = (
        get_latest_versions(store.read(satellite.layout), satellite)
        .where(is_deleted(satellite))
        .selectExpr(
            f"{quoted(satellite.key)} AS {hub_key}",
            f"{quoted(satellite.load_time)} AS deleted_at",
        )
    )
    key_references_df = union_all(
        store.read(table.layout).selectExpr(
            f"{quoted(column)} AS {hub_key}", f"{index} AS _table"
        )
        for index, (table, column) in enumerate(key_columns.items())
    )
    count_exprs = (
        F.expr(f"count_if(_table = {n})").alias(f"{t.name}_rows")
        for n, t in enumerate(key_columns)
    )
    return deleted_df.join(
        key_references_df.groupBy(hub_key).agg(*count_exprs), satellite.parents[0].key
    )
