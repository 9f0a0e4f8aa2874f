"""Table maintenance jobs: deduplicate, repair, archive, compact and roll back.

Each job is safe to retry after a failure and leaves unaffected date partitions unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.execution import run_in_parallel, union_all
from vaultloom.functions.sql import literal, is_in, quoted
from vaultloom.model import Descriptor, Kind, Layout, Run, Table
from vaultloom.operators.delta import deduplicate, deduplicate_stored
from vaultloom.operators.history import changes, diff_histories
from vaultloom.operators.integrity import orphans
from vaultloom.operators.skew import skew_join
from vaultloom.operators.staging import add_audit_columns, stage
from vaultloom.operators.targets import candidate_rows
from vaultloom.plans.load import group_by_load_order
from vaultloom.storage import materialize, temporary_folder
from vaultloom.warehouse import TableStore, Warehouse

TARGET_FILE_BYTES = 128 << 20


def count_rows_per_day(rows: DataFrame, table: Table) -> dict[date, int]:
    """Count rows per date partition of ``table``."""
    return dict(
        rows.groupBy(F.expr(table.layout.partitioning.expression)).count().collect()
    )


def deduplicate_tables(
    warehouse: Warehouse, tables: Iterable[Table], *, trust_keys: bool = False
) -> None:
    """Remove duplicates caused by blind appends and retries. Each table is fully overwritten.

    Link rows with the same key but different parents are all kept, unless ``trust_keys`` is set.
    """

    def deduplicate_table(table: Table) -> None:
        warehouse.replace(
            table.layout,
            deduplicate_stored(warehouse.read(table.layout), table, trust_keys),
        )

    run_in_parallel(warehouse.spark, deduplicate_table, tables)


def repair_history(
    warehouse: Warehouse, satellite: Table, retained_df: DataFrame
) -> DataFrame:
    """Reconcile a satellite with the full history in ``retained_df``, and return the applied diff.

    A late-arriving row can turn a dropped duplicate into a change, or a stored change into a duplicate.
    Detecting this requires the full source. The result has the affected rows and the ``action`` for each.
    """
    layout = satellite.layout
    diff_df = materialize(
        diff_histories(
            warehouse.read(layout), changes(retained_df, satellite), satellite
        )
    )
    affected_days = count_rows_per_day(diff_df, satellite)
    join_keys = [satellite.key, satellite.load_time, satellite.hash_diff]
    remaining_df = warehouse.read_partitions(layout, affected_days).join(
        diff_df.where("action = 'delete'"), join_keys, "left_anti"
    )
    inserts_df = diff_df.where("action = 'insert'").drop("action")
    warehouse.replace_partitions(
        layout, affected_days, remaining_df.unionByName(inserts_df)
    )
    return diff_df


def repair_orphans(
    store: TableStore,
    descriptor: Descriptor,
    source_df: DataFrame,
    run: Run,
    record_source: str = "repair",
) -> dict[Table, DataFrame]:
    """Backfill missing hub rows referenced by links and satellites, and return them by hub.

    Each row takes its fields from the ``source_df`` row that hashes to its key, or is a placeholder with
    null fields if there is none. Its load time is that of the earliest row that references it.
    """
    hubs = {
        t.name: t
        for t in descriptor.tables
        if t.kind is Kind.HUB and descriptor.children(t)
    }
    if not hubs:
        return {}

    def find_missing_hub_keys() -> DataFrame:
        return orphans(store, descriptor.tables).where(is_in("parent_table", hubs))

    def backfill_hub(hub: Table) -> DataFrame:
        hub_orphans_df = orphans_df.where(f"parent_table = {literal(hub.name)}")
        missing_keys_df = hub_orphans_df.groupBy(
            F.col("missing_key").alias(hub.key)
        ).agg(F.min("first_ldts").alias("_since"))
        candidates_df = deduplicate(
            candidate_rows(stage(source_df, descriptor.only(hub.name), run), hub), hub
        )
        rows = missing_keys_df.join(
            candidates_df.select(hub.key, *hub.attributes), hub.key, "left"
        )
        rows = materialize(
            add_audit_columns(rows, hub.audit, record_source, run, "_since").drop(
                "_since"
            )
        )
        store.append(hub.layout, rows)
        return rows

    with temporary_folder(store.spark) as temp_dir:
        orphans_df = materialize(find_missing_hub_keys(), temp_dir)
        backfilled_dfs = run_in_parallel(store.spark, backfill_hub, hubs.values())
    if remaining_orphan := find_missing_hub_keys().first():
        raise RuntimeError(
            f"orphans are left after the repair, such as {remaining_orphan.asDict()}"
        )
    return dict(zip(hubs.values(), backfilled_dfs))


def archive_history(warehouse: Warehouse, satellite: Table, cutoff: datetime) -> Layout:
    """Move versions superseded as of ``cutoff`` to ``<satellite>_archive``, and return its layout.

    Each key keeps the rows at its latest load time up to the cutoff, and all later rows. Rows not yet
    archived are appended before any satellite partition is rewritten, so an interrupted job neither
    loses nor duplicates rows.
    """
    layout = satellite.layout
    load_time = quoted(satellite.load_time)
    archive_layout = replace(layout, name=f"{layout.name}_archive")
    warehouse.create(archive_layout)
    history_df = warehouse.read_loaded_until(satellite, cutoff)
    with temporary_folder(warehouse.spark) as temp_dir:
        time_ranges_df = history_df.groupBy(satellite.key).agg(
            F.expr(f"min({load_time}) AS _first"),
            F.expr(f"max({load_time}) AS _anchor"),
        )
        latest_times_df = materialize(
            time_ranges_df.where("_first < _anchor").drop("_first"), temp_dir
        )
        superseded_df = materialize(
            skew_join(history_df, latest_times_df, [satellite.key], "inner").where(
                f"{load_time} < _anchor"
            ),
            temp_dir,
        )
        affected_days = count_rows_per_day(superseded_df, satellite)
        warehouse.append(
            archive_layout,
            superseded_df.select(layout.columns).exceptAll(
                warehouse.read_partitions(archive_layout, affected_days)
            ),
        )
        affected_df = skew_join(
            warehouse.read_partitions(layout, affected_days),
            latest_times_df,
            [satellite.key],
        )
        warehouse.replace_partitions(
            layout,
            affected_days,
            affected_df.where(f"_anchor IS NULL OR {load_time} >= _anchor"),
        )
    return archive_layout


def get_partition_file_stats(warehouse: Warehouse, layout: Layout) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` for each partition."""
    partition_column = layout.partitioning.column
    files_df = warehouse.scan(layout).select(
        partition_column, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        files_df.distinct()
        .groupBy(partition_column)
        .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact(
    warehouse: Warehouse, layout: Layout, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the partitions that have more files than their size requires.

    Returns the :func:`get_partition_file_stats` result from before compaction.
    """
    file_stats_df = materialize(get_partition_file_stats(warehouse, layout))
    min_files = warehouse.buckets if warehouse.buckets and layout.key else 1
    target_file_counts = {
        partition: target_count
        for partition, file_count, total_bytes in file_stats_df.collect()
        if file_count
        > (target_count := max(min_files, math.ceil(total_bytes / target_bytes)))
    }
    if not target_file_counts:
        return file_stats_df

    partition_column = layout.partitioning.column
    file_counts_sql = ", ".join(
        f"{literal(partition)}, {count}"
        for partition, count in target_file_counts.items()
    )
    # Assign whole input file blocks to output files, so identical rows cannot cause skew.
    block_hash = "xxhash64(_metadata.file_path, _metadata.file_block_start)"
    file_index = F.expr(
        f"pmod({block_hash}, map({file_counts_sql})[{quoted(partition_column)}])"
    )
    rows = warehouse.scan(layout).where(
        is_in(quoted(partition_column), target_file_counts)
    )
    rows = rows.withColumn("_file", file_index).repartition(
        4 * sum(target_file_counts.values()), partition_column, "_file"
    )
    warehouse.replace_partitions(layout, target_file_counts, rows, arranged=True)
    return file_stats_df


def latest_job_id(store: TableStore, tables: Sequence[Table]) -> int | None:
    """Return the highest job ID across the tables, or None if all are empty."""
    job_ids_df = union_all(
        store.read(table.layout).select(table.audit.job_id.name) for table in tables
    )
    return job_ids_df.agg(F.max(job_ids_df[0].cast("long"))).first()[0]


def roll_back(
    warehouse: Warehouse, tables: Iterable[Table], job_id: int | None
) -> dict[str, int]:
    """Delete the rows of one run, children before parents, and return the deleted counts by table name."""

    def roll_back_table(table: Table) -> tuple[str, int]:
        layout = table.layout
        run_filter = f"{quoted(table.audit.job_id.name)} <=> {literal(job_id)}"
        affected_days = count_rows_per_day(
            warehouse.read(layout).where(run_filter), table
        )
        remaining_df = warehouse.read_partitions(layout, affected_days).where(
            f"NOT ({run_filter})"
        )
        warehouse.replace_partitions(layout, affected_days, remaining_df)
        return table.name, sum(affected_days.values())

    deleted_counts = {}
    for tier in reversed(group_by_load_order(tables)):
        deleted_counts.update(run_in_parallel(warehouse.spark, roll_back_table, tier))
    return deleted_counts
