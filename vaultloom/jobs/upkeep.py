"""Validate, repair and migrate stored vaults. Jobs that modify the movie vault run on copies."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.execution import run_in_parallel, union_all
from vaultloom.functions.sql import literal
from vaultloom.jobs.common import (
    AUDIT_COLUMNS,
    RUN,
    candidates,
    feed_model,
    load_review_vault,
    model,
    read_table,
    read_reviews_with_nulls,
    site_model,
    open_vault_snapshot,
    split_into_two_loads,
    list_vault_rows,
    create_working_copy,
)
from vaultloom.model import Kind, Rules, Table
from vaultloom.operators.integrity import (
    find_hash_collisions,
    orphans,
    reconcile,
    build_run_log,
)
from vaultloom.operators.staging import add_hash_keys
from vaultloom.plans.load import load
from vaultloom.plans.migration import (
    migrate_link_keys,
    rebuild_hash_diffs,
    rekey_hub,
    rekey_vault,
)
from vaultloom.plans.subsets import purge_deleted, purge_keys, sample_vault
from vaultloom.plans.upkeep import (
    archive_history,
    deduplicate_tables,
    compact,
    latest_job_id,
    get_partition_file_stats,
    repair_history,
    repair_orphans,
    roll_back,
)
from vaultloom.warehouse import Snapshot, Warehouse

_NUM_APPENDS = 5
_SAMPLE_FRACTION = 0.25
_KEY_NORMALIZATION_RULES = Rules(trim=True, upper=True)
_RETENTION_CUTOFF = datetime(2023, 12, 22, tzinfo=UTC)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link and satellite keys that are missing from their parent hub."""
    tables = model("movies").tables
    return orphans(open_vault_snapshot(spark, data_dir, tables), tables)


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the log of writes per run and table from the audit columns."""
    tables = model("movies").tables
    return build_run_log(open_vault_snapshot(spark, data_dir, tables), tables)


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions between composite review keys caused by the delimiter or null token."""
    tables = model("reviews").only("employer_hub", "job_review_lnk").tables
    return find_hash_collisions(read_table(spark, data_dir, "review_feed"), tables)


def source_vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest movie chart with the vault's current state for each movie."""
    movie_model = feed_model("movies")
    feed_df = read_table(spark, data_dir, "movie_feed")
    latest_df = feed_df.where(
        F.col("delivered_at") == feed_df.select(F.max("delivered_at")).scalar()
    )
    vault = open_vault_snapshot(
        spark, data_dir, movie_model.only("movie_hub", "movie_sat").tables
    )
    return reconcile(
        candidates(latest_df, movie_model, "movie_sat"),
        vault,
        movie_model.table("movie_sat"),
    )


def post_load_cleanup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove duplicates left by blind appends and retries, and return the remaining rows."""
    tables = model("movies").tables
    warehouse = create_working_copy(spark, data_dir, tables, warehouse)
    deduplicate_tables(warehouse, tables)
    return list_vault_rows(warehouse, tables).select(
        "table_name", "hash_key", "detail", *AUDIT_COLUMNS
    )


def sat_history_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair an initial load's address history from the full feed, and return the changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    address_model = model("addresses")
    satellite = address_model.table("address_sat")
    feed_df = read_table(spark, data_dir, "address_feed")
    if not warehouse.exists(satellite.layout):
        load(
            warehouse,
            address_model.only(satellite.name),
            split_into_two_loads(feed_df)[0],
            RUN,
        )
    changes_df = repair_history(
        warehouse, satellite, candidates(feed_df, address_model, satellite.name)
    )
    return changes_df.select("hk_person", "ldts", "action", "hdiff")


def link_key_migration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rekey links whose hash keys cover only their last parent, and report each correction."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = model("movies").tables
    vault = open_vault_snapshot(spark, data_dir, tables)

    def migrate_link(link: Table) -> DataFrame:
        report_df = migrate_link_keys(vault, warehouse, link, RUN)
        report_df = report_df.withColumnRenamed(link.parents[-1].key, "other_key")
        return report_df.selectExpr(f"{literal(link.name)} AS table_name", "*")

    links = [table for table in tables if table.kind is Kind.LINK]
    return union_all(run_in_parallel(spark, migrate_link, links))


def hash_diff_rebuild(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recompute the satellite's hash diffs, and report those that were incorrect."""
    satellite = model("movies").table("movie_sat")
    vault = open_vault_snapshot(spark, data_dir, [satellite])
    return rebuild_hash_diffs(vault, warehouse or Warehouse.scratch(spark), satellite)


def vault_rekey(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a new vault keyed by trimmed, upper-cased movie names, and return the key mapping."""
    warehouse = warehouse or Warehouse.scratch(spark)
    movie_model = model("movies")
    vault = open_vault_snapshot(spark, data_dir, movie_model.tables)
    return rekey_hub(
        vault,
        warehouse,
        movie_model,
        movie_model.table("movie_hub"),
        _KEY_NORMALIZATION_RULES,
        RUN,
    )


def partition_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the satellite in five appends, compact small files, and return stats per daily partition."""
    warehouse = Warehouse.scratch(spark)
    satellite = model("movies").table("movie_sat")
    layout = satellite.layout
    source_df = open_vault_snapshot(spark, data_dir, [satellite]).read(layout)
    warehouse.create(layout)
    for batch_df in source_df.randomSplit([1.0] * _NUM_APPENDS, seed=1):
        warehouse.append(layout, batch_df, arranged=True)

    before_df = compact(warehouse, layout).selectExpr(
        "load_date", "files AS files_before"
    )
    after_df = get_partition_file_stats(warehouse, layout).selectExpr(
        "load_date", "files AS files_after"
    )
    grouped_by_date = (
        warehouse.scan(layout)
        .groupBy("load_date", *layout.columns)
        .count()
        .groupBy("load_date")
    )
    row_stats_df = grouped_by_date.agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(satellite.key).alias("distinct_keys"),
    )
    return row_stats_df.join(before_df, "load_date").join(after_df, "load_date")


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest run, and return the removed and remaining row counts per table."""
    tables = model("movies").tables
    warehouse = create_working_copy(spark, data_dir, tables)
    job_id = latest_job_id(warehouse, tables)
    removed_counts = roll_back(warehouse, tables, job_id)
    return union_all(
        warehouse.read(table.layout).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"bigint({literal(job_id)}) AS undone_job_id",
            f"{literal(removed_counts[table.name])} AS rows_removed",
            "count(*) AS rows_left",
            "max(ldts) AS latest_ldts",
        )
        for table in tables
    )


def deleted_key_purge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Purge movies deleted at the source, and return the purge log."""
    movie_model = model("movies")
    key_columns_by_table = movie_model.key_holders(movie_model.table("movie_hub"))
    warehouse = create_working_copy(spark, data_dir, key_columns_by_table, warehouse)
    return purge_deleted(
        warehouse, movie_model, movie_model.table("movie_sat"), RUN
    ).selectExpr(
        "hk_movie",
        "deleted_at",
        *(
            f"{table.name}_rows AS {table.name.removeprefix('movie_')}_rows"
            for table in key_columns_by_table
        ),
    )


def consistent_vault_sample(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy a deterministic 25% sample of movies, with history and parents, to a test namespace."""
    warehouse = warehouse or Warehouse.scratch(spark)
    movie_model = model("movies")
    vault = open_vault_snapshot(spark, data_dir, movie_model.tables)
    hub = movie_model.table("movie_hub")
    sample = sample_vault(
        vault, warehouse, "movies_sample", movie_model, hub, _SAMPLE_FRACTION
    )
    key_columns_by_table = movie_model.key_holders(hub)
    return union_all(
        sample.read(table.layout).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.key} AS hash_key",
            f"string({key_columns_by_table.get(table, 'NULL')}) AS hk_movie",
            "ldts",
        )
        for table in movie_model.tables
    )


def review_vault_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a deterministic 25% sample of employers, with nested links and history, to a test namespace."""
    review_model = site_model()
    vault = load_review_vault(spark, data_dir, review_model)
    sample = sample_vault(
        vault,
        vault,
        "reviews_sample",
        review_model,
        review_model.table("employer_hub"),
        _SAMPLE_FRACTION,
    )
    return list_vault_rows(sample, review_model.tables).select(
        "table_name", "hash_key", "ldts"
    )


def link_sat_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge employers with erasure requests and their dependent links and reviews; return the purge log."""
    review_model = site_model()
    hub = review_model.table("employer_hub")
    requests_df = add_hash_keys(read_table(spark, data_dir, "erasure_requests"), [hub])
    purge_log_df = purge_keys(
        load_review_vault(spark, data_dir, review_model),
        review_model,
        hub,
        requests_df,
        RUN,
    )
    return purge_log_df.withColumnRenamed("hub_key", hub.key)


def review_vault_rekey(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a new review vault with all business keys trimmed and upper-cased, merging resulting duplicates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    review_model = feed_model("reviews")
    rules = {
        table.name: _KEY_NORMALIZATION_RULES
        for table in review_model.tables
        if table.kind is Kind.HUB
    }
    rekey_vault(
        load_review_vault(spark, data_dir, review_model),
        warehouse,
        review_model,
        rules,
        RUN,
        read_reviews_with_nulls(spark, data_dir),
    )
    return list_vault_rows(warehouse, review_model.tables).select(
        "table_name", "hash_key", "ldts", "hdiff"
    )


def orphan_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill hub rows missed by faulty loads, using business keys from the feed where available."""
    movie_model = model("movies")
    warehouse = create_working_copy(spark, data_dir, movie_model.tables, warehouse)
    restored_by_hub = repair_orphans(
        warehouse, movie_model, read_table(spark, data_dir, "movie_feed"), RUN
    )
    restored_df = list_vault_rows(
        Snapshot(spark, {hub.name: df for hub, df in restored_by_hub.items()}),
        restored_by_hub,
    )
    return restored_df.selectExpr(
        "table_name", "hash_key", "detail AS business_key", *AUDIT_COLUMNS
    )


def sat_history_archive(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive movie versions superseded as of the retention cutoff; return the satellite and archive rows."""
    satellite = model("movies").table("movie_sat")
    warehouse = create_working_copy(spark, data_dir, [satellite], warehouse)
    layouts = satellite.layout, archive_history(warehouse, satellite, _RETENTION_CUTOFF)
    return union_all(
        warehouse.read(layout).selectExpr(f"{literal(layout.name)} AS table_name", "*")
        for layout in layouts
    )
