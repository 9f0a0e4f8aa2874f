"""Data integrity checks for a vault."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.execution import union_all
from vaultloom.functions.hashing import add_hashes
from vaultloom.functions.sql import literal, identifier_list, quoted
from vaultloom.model import Table
from vaultloom.operators.history import (
    get_current_versions,
    is_deleted,
    get_latest_versions,
)
from vaultloom.warehouse import TableStore


def orphans(store: TableStore, tables: Iterable[Table]) -> DataFrame:
    """Return one row per link or satellite foreign key that is missing from its parent table.

    Child rows are aggregated by key before the join, so hot keys do not cause skew.
    """

    def find_missing_keys(child: Table, foreign_key: str, parent: Table) -> DataFrame:
        child_keys = store.read(child.layout).groupBy(
            F.col(foreign_key).alias("missing_key")
        )
        child_keys = child_keys.agg(
            F.count("*").alias("orphan_rows"),
            F.min(child.load_time).alias("first_ldts"),
        )
        parent_keys_df = store.read(parent.layout).selectExpr(
            f"{quoted(parent.key)} AS missing_key"
        )
        return child_keys.join(
            parent_keys_df.distinct(), "missing_key", "left_anti"
        ).selectExpr(
            f"{literal(child.name)} AS child_table",
            f"{literal(parent.name)} AS parent_table",
            "*",
        )

    return union_all(
        find_missing_keys(child, foreign_key, parent)
        for child in tables
        for foreign_key, parent in child.parent_keys.items()
    )


def find_hash_collisions(rows: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Find hash keys shared by multiple business keys, with business key and source row counts."""

    def hash_business_keys(table: Table) -> DataFrame:
        key_counts_df = rows.groupBy(*dict.fromkeys(table.business_key)).agg(
            F.count("*").alias("_rows")
        )
        hashed_df = add_hashes(key_counts_df, {"hash_key": table.business_key})
        return hashed_df.selectExpr(
            f"{literal(table.name)} AS table_name", "hash_key", "_rows"
        )

    return (
        union_all(map(hash_business_keys, tables))
        .groupBy("table_name", "hash_key")
        .agg(F.count("*").alias("business_keys"), F.sum("_rows").alias("source_rows"))
        .where("business_keys > 1")
    )


def reconcile(extract_df: DataFrame, store: TableStore, satellite: Table) -> DataFrame:
    """Compare the satellite rows of a full extract with the vault's current state, by key.

    ``status`` is ``source_only``, ``vault_only``, ``equal`` or ``different``, based on attribute values
    rather than stored hashes. ``in_hub`` indicates whether the key exists in the parent table.
    """
    key = satellite.key
    attributes_sql = f"struct({identifier_list(satellite.attributes)})"
    (parent,) = satellite.parents
    source_df = get_latest_versions(extract_df, satellite).selectExpr(
        quoted(key), f"{attributes_sql} AS _source"
    )
    vault_df = get_current_versions(store.read(satellite.layout), satellite)
    vault_df = vault_df.selectExpr(quoted(key), f"{attributes_sql} AS _vault")
    parent_keys_df = (
        store.read(parent.layout)
        .selectExpr(f"{quoted(parent.key)} AS {quoted(key)}")
        .distinct()
    )
    status_sql = """
        CASE WHEN _vault IS NULL THEN 'source_only'
             WHEN _source IS NULL THEN 'vault_only'
             WHEN _source = _vault THEN 'equal'
             ELSE 'different'
        END"""
    return (
        source_df.join(vault_df, key, "full")
        .selectExpr(quoted(key), f"{status_sql} AS status")
        .join(parent_keys_df.selectExpr("*", "TRUE AS in_hub"), key, "left")
        .fillna({"in_hub": False})
    )


def build_run_log(store: TableStore, tables: Sequence[Table]) -> DataFrame:
    """Reconstruct load statistics per run and table from the audit columns.

    ``new_keys`` counts keys not written by any lower job ID. Rows are aggregated first, so the
    window that finds them has only one row per run for each key.
    """
    job_id_column = tables[0].audit.job_id.name

    def deduplicate_with_counts(table: Table) -> DataFrame:
        grouped = store.read(table.layout).groupBy(*table.layout.columns)
        return grouped.agg(F.count("*").alias("_copies")).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{quoted(job_id_column)} AS job",
            f"{quoted(table.key)} AS key",
            f"{quoted(table.load_time)} AS loaded",
            "_copies AS copies",
            f"IF({is_deleted(table)}, _copies, 0) AS deleted",
        )

    key_aggregates = [
        "sum(copies) AS copies",
        "sum(deleted) AS deleted",
        "min(loaded) AS loaded",
    ]
    run_aggregates = [
        "sum(copies) AS row_count",
        "sum(copies - different) AS repeated_rows",
        "count(*) AS distinct_keys",
        "count_if(job = first_job) AS new_keys",
        "sum(deleted) AS deleted_rows",
        "min(loaded) AS first_ldts",
    ]
    return (
        union_all(map(deduplicate_with_counts, tables))
        .groupBy("table_name", "job", "key")
        .agg(F.count("*").alias("different"), *map(F.expr, key_aggregates))
        .selectExpr("*", "min(job) OVER (PARTITION BY table_name, key) AS first_job")
        .groupBy("table_name", F.col("job").alias(job_id_column))
        .agg(*map(F.expr, run_aggregates))
    )
