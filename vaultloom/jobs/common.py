"""Input readers, models and report formats shared by the jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from vaultloom.execution import union_all
from vaultloom.functions.sql import literal
from vaultloom.model import AuditColumns, Descriptor, Kind, Run, Table
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.staging import cast_fields, stage
from vaultloom.operators.targets import candidate_rows, valid_rows
from vaultloom.plans.load import load
from vaultloom.plans.setup import copy_tables
from vaultloom.sources.landing import land_uploads
from vaultloom.storage import join_path, create_scratch_folder
from vaultloom.warehouse import Snapshot, TableStore, Warehouse

# A fixed run timestamp keeps job output reproducible.
RUN = Run.at(datetime(2024, 1, 1, tzinfo=UTC))
SECOND_LOAD_START = datetime(2024, 1, 16, tzinfo=UTC)

AUDIT_COLUMNS = ("ldts", "rsrc", "meta_is_deleted", "meta_job_instance_id")
CREDIT_ROLES_BY_COLUMN = {"casts": "cast", "directors": "director", "writers": "writer"}


def read_resource_text(name: str) -> str:
    """Read a bundled descriptor or configuration file as text."""
    return files(__package__).joinpath(f"resources/{name}").read_text(encoding="utf-8")


def audit_config(name: str = "audit") -> AuditColumns:
    """Load a bundled audit column configuration."""
    return AuditColumns.from_dict(json.loads(read_resource_text(f"{name}.json")))


@cache
def model(name: str) -> Descriptor:
    """Load a bundled descriptor."""
    return Descriptor.from_dict(
        json.loads(read_resource_text(f"descriptors/{name}.json")), audit_config()
    )


def feed_model(name: str) -> Descriptor:
    """Return a feed descriptor that uses delivery time as load time and ingestion order as sequence."""
    return model(name).ordered_by(load_time="delivered_at", sequence="row_id")


def site_model() -> Descriptor:
    """Return the review feed model, extended with a link from the review link to the location."""
    descriptor = feed_model("reviews")
    return replace(
        descriptor,
        tables=(*descriptor.tables, model("review_sites").table("job_site_link")),
    )


def upload_model() -> Descriptor:
    """Return the movie descriptor, configured to match all uploaded files recursively."""
    return model("movies").extracting(folder="", pattern="**")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def land_movie_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded movie files to a new landing directory and return its path."""
    landing_dir = create_scratch_folder(spark, "resources")
    land_uploads(read_table(spark, data_dir, "movie_files"), landing_dir)
    return landing_dir


def open_vault_snapshot(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> Snapshot:
    """Open a read-only snapshot of the tables written by previous loads."""

    def read_stored_table(table: Table) -> DataFrame:
        path = join_path(data_dir, f"stored_{table.name}.parquet")
        return spark.read.schema(table.layout.schema).parquet(path)

    return Snapshot(spark, {table.name: read_stored_table(table) for table in tables})


def create_working_copy(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    warehouse: Warehouse | None = None,
) -> Warehouse:
    """Copy stored tables into a warehouse, partitioned by day. Existing copies are preserved."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = list(tables)
    copy_tables(open_vault_snapshot(spark, data_dir, tables), warehouse, tables)
    return warehouse


def read_reviews_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review feed, replacing empty strings with null to match CSV input."""
    return read_table(spark, data_dir, "review_feed").replace("", None)


def load_review_vault(
    spark: SparkSession, data_dir: str, descriptor: Descriptor
) -> Warehouse:
    """Load the output of :func:`read_reviews_with_nulls` into a new warehouse."""
    warehouse = Warehouse.scratch(spark)
    load(warehouse, descriptor, read_reviews_with_nulls(spark, data_dir), RUN)
    return warehouse


def split_into_two_loads(
    feed_df: DataFrame, cutoff: datetime = SECOND_LOAD_START
) -> list[DataFrame]:
    """Split a feed into rows delivered before ``cutoff`` and rows delivered at or after it."""
    return [
        feed_df.where(f"delivered_at {operator} {literal(cutoff)}")
        for operator in ("<", ">=")
    ]


def candidates(source_df: DataFrame, descriptor: Descriptor, name: str) -> DataFrame:
    """Stage a source and return its valid candidate rows for the named table."""
    return candidate_rows(
        stage(source_df, descriptor.only(name), RUN), descriptor.table(name)
    )


def get_latest_movie_records(feed_df: DataFrame) -> DataFrame:
    """Return the last ingested typed record per movie and delivery, excluding unnamed movies."""
    descriptor = model("movies")
    valid_df = valid_rows(
        cast_fields(feed_df, descriptor.fields), descriptor.table("movie_hub")
    )
    return first_per_key(valid_df, ["movie_name", "delivered_at"], greatest=["row_id"])


def list_vault_rows(store: TableStore, tables: Iterable[Table]) -> DataFrame:
    """Union tables into a common schema with ``table_name``, ``hash_key`` and audit columns.

    ``detail`` contains a hub's stored fields, a link's parent keys or a satellite's hashdiff.
    ``hdiff`` contains the hashdiff for satellites and is null otherwise.
    """

    def project_table(table: Table) -> DataFrame:
        detail_columns = {
            Kind.HUB: table.attributes,
            Kind.LINK: table.parent_keys,
            Kind.SATELLITE: [table.hash_diff],
        }[table.kind]
        return store.read(table.layout).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.key} AS hash_key",
            " || '|' || ".join(detail_columns) + " AS detail",
            f"string({table.hash_diff if table.is_satellite else 'NULL'}) AS hdiff",
            *AUDIT_COLUMNS,
        )

    return union_all(map(project_table, tables))


def list_appended_rows(
    working_copy: Warehouse, data_dir: str, tables: Sequence[Table]
) -> DataFrame:
    """Return the :func:`list_vault_rows` rows this run added to a :func:`create_working_copy` warehouse."""
    current_df, baseline_df = (
        list_vault_rows(store, tables).where(f"meta_job_instance_id = {RUN.job_id}")
        for store in (
            working_copy,
            open_vault_snapshot(working_copy.spark, data_dir, tables),
        )
    )
    return current_df.join(baseline_df, ["table_name", "hash_key", "ldts"], "left_anti")
