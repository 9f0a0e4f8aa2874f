"""Create, append to, merge into and scan warehouse tables."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.jobs.common import (
    RUN,
    candidates,
    feed_model,
    model,
    read_table,
    open_vault_snapshot,
    split_into_two_loads,
    create_working_copy,
)
from vaultloom.operators.delta import new_keys
from vaultloom.operators.staging import SEQUENCE_COLUMN, stage
from vaultloom.operators.targets import target_rows
from vaultloom.operators.upserts import (
    build_initial_dimension,
    merge_dimension,
    merge_sightings,
    tracking_schema,
)
from vaultloom.plans.setup import describe_tables, create_missing_tables
from vaultloom.sources.incremental import split_by_days, split_by_time
from vaultloom.warehouse import KeyedTable, Warehouse

_SCAN_RANGE = datetime(2023, 12, 12, tzinfo=UTC), datetime(2023, 12, 24, 2, tzinfo=UTC)
_SECOND_APPEND_START = datetime(2024, 1, 16, 12, tzinfo=UTC)


def vault_table_setup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the movie and review tables when the movie hub already exists, and describe them all.

    Setup precedes every load, so it runs twice here to show that existing tables are unchanged.
    """
    tables = [*model("movies").tables, *model("reviews").tables]
    warehouse = create_working_copy(
        spark, data_dir, [model("movies").table("movie_hub")], warehouse
    )
    for _ in range(2):
        create_missing_tables(warehouse, [table.layout for table in tables])
    return describe_tables(warehouse, tables)


def vault_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read movie satellite rows within a load timestamp range, using partition pruning."""
    satellite = model("movies").table("movie_sat")
    warehouse = create_working_copy(spark, data_dir, [satellite], warehouse)
    return warehouse.read_loaded_between(satellite, *_SCAN_RANGE)


def vault_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new movies from the feed to the existing hub and return the full hub."""
    movies = feed_model("movies")
    hub = movies.table("movie_hub")
    warehouse = create_working_copy(spark, data_dir, [hub], warehouse)
    candidate_rows = candidates(
        read_table(spark, data_dir, "movie_feed"), movies, hub.name
    )
    warehouse.append(
        hub.layout, new_keys(candidate_rows, warehouse.read(hub.layout), hub)
    )
    return warehouse.read(hub.layout)


def vault_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all review link rows in two writes sharing a date partition; return per-partition stats."""
    warehouse = Warehouse.scratch(spark)
    reviews = feed_model("reviews").only("job_review_lnk")
    (link,) = reviews.tables
    warehouse.create(link.layout)
    for batch in split_into_two_loads(
        read_table(spark, data_dir, "review_feed"), _SECOND_APPEND_START
    ):
        warehouse.append(link.layout, target_rows(stage(batch, reviews, RUN), link))
    rows_by_date = warehouse.scan(link.layout).groupBy("load_date")
    return rows_by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(link.key).alias("distinct_keys"),
        F.min("ldts").alias("first_ldts"),
        F.max("ldts").alias("last_ldts"),
    )


def key_tracking_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track when each employer was first and last seen, merging the feed in multi-day batches.

    The last batch is merged again to simulate a retry and is not double-counted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    key = "hk_employer"
    tracking_table = KeyedTable(
        warehouse, "reviews", "employer_tracking", tracking_schema(key), key
    )
    batches = split_by_days(read_table(spark, data_dir, "review_feed"), "delivered_at")
    for batch in (*batches, batches[-1]):
        rows = candidates(batch, feed_model("reviews"), "employer_hub")
        merge_fn = partial(
            merge_sightings, rows=rows, key=key, time="ldts", record_id=SEQUENCE_COLUMN
        )
        tracking_table.merge(rows, merge_fn)
    return tracking_table.read().drop("days")


def movie_dimension_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Initialize a current-state movie dimension from the satellite, then merge in each delivery."""
    warehouse = warehouse or Warehouse.scratch(spark)
    movies = feed_model("movies")
    satellite = movies.table("movie_sat")
    satellite_rows = open_vault_snapshot(spark, data_dir, [satellite]).read(
        satellite.layout
    )
    initial_rows = build_initial_dimension(satellite_rows, satellite)
    dimension = KeyedTable(
        warehouse, "marts", "movie_dimension", initial_rows.schema, satellite.key
    )
    if dimension.is_empty:
        dimension.upsert(initial_rows)
    for batch in split_by_time(
        read_table(spark, data_dir, "movie_feed"), "delivered_at"
    ):
        rows = candidates(batch, movies, satellite.name)
        dimension.merge(rows, partial(merge_dimension, rows=rows, satellite=satellite))
    return dimension.read()
