"""Query the vault to build validity periods, point-in-time views, bridge tables and reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.common import RUN, model, read_table, open_vault_snapshot
from vaultloom.model import Partitioning
from vaultloom.operators.history import add_end_dates
from vaultloom.operators.marts import (
    bridge,
    exact_mean_sql,
    flatten,
    build_rollup_report,
)
from vaultloom.operators.staging import add_hash_keys, cast_fields, stage, explode_lists
from vaultloom.operators.targets import valid_rows
from vaultloom.operators.temporal import as_of_join, build_pit_table, find_restatements
from vaultloom.warehouse import Warehouse

_LINKS = ("movie_genre_link", "movie_cert_link")
_SNAPSHOT_RANGE = datetime(2023, 12, 9, tzinfo=UTC), datetime(2023, 12, 31, tzinfo=UTC)
_REBUILD_AS_OF = datetime(2023, 12, 25, tzinfo=UTC)
_BITEMPORAL_AS_OF = datetime(2024, 1, 10, tzinfo=UTC)


def sat_end_dating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a validity period to each movie satellite version and flag the current one."""
    satellite = model("movies").table("movie_sat")
    satellite_rows = open_vault_snapshot(spark, data_dir, [satellite]).read(
        satellite.layout
    )
    return add_end_dates(satellite_rows, satellite).select(
        "hk_movie",
        "valid_from",
        "valid_to",
        "version_no",
        "hdiff",
        "meta_is_deleted",
        "is_current",
    )


def pit_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a PIT table of the effective satellite and link load timestamps per movie and day."""
    warehouse = warehouse or Warehouse.scratch(spark)
    movies = model("movies")
    hub = movies.table("movie_hub")
    children = movies.only("movie_sat", *_LINKS).tables
    vault = open_vault_snapshot(spark, data_dir, [hub, *children])
    sources_by_column = {
        f"{t.name.removeprefix('movie_')}_ldts": vault.read(t.layout) for t in children
    }
    snapshots = build_pit_table(
        vault.read(hub.layout), hub, sources_by_column, *_SNAPSHOT_RANGE
    )
    return warehouse.save(
        "marts", "movie_pit", snapshots, Partitioning.by_day("snapshot_ts")
    )


def bridge_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a bridge table that connects genres to certificates through movies."""
    warehouse = warehouse or Warehouse.scratch(spark)
    movies = model("movies")
    hub = movies.table("movie_hub")
    links = movies.only(*_LINKS).tables
    bridge_rows = bridge(
        open_vault_snapshot(spark, data_dir, [hub, *links]), hub, links
    )
    return warehouse.save(
        "marts",
        "movie_bridge",
        bridge_rows.select("hk_movie", "hk_genre", "hk_cert", "known_from"),
    )


def source_rebuild_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the denormalized movie records from the vault as of 25 December 2023."""
    movies = model("movies")
    satellite = movies.table("movie_sat")
    vault = open_vault_snapshot(spark, data_dir, movies.tables)
    records = flatten(vault, satellite, movies.only(*_LINKS).tables, _REBUILD_AS_OF)
    return records.select(
        "hk_movie", "movie_name", "genre", "certificate", *satellite.attributes, "ldts"
    )


def director_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each director credit to the director's address as of the delivery time."""
    feed = read_table(spark, data_dir, "movie_feed").select(
        "row_id", "delivered_at", "directors"
    )
    directors = explode_lists(
        feed, {"directors": "director"}, "person_name", "credit_role"
    )
    address_rows = _read_valid_addresses(spark, data_dir).select(
        "person_name", "row_id", "address", "ldts"
    )
    joined = as_of_join(
        directors, address_rows, ["person_name"], "delivered_at", "ldts", "seen"
    )
    return joined.selectExpr(
        "row_id",
        "person_name",
        "delivered_at",
        "seen.address",
        "seen.ldts AS address_ldts",
    )


def address_bitemporal_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's address on 10 January 2024, as known then and as known now."""
    address_rows = _read_valid_addresses(spark, data_dir)
    address_rows = address_rows.select(
        "person_name", "ldts", "delivered_at", "row_id", "address"
    )
    bitemporal_rows = find_restatements(
        address_rows, "person_name", "ldts", "delivered_at", _BITEMPORAL_AS_OF
    )
    return bitemporal_rows.selectExpr(
        "person_name",
        "then.address AS address_then",
        "then.ldts AS ldts_then",
        "now.address AS address_now",
        "now.ldts AS ldts_now",
        "`then` IS NULL OR NOT (then.address <=> now.address) AS restated",
    )


def employer_rating_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate reviews and write counts and ratings per employer and job, with rollup totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reviews = model("reviews")
    satellite = reviews.table("review_sat")
    typed = cast_fields(read_table(spark, data_dir, "review_feed"), reviews.fields)
    valid_reviews = valid_rows(typed, satellite).select(
        *satellite.business_key, *satellite.attributes
    )
    keyed = add_hash_keys(valid_reviews.distinct(), satellite.hubs)
    measures = {
        "reviews": "count(*)",
        "avg_rating": exact_mean_sql("overall_rating"),
        "recommend_share": "avg(CASE recommend WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)",
    }
    report = build_rollup_report(keyed, ["hk_employer", "hk_job"], measures)
    return warehouse.save("marts", "employer_ratings", report)


def _read_valid_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged address rows that have a name and a parseable timestamp."""
    return stage(read_table(spark, data_dir, "address_feed"), model("addresses"), RUN)
