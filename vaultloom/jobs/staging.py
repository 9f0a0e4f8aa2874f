"""Individual source-to-target transformation steps, each demonstrated on a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from vaultloom.functions.hashing import add_fingerprint, add_hashes, to_hash_input
from vaultloom.jobs.common import (
    RUN,
    audit_config,
    feed_model,
    model,
    read_table,
    list_vault_rows,
)
from vaultloom.operators.staging import add_audit_columns, cast_fields, stage
from vaultloom.operators.targets import target_rows, explode_valid_targets
from vaultloom.plans.load import LoadOptions, load
from vaultloom.warehouse import Snapshot

_PROFIT_AND_LENGTH_SQL = r"""
    SELECT *,
           try_subtract(box_office, budget) AS profit,
           IF(run_time RLIKE r'\A(\d{1,4}h( \d{1,4}m)?|\d{1,4}m)\z',
              60 * int('0' || regexp_extract(run_time, r'(\d+)h'))
                 + int('0' || regexp_extract(run_time, r'(\d+)m')),
              NULL) AS run_minutes
    FROM {rows}
    WHERE rating IS NOT NULL
"""


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the four audit columns to the address feed, using the configured column names."""
    feed = read_table(spark, data_dir, "address_feed")
    audit = audit_config("audit_spelled_out")
    return add_audit_columns(
        feed, audit, model("addresses").record_source, RUN
    ).selectExpr(
        "row_id",
        "person_name",
        "address",
        "ldts",
        f"{to_hash_input('ldts', TimestampType())} AS ldts_text",
        "record_source",
        "deleted_flag",
        "job_id",
    )


def audit_load_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that staged reviews use the run's load timestamp regardless of delivery time."""
    return _stage_reviews(spark, data_dir).select("row_id", "delivered_at", "ldts")


def audit_record_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged review's record source, as set by the descriptor."""
    return _stage_reviews(spark, data_dir).select("row_id", "rsrc")


def audit_deleted_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that reviews present in the source are staged with the deleted flag set to false."""
    return _stage_reviews(spark, data_dir).select("row_id", "meta_is_deleted")


def audit_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job ID that traces each staged review to its run."""
    return _stage_reviews(spark, data_dir).select("row_id", "meta_job_instance_id")


def typed_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each review's date and ratings to their declared types and count cast failures."""
    fields = [field for field in model("reviews").fields if field.type != "STRING"]
    typed = cast_fields(
        read_table(spark, data_dir, "review_feed"), fields, "unreadable_cells"
    )
    return typed.select(
        "row_id", "firm", *(field.name for field in fields), "unreadable_cells"
    )


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target tables for which each review has the required business keys."""
    feed = read_table(spark, data_dir, "review_feed")
    return explode_valid_targets(feed, model("reviews").tables).select(
        "table_name", "row_id"
    )


def hard_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the review keys and convert null markers to null before hashing."""
    keys = (field.name for field in model("review_keys_cleaned").fields)
    staged = _stage_reviews(spark, data_dir, "review_keys_cleaned")
    return staged.select("row_id", *keys, "hk_employer", "hk_job")


def hash_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash five order columns of different types with default and custom delimiters and null tokens."""
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "*", "o_orderstatus = 'F' AS is_final"
    )
    columns = [
        "o_custkey",
        "o_orderpriority",
        "o_totalprice",
        "o_orderdate",
        "is_final",
    ]
    orders = add_hashes(orders, {"default_hash": columns})
    orders = add_hashes(
        orders, {"custom_hash": columns}, delimiter=";", null_token="nan"
    )
    return orders.select("o_orderkey", "default_hash", "custom_hash")


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document over all its columns, and over its language and text."""
    documents = add_fingerprint(read_table(spark, data_dir, "documents"), "row_hash")
    documents = add_fingerprint(documents, "content_hash", ["lang", "text"])
    return documents.select("doc_id", "row_hash", "content_hash")


def stage_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the review model's hub, link and satellite hash keys to each review."""
    staged = _stage_reviews(spark, data_dir, "review_sites")
    keys = ("hk_employer", "hk_job", "hk_location", "lk_job_review", "hk_review")
    return staged.select("row_id", *keys)


def hub_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's composite employer business key and its hash key."""
    return _stage_reviews(spark, data_dir).select(
        "row_id", "test_field", "firm", "hk_employer"
    )


def link_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's two link hash keys, derived from the business keys of both parents."""
    return _stage_movies(spark, data_dir).select(
        "row_id", "lk_movie_genre", "lk_movie_cert"
    )


def sat_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return satellite rows that store the parent link's hash key under a different column name."""
    staged = _stage_reviews(spark, data_dir, "review_sites")
    rows = target_rows(
        staged, model("review_sites").table("headline_sat"), keep=["row_id"]
    )
    return rows.select("row_id", "hk_review", "headline")


def sat_hash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie record's hashdiff, computed from the satellite attributes only."""
    staged = _stage_movies(spark, data_dir)
    rows = target_rows(staged, model("movies").table("movie_sat"), keep=["row_id"])
    return rows.select("row_id", "hk_movie", "hdiff")


def route_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the typed movie fields that the descriptor maps to the satellite."""
    attributes = model("movies").table("movie_sat").attributes
    return _stage_movies(spark, data_dir).select("row_id", *attributes)


def hub_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each review's employer hub row, which stores one of its two business key fields."""
    return target_rows(
        _stage_reviews(spark, data_dir), model("reviews").table("employer_hub")
    )


def link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each movie record's genre link row."""
    return target_rows(
        _stage_movies(spark, data_dir), model("movies").table("movie_genre_link")
    )


def nested_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the rows of a link between another link and a hub, including a mapped field."""
    staged = _stage_reviews(spark, data_dir, "review_sites")
    return target_rows(staged, model("review_sites").table("job_site_link"))


def sat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each movie record's satellite row, with typed attributes and a hashdiff."""
    return target_rows(
        _stage_movies(spark, data_dir), model("movies").table("movie_sat")
    )


def link_sat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each review's satellite row for the employer-job link."""
    return target_rows(
        _stage_reviews(spark, data_dir), model("reviews").table("review_sat")
    )


def vault_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one staged feed to all six movie tables, returning valid rows before deduplication."""
    movies = feed_model("movies")
    feed = read_table(spark, data_dir, "movie_feed")
    plan = load(Snapshot(spark), movies, feed, RUN, LoadOptions(dry_run=True))
    candidate_snapshot = Snapshot(
        spark, {name: plan.candidates(name) for name in plan.tables}
    )
    return list_vault_rows(candidate_snapshot, movies.tables).select(
        "table_name", "hash_key", "ldts", "detail"
    )


def target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom SQL to movie satellite rows to keep rated movies and add profit and runtime."""
    options = LoadOptions(dry_run=True, steps={"movie_sat": _PROFIT_AND_LENGTH_SQL})
    feed = read_table(spark, data_dir, "movie_feed")
    rows = load(Snapshot(spark), feed_model("movies"), feed, RUN, options).projected(
        "movie_sat"
    )
    return rows.select("hk_movie", "ldts", "rating", "profit", "run_minutes")


def _stage_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(read_table(spark, data_dir, "movie_feed"), model("movies"), RUN)


def _stage_reviews(
    spark: SparkSession, data_dir: str, descriptor_name: str = "reviews"
) -> DataFrame:
    return stage(
        read_table(spark, data_dir, "review_feed"), model(descriptor_name), RUN
    )
