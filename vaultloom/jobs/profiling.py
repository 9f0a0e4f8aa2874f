"""Profile source data for vault modeling and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.common import model, get_latest_movie_records, read_table
from vaultloom.operators.extracts import compute_change_rates
from vaultloom.operators.profiling import (
    find_frequent_values,
    estimate_key_growth,
    estimate_lag_quantiles,
    profile_columns,
)
from vaultloom.operators.staging import cast_fields


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every review column against its declared type."""
    return profile_columns(
        read_table(spark, data_dir, "review_feed"), model("reviews").fields
    )


def attribute_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each movie attribute changes, to decide how to split the satellite."""
    records = get_latest_movie_records(read_table(spark, data_dir, "movie_feed"))
    attributes = model("movies").table("movie_sat").attributes
    rates = compute_change_rates(records, "movie_name", "delivered_at", attributes)
    return rates.withColumnRenamed("keys_changed", "movies_changed")


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts for the review hubs and link."""
    tables = [table for table in model("reviews").tables if not table.is_satellite]
    return estimate_key_growth(
        read_table(spark, data_dir, "review_feed"), tables, "delivered_at"
    )


def hot_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the firms, job titles and locations that appear in at least 1% of reviews."""
    feed = read_table(spark, data_dir, "review_feed")
    return find_frequent_values(feed, ["firm", "job_title", "job_location"], share=0.01)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag quantiles for address records, to choose a watermark delay."""
    feed = read_table(spark, data_dir, "address_feed")
    typed = cast_fields(feed, [model("addresses").field("ldts")])
    quantiles = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
    return estimate_lag_quantiles(typed, "ldts", "delivered_at", quantiles)
