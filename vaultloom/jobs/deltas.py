"""Change detection jobs: new keys, changed attributes, late-arriving rows and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.execution import cached
from vaultloom.jobs.common import (
    RUN,
    candidates,
    feed_model,
    model,
    get_latest_movie_records,
    read_table,
    split_into_two_loads,
)
from vaultloom.model import Field, Partitioning
from vaultloom.operators.delta import (
    deduplicate,
    new_keys,
    find_changes_against_history,
    compute_satellite_delta,
)
from vaultloom.operators.extracts import diff_extracts, build_status_rows
from vaultloom.operators.history import changes, build_link_effectivity
from vaultloom.operators.multi_active import (
    find_changed_sets,
    deduplicate_daily_members,
)
from vaultloom.operators.ranking import earliest_with_count
from vaultloom.operators.staging import (
    SEQUENCE_COLUMN,
    add_hash_keys,
    cast_fields,
    stage,
)
from vaultloom.operators.targets import valid_rows
from vaultloom.sources.incremental import HighWaterMark, extract_increment
from vaultloom.storage import materialize
from vaultloom.warehouse import NumberedTable, Warehouse

_ADDRESS_VERSION_COLUMNS = ("hk_person", "ldts", "address", "hdiff")


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, keeping the earliest row per order-part-supplier link.

    Deduplication runs on the narrow business keys, so only the retained rows are hashed.
    """
    link = model("order_lines").table("order_part_supplier_link")
    lines_df = valid_rows(read_table(spark, data_dir, "lineitem"), link)
    lines_df = cast_fields(lines_df, [Field("l_shipdate", "TIMESTAMP")])
    earliest_df = earliest_with_count(
        lines_df, link.business_key, "l_shipdate", "l_linenumber", "source_rows"
    )
    return add_hash_keys(earliest_df, [link]).selectExpr(
        link.key, *link.parent_keys, "l_linenumber", "l_shipdate AS ldts", "source_rows"
    )


def hub_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employers that are new in the second review load."""
    return _get_second_load_delta(spark, data_dir, "employer_hub").select(
        "hk_employer", "firm", "ldts"
    )


def link_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employer-job links that are new in the second review load."""
    inserts_df = _get_second_load_delta(spark, data_dir, "job_review_lnk")
    return inserts_df.select("lk_job_review", "hk_employer", "hk_job", "ldts")


def sat_delta(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect address changes in the second load, starting from each person's latest stored version.

    Rows no newer than that version are written to the ``addresses_late`` table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = model("addresses")
    stored_df, incoming_df = _split_address_loads(spark, data_dir)
    delta = compute_satellite_delta(
        incoming_df, stored_df, descriptor.table("address_sat")
    )
    warehouse.save(*descriptor.side_table("late"), delta.late)
    return delta.inserts.select(*_ADDRESS_VERSION_COLUMNS)


def sat_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in the second address load against stored history, including late-arriving rows."""
    stored_df, incoming_df = _split_address_loads(spark, data_dir)
    changes_df = find_changes_against_history(
        incoming_df, stored_df, model("addresses").table("address_sat")
    )
    return changes_df.select(*_ADDRESS_VERSION_COLUMNS)


def sat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce an unordered event log to the rows where a user's event type changes."""
    descriptor = model("user_events")
    candidates_df = candidates(
        read_table(spark, data_dir, "events"), descriptor, "user_sat"
    )
    changes_df = changes(
        candidates_df,
        descriptor.table("user_sat"),
        greatest=[SEQUENCE_COLUMN, "event_type"],
    )
    return changes_df.select("hk_user", "ldts", "event_type", "hdiff")


def incremental_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run two review extracts and return the reviews dated after the first one's high-water mark."""
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = model("reviews")
    date_field = descriptor.field("date_review")
    feed_df = cast_fields(read_table(spark, data_dir, "review_feed"), [date_field])
    feed_df = feed_df.select(
        "row_id", "delivered_at", "firm", "job_title", date_field.name
    )
    high_water_mark = HighWaterMark(
        warehouse, *descriptor.side_table("mark"), date_field
    )
    extracts = NumberedTable(
        warehouse, *descriptor.side_table("extracts"), "extract_no"
    )
    extract_increment(split_into_two_loads(feed_df)[0], high_water_mark, extracts, 1)
    return extract_increment(feed_df, high_water_mark, extracts, 2)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive movie chart snapshots into a change feed of added, removed and changed movies."""
    feed_df = read_table(spark, data_dir, "movie_feed")
    compare_columns = [
        field.name for field in model("movies").fields if field.name != "movie_name"
    ]
    diff_df = diff_extracts(
        get_latest_movie_records(feed_df),
        feed_df,
        "movie_name",
        "delivered_at",
        compare_columns,
    )
    changes_df = diff_df.where("NOT is_first_delivery")
    return changes_df.select(
        "delivered_at", "movie_name", "change_type", "changed_fields"
    )


def sat_delete_detection(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record in a status satellite when each movie enters, leaves or re-enters the chart."""
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = model("movie_status")
    satellite = descriptor.table("movie_status_sat")
    staged_df = stage(read_table(spark, data_dir, "movie_feed"), descriptor, RUN)
    warehouse.create(satellite.layout)
    stored_df = warehouse.read(satellite.layout)
    warehouse.append(
        satellite.layout,
        build_status_rows(
            staged_df, stored_df, satellite, descriptor.record_source, RUN
        ),
    )
    return warehouse.read(satellite.layout).select(
        "hk_movie", "ldts", "meta_is_deleted"
    )


def link_effectivity_sat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effectivity periods of each movie-certificate link."""
    descriptor = feed_model("movies")
    staged_df = stage(
        read_table(spark, data_dir, "movie_feed"),
        descriptor.only("movie_cert_link"),
        RUN,
    )
    return build_link_effectivity(
        staged_df, descriptor.table("movie_cert_link"), descriptor.table("movie_hub")
    )


def multi_active_review_sat(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the daily review set per employer and job, skipping sets unchanged from the previous day."""
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = feed_model("reviews")
    satellite = descriptor.table("review_sat")
    candidates_df = candidates(
        read_table(spark, data_dir, "review_feed"), descriptor, satellite.name
    )
    with cached(
        deduplicate_daily_members(candidates_df.drop(SEQUENCE_COLUMN), satellite)
    ) as members_df:
        changed_sets_df = find_changed_sets(members_df, satellite)
        stored_df = warehouse.save(
            "reviews", "review_set_sat", changed_sets_df, Partitioning.by_day("ldts")
        )
    return stored_df.select(
        "lk_job_review", "load_date", "member_no", "hdiff", "set_size"
    )


def _get_second_load_delta(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    descriptor = feed_model("reviews")
    feed_df = read_table(spark, data_dir, "review_feed")
    first_df, second_df = (
        candidates(df, descriptor, table_name) for df in split_into_two_loads(feed_df)
    )
    return new_keys(second_df, first_df, descriptor.table(table_name))


def _split_address_loads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the first load's deduplicated address history and the second load's candidate rows."""
    descriptor = model("addresses")
    feed_df = read_table(spark, data_dir, "address_feed")
    first_df, second_df = (
        candidates(df, descriptor, "address_sat")
        for df in split_into_two_loads(feed_df)
    )
    return (
        materialize(deduplicate(first_df, descriptor.table("address_sat"))),
        second_df,
    )
