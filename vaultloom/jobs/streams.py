"""Streaming jobs.

Each job replays its input as three file deliveries. The query stops after each delivery and
restarts from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaultloom.functions.text import is_filled
from vaultloom.functions.types import parse
from vaultloom.jobs.common import (
    RUN,
    list_appended_rows,
    candidates,
    feed_model,
    model,
    read_table,
    upload_model,
    list_vault_rows,
    create_working_copy,
)
from vaultloom.operators.staging import SEQUENCE_COLUMN, stage
from vaultloom.sources.csv_uniform import read_uniform_stream
from vaultloom.sources.incremental import split_by_days, split_by_number, split_by_time
from vaultloom.sources.landing import export_csv, land_uploads
from vaultloom.storage import create_scratch_folder
from vaultloom.streaming.intake import FileIngestion
from vaultloom.streaming.lateness import LateRowRouter
from vaultloom.streaming.runner import StreamConfig, replay, replay_files
from vaultloom.streaming.vault import (
    StreamingHistory,
    start_latest_upsert,
    start_vault_load,
)
from vaultloom.streaming.windows import stamp, start_window_counts, start_window_dedup
from vaultloom.warehouse import KeyedTable, Warehouse


def ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each streamed address record with its event time and ingestion time."""
    feed = read_table(spark, data_dir, "address_feed").select(
        "row_id", "person_name", "delivered_at"
    )
    output_dir = create_scratch_folder(spark, "stamped")

    def add_timestamps(df: DataFrame) -> DataFrame:
        df = stamp(stamp(df, "element_time", "delivered_at"), "ingested_at")
        return df.drop("delivered_at")

    def start_query(stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        writer = (
            add_timestamps(stream)
            .writeStream.format("parquet")
            .option("path", output_dir)
        )
        return config.start(writer)

    replay(_split_deliveries(feed), start_query)
    return spark.read.schema(add_timestamps(feed).schema).parquet(output_dir)


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming reviews in 15-second tumbling windows."""
    warehouse = Warehouse.scratch(spark)
    table = ("reviews", "arrival_counts")

    def start_query(stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return start_window_counts(stream, "delivered_at", warehouse, *table, config)

    replay(
        _split_deliveries(
            read_table(spark, data_dir, "review_feed").select("delivered_at")
        ),
        start_query,
    )
    return warehouse.table(*table).drop("load_date")


def stream_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the review stream to one hub row per employer and 15-second window."""
    warehouse = Warehouse.scratch(spark)
    table = ("reviews", "employer_windows")

    def start_query(stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        rows = candidates(stream, feed_model("reviews"), "employer_hub")
        rows = rows.withColumnRenamed(SEQUENCE_COLUMN, "row_id")
        return start_window_dedup(
            rows, ["hk_employer"], "ldts", warehouse, *table, config
        )

    feed = read_table(spark, data_dir, "review_feed")
    replay(
        _split_deliveries(feed.select("row_id", "delivered_at", "test_field", "firm")),
        start_query,
    )
    return warehouse.table(*table).select("window_start", "hk_employer", "row_id")


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files into the review vault with exactly-once semantics across restarts."""
    warehouse = Warehouse.scratch(spark)
    reviews = feed_model("reviews")
    feed = read_table(spark, data_dir, "review_feed")

    def start_query(landing_dir: str, config: StreamConfig) -> StreamingQuery:
        stream = read_uniform_stream(
            spark, landing_dir, reviews.extraction, feed.columns
        )
        return start_vault_load(stream, warehouse, reviews, config, RUN)

    replay_files(_split_deliveries(feed), export_csv, start_query)
    return list_vault_rows(warehouse, reviews.tables).select(
        "table_name", "hash_key", "ldts", "hdiff"
    )


def stream_hub_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed movies to a copy of the hub, skipping duplicate and existing keys."""
    movies = feed_model("movies").only("movie_hub")
    warehouse = create_working_copy(spark, data_dir, movies.tables)

    def start_query(stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return start_vault_load(stream, warehouse, movies, config, RUN)

    feed = read_table(spark, data_dir, "movie_feed")
    replay(
        _split_small_deliveries(feed.select([field.name for field in movies.fields])),
        start_query,
    )
    appended_rows = list_appended_rows(warehouse, data_dir, movies.tables)
    return appended_rows.selectExpr(
        "hash_key AS hk_movie", "detail AS movie_name", "ldts"
    )


def stream_sat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact, end-dated address history from a stream with late and out-of-order rows."""
    warehouse = Warehouse.scratch(spark)
    addresses = model("addresses")
    history = StreamingHistory(
        warehouse, addresses.table("address_sat"), "address_history"
    )

    def start_query(stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return history.start(candidates(stream, addresses, "address_sat"), config)

    replay(
        _split_small_deliveries(read_table(spark, data_dir, "address_feed")),
        start_query,
    )
    return history.read()


def stream_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each person's latest address from a stream. Older records never overwrite newer ones."""
    warehouse = Warehouse.scratch(spark)
    feed = read_table(spark, data_dir, "address_feed")

    def stage_addresses(df: DataFrame) -> DataFrame:
        staged = stage(df, model("addresses"), RUN)
        return staged.select("hk_person", "person_name", "address", "ldts", "row_id")

    def start_query(stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return start_latest_upsert(
            stage_addresses(stream), target_table, ["ldts", "row_id"], config
        )

    schema = stage_addresses(feed).schema
    target_table = KeyedTable(
        warehouse, "addresses", "current_address", schema, "hk_person"
    )
    replay(_split_small_deliveries(feed), start_query)
    return target_table.read()


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed addresses that are more than a day late to a side table and return it."""
    router = LateRowRouter(
        Warehouse.scratch(spark), "addresses", "seen_at", "delivered_at"
    )
    event_time_sql = (
        f"IF({is_filled('person_name')}, {parse('ldts', 'TIMESTAMP')}, NULL) AS seen_at"
    )

    def start_query(stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return router.start(stream.selectExpr("*", event_time_sql), config)

    replay(
        split_by_days(read_table(spark, data_dir, "address_feed"), "delivered_at"),
        start_query,
    )
    late_rows = router.table("late").read()
    return late_rows.selectExpr("row_id", "person_name", "seen_at AS ldts", "watermark")


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each movie CSV file once on arrival and return the ingestion log."""
    ingestion = FileIngestion(Warehouse.scratch(spark), upload_model())
    uploads = split_by_number(read_table(spark, data_dir, "movie_files"), "file_id")
    replay_files(uploads, land_uploads, ingestion.start)
    return ingestion.table("log").read().drop("file_path")


def _split_deliveries(feed: DataFrame) -> list[DataFrame]:
    return split_by_time(feed, "delivered_at")


def _split_small_deliveries(feed: DataFrame) -> list[DataFrame]:
    """Like :func:`_split_deliveries`, but also split by ``row_id`` if there are too few distinct timestamps."""
    batches = _split_deliveries(feed)
    return (
        batches
        if len(batches) == 3
        else [chunk for batch in batches for chunk in split_by_number(batch, "row_id")]
    )
