"""Record timestamps, and counts and deduplication over tumbling windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultloom.execution import default_setting
from vaultloom.model import Layout, Partitioning
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.upserts import merge_latest
from vaultloom.streaming.runner import StreamConfig
from vaultloom.warehouse import Warehouse

WINDOW_DURATION = "15 seconds"
_STATE_PARTITIONS = "8"
_WINDOW_DAY_PARTITIONING = Partitioning.by_day("window_start")


def stamp(
    rows: DataFrame, output_column: str, time_column: str | None = None
) -> DataFrame:
    """Add a timestamp column, using ``time_column`` if given and the processing time otherwise."""
    return rows.withColumn(
        output_column, F.col(time_column) if time_column else F.current_timestamp()
    )


def count_by_window(
    rows: DataFrame, time: str, duration: str = WINDOW_DURATION
) -> DataFrame:
    """Return the row count and first and last timestamps per epoch-aligned window of a batch or stream."""
    return (
        rows.groupBy(F.window(time, duration))
        .agg(
            F.count("*").alias("row_count"),
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def start_window_counts(
    stream: DataFrame,
    time: str,
    warehouse: Warehouse,
    namespace: str,
    name: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Start a query that upserts :func:`count_by_window` results, rewriting only the affected daily partitions.

    State is one row per window regardless of input volume, and late rows are never dropped. To
    evict old windows instead, set a watermark on ``stream``.
    """
    counts_df = count_by_window(stream, time)
    layout = Layout(namespace, name, counts_df.schema, _WINDOW_DAY_PARTITIONING)
    warehouse.create(layout)

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        affected_days = _WINDOW_DAY_PARTITIONING.values_of(updates_df)
        stored_df = warehouse.read_partitions(layout, affected_days)
        merged_df = merge_latest(stored_df, updates_df, "window_start", ["row_count"])
        warehouse.replace_partitions(layout, affected_days, merged_df)

    # Use few state partitions: the state is small, and each partition writes files on every batch.
    with default_setting(
        stream.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return config.for_each_batch(counts_df, upsert_batch, output_mode="update")


def start_window_dedup(
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    warehouse: Warehouse,
    namespace: str,
    name: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Start a query that deduplicates by key and window, appending each row with its ``window_start``.

    Spark's ``dropDuplicates`` must either keep every (window, key) pair in state or drop late rows.
    This query uses the target table as its state: each batch is anti-joined against only the daily
    partitions it touches, starting from its earliest window.
    """
    windowed_df = stream.withColumn(
        "window_start", F.window(time, WINDOW_DURATION).start
    )
    layout = Layout(namespace, name, windowed_df.schema, _WINDOW_DAY_PARTITIONING)
    dedup_keys = ["window_start", *keys]
    warehouse.create(layout)

    def append_new_rows(batch_df: DataFrame, _: int) -> None:
        by_day = batch_df.groupBy(F.expr(_WINDOW_DAY_PARTITIONING.expression))
        min_start_by_day = dict(
            by_day.agg(F.unix_micros(F.min("window_start"))).collect()
        )
        min_start = F.timestamp_micros(F.lit(min(min_start_by_day.values(), default=0)))
        stored_df = warehouse.read_partitions(layout, min_start_by_day).where(
            F.col("window_start") >= min_start
        )
        deduplicated_df = first_per_key(
            batch_df, dedup_keys, least=dict.fromkeys([time, *stream.columns])
        )
        warehouse.append(
            layout, deduplicated_df.join(stored_df, dedup_keys, "left_anti")
        )

    return config.for_each_batch(windowed_df, append_new_rows)
