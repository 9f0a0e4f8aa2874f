"""Start streaming queries and replay table data through them for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vaultloom.execution import cached, default_setting, rebalance_partitions
from vaultloom.session import LISTING_PARALLELISM_SETTING
from vaultloom.storage import join_path, make_folder, temporary_folder

LIVE_TRIGGER_INTERVAL = "15 seconds"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger mode for a streaming query.

    A ``live`` query triggers every 15 seconds until stopped. Otherwise, the query processes all
    available data and terminates. Both modes resume from the checkpoint on restart.
    """

    checkpoint: str
    live: bool = False

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a configured writer with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": LIVE_TRIGGER_INTERVAL}
            if self.live
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID.

        Each batch is cached so that it is read only once.
        """

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                process_batch(batch_df, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            process_cached_batch
        )
        return self.start(writer)


def replay_files(
    batches: Sequence[DataFrame],
    write_batch: Callable[[DataFrame, str], None],
    start_query: Callable[[str, StreamConfig], StreamingQuery],
) -> None:
    """Write each batch to a landing directory and run a streaming query until it has caught up.

    ``start_query`` receives the landing directory. The query stops after each batch and restarts
    from its checkpoint for the next.
    """
    spark = batches[0].sparkSession
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    # Batches are often ranges of a single table, and each should still yield an input split per core.
    min_partitions = str(len(batches) * spark.sparkContext.defaultParallelism)
    with temporary_folder(spark) as temp_dir, default_setting(
        spark, LISTING_PARALLELISM_SETTING, listing_tasks
    ):
        landing_dir = make_folder(spark, join_path(temp_dir, "landing"))
        for batch_df in batches:
            with default_setting(spark, _MIN_PARTITIONS_SETTING, min_partitions):
                write_batch(rebalance_partitions(batch_df), landing_dir)
            start_query(
                landing_dir, StreamConfig(join_path(temp_dir, "progress"))
            ).awaitTermination()


def replay(
    batches: Sequence[DataFrame],
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
) -> None:
    """Run :func:`replay_files` with Parquet files, passing ``start_query`` a streaming DataFrame of their rows."""
    reader = batches[0].sparkSession.readStream.schema(batches[0].schema)
    replay_files(
        batches,
        lambda df, landing_dir: df.write.parquet(landing_dir, mode="append"),
        lambda landing_dir, config: start_query(reader.parquet(landing_dir), config),
    )
