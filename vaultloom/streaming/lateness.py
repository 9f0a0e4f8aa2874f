"""Route late-arriving rows to a separate table instead of dropping them.

Spark's watermark drops late rows and advances with every micro-batch, so what counts as late
depends on batch timing. This watermark advances once per arrival day and is backed by a table, so
routing is the same in a live run, after a restart and in a backfill.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultloom.execution import run_in_parallel
from vaultloom.functions.sql import quoted
from vaultloom.functions.times import utc_day
from vaultloom.operators.skew import lookup_small
from vaultloom.streaming.runner import StreamConfig
from vaultloom.warehouse import BatchTable, KeyedTable, Warehouse


@dataclass(frozen=True)
class LateRowRouter:
    """Routes each row of a stream to exactly one of the tables ``timely``, ``late`` or ``left_out``.

    A row's ``watermark`` is the maximum ``event_time`` that arrived on earlier UTC days, minus
    ``delay``. Rows older than their watermark go to ``late``; rows with a null event time go to ``left_out``.
    """

    warehouse: Warehouse
    namespace: str
    event_time: str
    arrival_time: str
    delay: timedelta = timedelta(days=1)

    def table(self, name: str) -> BatchTable:
        """Return the ``timely``, ``late`` or ``left_out`` table."""
        return BatchTable(self.warehouse, self.namespace, name)

    def start(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start routing a stream. Its arrival days must be in chronological order."""
        return config.for_each_batch(stream, self.route)

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route one micro-batch to the output tables. This operation is idempotent."""
        event_time = quoted(self.event_time)
        dated_df = batch_df.selectExpr(
            "*", f"{utc_day(quoted(self.arrival_time))} AS _day"
        )
        batch_max_df = dated_df.groupBy("_day").agg(
            F.max(self.event_time).alias("peak")
        )
        daily_max = KeyedTable(
            self.warehouse, self.namespace, "daily_peaks", batch_max_df.schema, "_day"
        )
        stored_df = daily_max.read().withColumnRenamed("peak", "earlier")
        daily_max.upsert(
            batch_max_df.join(stored_df, "_day", "left").withColumn(
                "peak", F.greatest("peak", "earlier")
            )
        )
        watermarked_df = lookup_small(
            dated_df, self._watermarks(daily_max.read()), ["_day"]
        ).drop("_day")
        route_conditions = {
            "timely": f"{event_time} >= coalesce(watermark, {event_time})",
            "late": f"{event_time} < watermark",
            "left_out": f"{event_time} IS NULL",
        }
        run_in_parallel(
            self.warehouse.spark,
            lambda name: self.table(name).write(
                batch_id, watermarked_df.where(route_conditions[name])
            ),
            route_conditions,
        )

    def _watermarks(self, daily_max_df: DataFrame) -> DataFrame:
        """Compute the watermark for each arrival day. The unpartitioned window sorts only one row per day."""
        prior_days_window = (
            "OVER (ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        delay_micros = self.delay // timedelta(microseconds=1)
        return (
            daily_max_df.groupBy("_day")
            .agg(F.unix_micros(F.max("peak")).alias("peak"))
            .selectExpr(
                "_day",
                f"timestamp_micros(max(peak) {prior_days_window} - {delay_micros}) AS watermark",
            )
        )
