"""Bulk-write rows into a few table partitions without shuffling by the partition column.

For a small write, shuffling by partition avoids many small files. A large write fills a file per task
and partition anyway, so each task writes its rows directly, using concurrent output file writers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.execution import default_setting, estimate_input_bytes
from vaultloom.model import Layout

LEAST_FILE_ROWS = 5_000
_MIN_ROW_BYTES = 20
_ROWS_PER_TASK = 1_000_000
# Each open file buffers a row group, so these two limits bound per-task memory usage.
_OPEN_FILES = 64
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class DirectWriter:
    """Configures a direct write with the given number of ``tasks``.

    With zero tasks the writer is falsy and a no-op, and the store shuffles the rows by partition instead.
    """

    layout: Layout
    tasks: int = 0

    @classmethod
    def of(cls, rows: DataFrame, layout: Layout) -> DirectWriter:
        """Count ``rows`` by partition and return a writer that is enabled only for a few large partitions."""
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        if estimate_input_bytes(rows) < num_cores * LEAST_FILE_ROWS * _MIN_ROW_BYTES:
            return cls(layout)
        partition_counts = (
            rows.groupBy(F.expr(layout.partitioning.expression))
            .count()
            .take(_OPEN_FILES)
        )
        total_rows = sum(row_count for _, row_count in partition_counts)
        if (
            len(partition_counts) == _OPEN_FILES
            or total_rows < num_cores * len(partition_counts) * LEAST_FILE_ROWS
        ):
            return cls(layout)
        return cls(
            layout, num_cores * math.ceil(total_rows / (num_cores * _ROWS_PER_TASK))
        )

    def __bool__(self) -> bool:
        return self.tasks > 0

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Sort within partitions before coalescing, so each task sorts only one shuffle partition at a time."""
        if not self:
            return rows
        return rows.sortWithinPartitions(
            F.expr(self.layout.partitioning.expression)
        ).coalesce(self.tasks)

    @contextmanager
    def settings(self, spark: SparkSession) -> Iterator[None]:
        """Enable concurrent output file writers within the context, so a task need not sort all its rows."""
        if not self:
            yield
            return
        with (
            default_setting(
                spark, "spark.sql.maxConcurrentOutputFileWriters", str(_OPEN_FILES)
            ),
            default_setting(spark, "parquet.block.size", str(_ROW_GROUP_BYTES)),
            use_zstd_compression(spark),
        ):
            yield


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet with Zstandard within the context. Unlike the default codec, it halves the size of hex hashes."""
    return default_setting(spark, "spark.sql.parquet.compression.codec", "zstd")
