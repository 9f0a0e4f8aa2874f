"""Helpers for concurrent Spark actions, partitioning, caching and session configuration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8
_TINY_INPUT_BYTES = 1 << 20
_LARGE_INPUT_BYTES = 32 << 20
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


@contextmanager
def started(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit independent Spark actions in the caller's job group and yield their futures.

    Exiting the context waits for all actions, so none keeps writing in the background after a failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with started(spark, action, items) as futures:
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from the file listing. Unknown sizes yield a very large value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer splits than the cluster has cores.

    Tiny inputs and scans that already have enough partitions are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(rows) < _TINY_INPUT_BYTES
        or rows.rdd.getNumPartitions() >= parallelism
    ):
        return rows
    return rows.repartition(parallelism)


def rebalance_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions skewed by a filter, unless the input is tiny.

    Large inputs are counted first and skip the shuffle if no partition exceeds twice the average rows per core.
    """
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= _LARGE_INPUT_BYTES:
        max_rows, total_rows = (
            rows.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        if (
            total_rows
            and max_rows * rows.sparkSession.sparkContext.defaultParallelism
            <= 2 * total_rows
        ):
            return rows
    return rows if input_bytes < _TINY_INPUT_BYTES else rows.hint("rebalance")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    # By default, Spark does not coalesce small shuffle partitions in a cached plan.
    with default_setting(rows.sparkSession, _ADAPT_CACHED_PLANS, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    Contexts may overlap across threads. The value stays set until the last one exits.
    """
    with _settings_lock:
        is_managed = (spark, key) in _setting_ref_counts or spark.conf.get(
            key, None
        ) is None
        if is_managed:
            spark.conf.set(key, value)
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            if is_managed:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
