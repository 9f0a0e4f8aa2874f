"""Detect hot keys and mitigate data skew in joins.

A placeholder business key can account for a third of a source's rows. Hot keys are detected
from a small sample, which affects only how rows are partitioned, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.execution import estimate_input_bytes
from vaultloom.functions.sql import literal, is_in, quoted

# Config key for the minimum row count at which a key is worth salting.
HOT_KEY_ROWS_SETTING = "spark.vaultloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000
_SAMPLED_PER_HOT_KEY = 50
# Converts the row count threshold into an input size in bytes.
_ESTIMATED_ROW_BYTES = 100

# Broadcast threshold: this many keys take tens of megabytes on each executor.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys detected in a set of key columns.

    Attributes:
        key_hash: SQL expression that hashes a row's key.
        pieces: Number of salt buckets for each hot key, indexed by key hash.
        rows: Estimated total row count across all hot keys.
    """

    key_hash: str
    pieces: Mapping[int, int]
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def condition(self) -> str:
        """SQL predicate that is true for rows with a hot key."""
        return is_in(self.key_hash, self.pieces)

    @property
    def piece_count(self) -> str:
        """SQL expression for the salt bucket count of a row's key, which is 1 unless the key is hot."""
        entries_sql = ", ".join(
            f"{literal(key)}, {num_buckets}" for key, num_buckets in self.pieces.items()
        )
        return f"IF({self.condition}, map({entries_sql})[{self.key_hash}], 1)"


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks used for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def sample_by_filter(rows: DataFrame, fraction: float) -> DataFrame:
    """Sample ``rows`` with a random filter, which, unlike ``sample``, runs before keys are hashed."""
    return rows.where(F.rand(seed=1) < fraction)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys whose row count exceeds half the average row count per shuffle task.

    Returns at most twice as many keys as there are tasks, regardless of input size. Only the key
    columns are read, so they should be cheap to compute. Sampling is skipped for inputs small
    enough for a single task.
    """
    # Cast so that both sides of a join produce the same hash even if their key types differ in width.
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {dtypes[key]})' for key in keys)})"
    min_rows = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if estimate_input_bytes(rows) < min_rows * _ESTIMATED_ROW_BYTES:
        return HotKeys(key_hash, {})
    max_hot_keys = 2 * get_shuffle_task_count(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / min_rows)
    sample_counts = dict(
        sample_by_filter(rows, fraction)
        .selectExpr(f"{key_hash} AS key")
        .rollup("key")
        .count()
        .where(f"count >= {min_rows * fraction}")
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    sample_size = sample_counts.pop(None, 0)
    hot_key_counts = {
        key: count
        for key, count in sample_counts.items()
        if count * max_hot_keys > sample_size
    }
    salt_buckets = {
        key: math.ceil(max_hot_keys * count / sample_size)
        for key, count in hot_key_counts.items()
    }
    return HotKeys(key_hash, salt_buckets, int(sum(hot_key_counts.values()) / fraction))


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``other``, which has few rows per key.

    Rows with a hot key are salted across several tasks, and only the matching rows in ``other`` are
    replicated to each. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(other, list(keys), how)
    # The partition ID spreads duplicate rows and, unlike a random number, is stable across retries.
    salt_sql = f"int(pmod(xxhash64(spark_partition_id(), *), {hot_keys.piece_count}))"
    salted_df = rows.selectExpr(
        "*", f"IF({hot_keys.condition}, {salt_sql}, 0) AS _salt"
    )
    replicated_df = other.selectExpr(
        "*", f"explode(sequence(0, {hot_keys.piece_count} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_small(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Broadcast-join a narrow ``other`` if its row count is small enough; otherwise use :func:`skew_join`.

    Pass the row count as ``size``, if already known, to avoid counting again.
    """
    if (other.count() if size is None else size) <= BROADCAST_ROWS:
        return rows.join(F.broadcast(other), list(keys), how)
    return skew_join(rows, other, keys, how)
