"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from vaultloom.execution import default_setting, ensure_parallelism
from vaultloom.llm.arrays import slice_by_size
from vaultloom.storage import materialize, unique_name

# This much text per batch keeps the intermediate arrays within tens of megabytes.
BATCH_BYTES = 2 << 20
TASK_BYTES = 24 << 20

# Composite key that distinguishes rows even when an id is null or shared by several texts. The variant
# is a 64-bit hash because 32 bits would risk collisions at tens of thousands of texts per id.
ROW_KEY = ("doc_id", "variant")

_ROW_KEY_SQL = ("bigint(doc_id) AS doc_id", "xxhash64(text) AS variant")
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_exprs``, partitioned to use all cores."""
    return ensure_parallelism(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            "coalesce(string(text), '') AS text",
            *extra_exprs,
        )
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`ROW_KEY` columns and ``text`` (null as empty)."""
    return docs.selectExpr(*_ROW_KEY_SQL, "coalesce(string(text), '') AS text")


def row_key() -> Column:
    """Return a document's :data:`ROW_KEY` as a struct, for use as a null-safe join key."""
    return F.struct(*map(F.expr, _ROW_KEY_SQL))


def join_by_row_key(
    docs: DataFrame, results: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left join one column of ``results`` to ``docs`` on the row key.

    Return the joined DataFrame and the unique name generated for that column. ``results`` must have
    at most one row per key. Unmatched rows get null.
    """
    key_col = unique_name("key")
    output_col = unique_name(column)
    lookup_df = results.select(
        F.struct(*ROW_KEY).alias(key_col), F.col(column).alias(output_col)
    )
    return (
        docs.join(lookup_df, row_key() == F.col(key_col), "left").drop(key_col),
        output_col,
    )


def make_text_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: DataType | str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that takes one string or binary column.

    ``make_batch_fn`` runs once per task. The function it returns is called on small batches, and
    values are never split across batches.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(batch).fill_null(0).to_numpy(), BATCH_BYTES
            ):
                yield batch_fn(batch[batch_slice])

    return F.arrow_udf(apply, result_type)


def apply_text_udf(docs: DataFrame, text_udf: Callable[[str], Column]) -> DataFrame:
    """Apply ``text_udf`` to each row's text and return ``doc_id`` with the fields of the resulting struct."""
    return (
        select_texts(docs)
        .select("doc_id", text_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` as compressed Parquet in the shared folder and clean up upstream shuffle files."""
    spark = rows.sparkSession
    with default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), default_setting(
        spark, _PARQUET_CODEC_SETTING, "zstd"
    ):
        return materialize(rows, folder)


def total(rows: DataFrame, expression: str) -> int:
    """Return the sum of an integer expression, or zero for an empty DataFrame."""
    return rows.selectExpr(f"sum({expression})").first()[0] or 0


def task_count(spark: SparkSession, size: int) -> int:
    """Return a task count for ``size`` bytes that bounds the data per task and uses all cores."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))


def compute_count_thresholds(
    counts: DataFrame, group_cols: Sequence[str], size: str, budget: int
) -> DataFrame:
    """Return each group's ``floor``: the lowest ``count`` such that rows at or above it fit in ``budget``.

    ``size`` is a SQL expression for the size of one row. Only the histogram of counts is sorted,
    and it has fewer than ``2 * sqrt(sum(count))`` rows.
    """
    count_desc_window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy(
        F.desc("count")
    )
    return (
        counts.groupBy(*group_cols, "count")
        .agg(F.expr(f"sum({size}) AS size"))
        .withColumn("size", F.sum("size").over(count_desc_window))
        .where(F.col("size") <= budget)
        .groupBy(*group_cols)
        .agg(F.min("count").alias("floor"))
    )
