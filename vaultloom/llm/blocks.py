"""Compute corpus-wide fingerprint counts for each block of a corpus.

A corpus has about one fingerprint per word, so one row per fingerprint would be many times larger
than the text. Instead, texts are hash-partitioned into blocks by key. Each block counts its
fingerprints locally and sends one packed row to each hash bucket. The bucket sums the counts and
returns only those of fingerprints that occur more than once. Even a very frequent fingerprint is
sent to its bucket at most once per block.

Fingerprints are compared only by bucket and 32 additional bits. Counts are therefore consistent
across blocks and never underestimated, but about one in 4,000 is overestimated. Use them for
ordering and pruning, never as proof of equality.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import lengths_to_offsets, pack, runs, unpack
from vaultloom.llm.frames import BATCH_BYTES, task_count, total
from vaultloom.operators.skew import find_hot_keys

CorpusCounts = Callable[[np.ndarray], np.ndarray]

_BLOCKS_PER_BUCKET = 3
_MESSAGE_SCHEMA = "block BIGINT, bucket BIGINT, tails BINARY, counts BINARY"


def map_blocks_with_counts(
    rows: DataFrame,
    compute_fingerprints: Callable[[pa.Table], np.ndarray],
    process_block: Callable[[pa.Table, CorpusCounts], pa.Table],
    schema: str,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count fingerprints across all blocks of ``rows``, then apply ``process_block`` to each block.

    Args:
        rows: ``text``, plus ``doc_id`` and any other key columns. Duplicate rows are collapsed into
            one with a ``copies`` count, so that they cannot overflow a block.
        compute_fingerprints: Returns a block's uniformly distributed 64-bit hashes. Every occurrence is counted.
        process_block: Builds rows matching ``schema`` from a block and a lookup of its fingerprint counts.
        block_bytes: Target text size per block. Larger blocks need more memory but shuffle fewer rows.
    """
    total_bytes = total(rows, "octet_length(text)")
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    num_buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)
    num_partitions = task_count(rows.sparkSession, total_bytes)

    def to_bucketed_hashes(hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) % num_buckets) << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def build_count_requests(block: pa.Table) -> pa.Table:
        local_hashes = np.sort(to_bucketed_hashes(compute_fingerprints(block)))
        first_indices, counts = runs(local_hashes)
        local_hashes = local_hashes[first_indices]
        starts, lengths = runs(local_hashes >> 32)
        block_ids = np.full(len(starts), block["block"][0].as_py())
        return _build_messages(
            block_ids,
            local_hashes[starts] >> 32,
            lengths_to_offsets(lengths),
            local_hashes,
            counts,
        )

    def process_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        low_bits, offsets = unpack(responses["tails"], np.uint32)
        repeated_hashes = (
            np.repeat(responses["bucket"].to_numpy(), np.diff(offsets)) << 32 | low_bits
        )
        repeated_hashes = np.append(repeated_hashes, np.iinfo(np.int64).max)
        counts = np.append(unpack(responses["counts"], np.uint32)[0], 1)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            query_hashes = to_bucketed_hashes(hashes)
            indices = np.searchsorted(repeated_hashes, query_hashes)
            return np.where(
                repeated_hashes[indices] == query_hashes, counts[indices], 1
            )

        return process_block(block, lookup_counts)

    # Both passes reuse the same exchange, so the texts are shuffled only once.
    keys = [name for name in rows.columns if name != "text"]
    blocks_df = (
        _preaggregate_hot_keys(rows, keys)
        .withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(num_blocks)))
        .repartition(num_partitions, "block")
        .transform(_sum_copies, ["block", *keys])
    )
    responses_df = (
        blocks_df.groupBy("block")
        .applyInArrow(build_count_requests, _MESSAGE_SCHEMA)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_resolve_count_requests, _MESSAGE_SCHEMA)
        .repartition(num_partitions, "block")
    )
    aliased_df = blocks_df.toDF(*blocks_df.columns)
    return (
        aliased_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(process_with_counts, schema)
    )


def _preaggregate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``copies`` column and pre-aggregate hot ``doc_id`` values, whose rows may all hash to one block."""
    weighted_df = rows.withColumn("copies", F.lit(1).cast("long"))
    hot_keys = find_hot_keys(rows, ["doc_id"])
    if not hot_keys:
        return weighted_df
    is_hot = F.expr(hot_keys.condition)
    return weighted_df.where(~is_hot).unionByName(
        _sum_copies(weighted_df.where(is_hot), keys)
    )


def _sum_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.any_value("text").alias("text"), F.sum("copies").alias("copies")
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    low_bits, offsets = unpack(questions["tails"], np.uint32)
    _, inverse_indices = np.unique(low_bits, return_inverse=True)
    counts = np.bincount(inverse_indices, unpack(questions["counts"], np.uint32)[0])[
        inverse_indices
    ]
    is_repeated = counts > 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    responses = _build_messages(
        questions["block"],
        questions["bucket"],
        offsets,
        low_bits[is_repeated],
        counts[is_repeated],
    )
    return responses.filter(np.diff(offsets) > 0)


def _build_messages(
    block_ids, bucket_ids, offsets: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": block_ids,
            "bucket": bucket_ids,
            "tails": pack(offsets, hashes.astype(np.uint32)),
            "counts": pack(offsets, np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)),
        }
    )
