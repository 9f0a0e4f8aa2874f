"""Classify keys as definitely new or possibly stored, without reading the hub.

Uses a blocked Bloom filter stored as a table: each key sets a few bits in one 64-bit word.
It is built with an aggregation and probed with a join, so it has no size limit. It uses two
bytes per key, versus 32 for the key itself, with a false positive rate of roughly 0.5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import quoted

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def build_bloom_filter(stored_df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on a key column, as rows of ``word_no``, ``bits`` and the word count ``words``."""
    (num_keys,) = stored_df.agg(F.approx_count_distinct(key)).first()
    num_words = num_keys // _KEYS_PER_WORD + 1
    return (
        _with_bloom_position(stored_df, key, num_words)
        .groupBy("word_no")
        .agg(F.bit_or("_mask").alias("bits"))
        .selectExpr("*", f"{num_words}L AS words")
    )


def probe_bloom_filter(
    rows: DataFrame, key: str, bloom_filter_df: DataFrame
) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct keys. False means the key is definitely new."""
    (num_words,) = bloom_filter_df.select("words").first() or (1,)
    return (
        _with_bloom_position(rows, key, num_words)
        .join(bloom_filter_df.selectExpr("word_no", "bits AS _bits"), "word_no", "left")
        .selectExpr("*", "(coalesce(_bits, 0) & _mask) = _mask AS maybe_stored")
        .drop("word_no", "_bits", "_mask")
    )


def _with_bloom_position(rows: DataFrame, key: str, num_words: int) -> DataFrame:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return (
        rows.selectExpr("*", f"xxhash64({quoted(key)}) AS _hash")
        .selectExpr(
            "*",
            f"pmod(xxhash64(_hash), {num_words}) AS word_no",
            f"{' | '.join(bit_exprs)} AS _mask",
        )
        .drop("_hash")
    )
