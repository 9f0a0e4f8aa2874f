"""Detect benchmark contamination in documents with a single-pass Aho-Corasick scan."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.execution import union_all
from vaultloom.llm.arrays import merge_intervals
from vaultloom.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    select_keyed_texts,
    store,
    make_text_udf,
    select_texts,
    total,
)
from vaultloom.llm.words import ALPHANUMERIC, TokenizedTexts
from vaultloom.storage import temporary_folder

WINDOW_WORDS = 10
# An automaton uses about 50x the byte size of its windows in each Python worker.
AUTOMATON_BYTES = 4 << 20

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int32())
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)
_MATCH_RESULT_DDL = "n_words BIGINT, spans ARRAY<STRUCT<first_word INT, end_word INT, start INT, end INT>>, item_ids ARRAY<STRING>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched ``spans``, their ``item_ids`` and ``n_hit`` for each row.

    Both inputs are tokenised into words of ASCII alphanumerics and non-ASCII characters, with A-Z
    lowercased. ``benchmark`` has ``item_id`` and ``text`` columns; an item may have several rows,
    such as a question and its answer. Every sequence of ``window`` consecutive words is a search
    pattern, and shorter texts are matched in full. A span is a maximal run of matched words, given
    as word offsets ``[first_word, end_word)`` and as UTF-8 byte offsets ``[start, end)`` into the
    original text. ``item_ids`` are deduplicated and sorted as strings.

    Null text has no words. Items with a null id still match but are omitted from ``item_ids``, and
    duplicate items count once. Each row is scanned independently, including duplicates and rows
    with a null ``doc_id``.

    The corpus is not shuffled as long as the windows fit in ``automaton_bytes``. Otherwise they are
    sharded across several automata, each requiring its own scan, and the matches are merged.
    """
    df, matches = _with_contamination_matches(
        select_texts(docs), benchmark, window, automaton_bytes
    )
    return df.select("doc_id", matches.alias("found")).selectExpr(
        "doc_id",
        "found.*",
        "aggregate(found.spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`find_contamination` matches, preserving all columns."""
    df, matches = _with_contamination_matches(docs, benchmark, window, automaton_bytes)
    return df.where(F.size(matches["spans"]) == 0).drop(
        *df.columns[len(docs.columns) :]
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each distinct, normalised ``window`` per ``item_id``, padded with a space at both ends."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)

        def get_text_windows(text_idx: int) -> list[bytes]:
            padded_text = words.spaced(text_idx)
            space_offsets = words.spaces(text_idx).tolist()
            ends = space_offsets[max(1, min(window, len(space_offsets) - 1)) :]
            return sorted(
                {
                    padded_text[start : end + 1]
                    for start, end in zip(space_offsets, ends)
                }
            )

        return pa.array(map(get_text_windows, range(len(texts))), pa.list_(pa.binary()))

    windows = make_text_udf(lambda: extract_windows, "ARRAY<BINARY>")(
        F.col("text").cast("string")
    )
    return benchmark.select(
        F.col("item_id").cast("string"), F.explode(windows).alias("window")
    ).distinct()


def _with_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, automaton_bytes: int
) -> tuple[DataFrame, Column]:
    """Return ``docs``, possibly with a helper column appended, and an expression for each row's matches."""
    if window < 1:
        raise ValueError("window must be at least 1")
    with temporary_folder(docs.sparkSession) as folder:
        matchers = _build_matchers(
            store(benchmark_windows(benchmark, window), folder), automaton_bytes
        )
        first_shard_matches = next(matchers)("text")
        # Wrap the UDF in explode so it is evaluated once for both the filter and the output.
        scans = (
            select_keyed_texts(docs).select(
                *ROW_KEY, F.explode(F.array(matcher("text")))
            )
            for matcher in matchers
        )
        other_shard_matches = [
            store(scan_df.where("size(col.spans) > 0"), folder) for scan_df in scans
        ]
        if not other_shard_matches:
            return docs, first_shard_matches
        matches_by_key = store(
            union_all(other_shard_matches)
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("col").alias("found"))
        )
    joined_df, matches_col = join_by_row_key(docs, matches_by_key, "found")
    return joined_df, _merge_matches(
        F.array_append(F.coalesce(matches_col, F.array()), first_shard_matches)
    )


def _build_matchers(
    windows: DataFrame, automaton_bytes: int
) -> Iterator[Callable[[str], Column]]:
    """Yield a matcher UDF per shard of windows. Shards are sized up front to bound each collect to the driver."""
    total_bytes = total(windows, "length(window) + coalesce(octet_length(item_id), 0)")
    num_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    for shard_id in range(num_shards):
        shard = windows.where(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards)) == shard_id
        ).toArrow()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        grouped = shard.group_by("window").aggregate([("item_id", "distinct")])
        patterns = grouped["window"].to_pylist()
        for pattern_id, pattern in enumerate(patterns):
            automaton.add_word(pattern.decode("latin-1"), pattern_id)
        automaton.make_automaton()
        lengths = np.array([pattern.count(b" ") - 1 for pattern in patterns], np.int64)
        items = grouped["item_id_distinct"].combine_chunks()
        broadcast = windows.sparkSession.sparkContext.broadcast(
            (automaton if patterns else None, lengths, items)
        )
        yield make_text_udf(
            lambda broadcast=broadcast: partial(_scan, *broadcast.value),
            _MATCH_RESULT_DDL,
        )


def _scan(
    automaton: ahocorasick.Automaton | None,
    lengths: np.ndarray,
    items: pa.Array,
    texts: pa.Array,
) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)

    def find_matches(text_idx: int) -> tuple[list, list]:
        # Latin-1 maps each byte to one character, so the automaton reports byte offsets.
        matches = (
            list(automaton.iter(words.spaced(text_idx).decode("latin-1")))
            if automaton
            else []
        )
        if not matches:
            return [], []
        end_offsets, pattern_ids = np.array(matches).T
        ends = np.searchsorted(words.spaces(text_idx), end_offsets)
        _, starts, ends = merge_intervals(
            np.zeros_like(ends), ends - lengths[pattern_ids], ends
        )
        spans = [
            (*span, *words.byte_span(text_idx, *span))
            for span in zip(starts.tolist(), ends.tolist())
        ]
        return spans, sorted(
            items.take(np.unique(pattern_ids)).flatten().unique().to_pylist()
        )

    return pa.array(
        [
            (count, *find_matches(text_idx))
            for text_idx, count in enumerate(words.counts.tolist())
        ],
        _MATCH_RESULT_TYPE,
    )


def _merge_matches(matches: Column) -> Column:
    """Merge the per-shard match results for each text."""

    def merge_results(results: list[dict]) -> tuple[int, list, list]:
        spans: list[dict] = []
        for span in sorted(
            (span for result in results for span in result["spans"]),
            key=itemgetter("start"),
        ):
            if not spans or span["first_word"] > spans[-1]["end_word"]:
                spans.append(span)
            elif span["end"] > spans[-1]["end"]:
                spans[-1].update(end_word=span["end_word"], end=span["end"])
        return (
            results[0]["n_words"],
            spans,
            sorted({item_id for result in results for item_id in result["item_ids"]}),
        )

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(merge_results, batch.to_pylist())), _MATCH_RESULT_TYPE)

    return F.arrow_udf(apply, _MATCH_RESULT_DDL)(matches)
