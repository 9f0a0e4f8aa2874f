"""Remove substrings that already occur in an earlier document, using longest previous factors.

A *window* is the first ``min_bytes`` of a suffix. No corpus-wide suffix array is built. Instead,
suffixes are partitioned into buckets so that equal windows are always co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of about half its length.
   Adjacent windows usually share it, so their suffixes are shuffled together as one short *segment*.
2. A window whose anchor is unique in the corpus has no match, and is dropped before the shuffle.
3. The windows of a hot anchor would cause bucket skew. Each block of texts resolves those that it can
   with a local suffix array, and partitions the rest by a hash of the whole window.
4. Each bucket sorts the suffixes of its distinct segments, and finds their longest previous factors.

Hashes are used only for partitioning. Matches are determined by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.execution import union_all
from vaultloom.llm.arrays import (
    changes,
    flatten_bytes,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    lengths_to_row_indices,
    runs,
    slice_by_size,
)
from vaultloom.llm.blocks import CorpusCounts, map_blocks_with_counts
from vaultloom.llm.frames import (
    BATCH_BYTES,
    ROW_KEY,
    join_by_row_key,
    select_keyed_texts,
    store,
    task_count,
    total,
)
from vaultloom.llm.suffix_arrays import pack_uint64_prefixes, longest_previous_factors
from vaultloom.storage import temporary_folder

MIN_BYTES = 50
# An anchor is a hot key if it occurs more than this many times.
HOT_ANCHOR_THRESHOLD = 2048

_SEGMENT_WINDOWS = 32
# Shuffled segments take several times their stored size, so the shuffle is split into sequential waves.
_WAVES = 2
_CACHED_POSITIONS = 1 << 15
# ``bytes`` is null when all ``length`` bytes were already found to be duplicates within the block.
_SEGMENT_SCHEMA = "key INT, doc_id BIGINT, variant BIGINT, length INT, bytes BINARY, starts ARRAY<INT>"
_SPAN_SCHEMA = "doc_id BIGINT, variant BIGINT, start INT, end INT"


def deduplicate(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the remaining bytes (``kept``) for every row.

    Spans come from :func:`find_repeated_spans`. Null text is treated as empty. ``kept`` is
    byte-exact, so it may contain partial UTF-8 characters.
    """
    joined, spans_column = join_by_row_key(
        docs.select("doc_id", "text"), find_repeated_spans(docs, min_bytes), "spans"
    )
    return joined.selectExpr(
        "doc_id",
        "binary(coalesce(string(text), '')) AS bytes",
        f"coalesce({spans_column}, array()) AS spans",
    ).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans("bytes", "spans").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, length_column: str | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving the other columns.

    A character partly covered by a span is removed entirely. A row is dropped if the removal leaves only
    whitespace. Rows without spans, including null and empty texts, are unchanged. If ``docs`` has
    ``length_column``, it is set to the new character count of each modified text.
    """
    joined, spans_column = join_by_row_key(
        docs, find_repeated_spans(docs, min_bytes), "spans"
    )
    deduplicated_text = _remove_spans(
        F.col("text").cast("binary"), spans_column, whole_characters=True
    ).cast("string")
    is_unchanged = F.col(spans_column).isNull()
    joined = joined.withColumn("text", deduplicated_text).where(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    if length_column in docs.columns:
        joined = joined.withColumn(
            length_column,
            F.when(is_unchanged, F.col(length_column)).otherwise(F.length("text")),
        )
    return joined.drop(spans_column)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BATCH_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find the UTF-8 byte ranges covered by ``min_bytes``-long substrings that also occur under a smaller ``doc_id``.

    Returns the row key and the sorted, maximal, half-open ``spans`` of each row that has any.
    Matches never cross text boundaries, and are evaluated against the original input. Rows with the
    same ``doc_id`` do not match each other, and rows with a null ``doc_id`` are ignored.
    ``block_bytes`` and ``hot_anchor`` control the work per task and never change the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = docs.sparkSession
    with temporary_folder(spark) as temp_dir:
        segments = map_blocks_with_counts(
            _split_into_chunks(docs, min_bytes, block_bytes // 2),
            lambda block: _find_anchor_runs(*flatten_bytes(block["text"]), min_bytes)[
                2
            ],
            partial(_build_segments, min_bytes=min_bytes, hot_anchor=hot_anchor),
            _SEGMENT_SCHEMA,
            block_bytes,
        )
        segments = store(segments, temp_dir)
        total_bytes = total(segments, "length")
        bucketed = segments.withColumn(
            "key", F.pmod("key", F.lit(max(1, math.ceil(total_bytes / block_bytes))))
        )
        num_waves = min(_WAVES, task_count(spark, total_bytes) // task_count(spark, 0))
        spans_per_wave = (
            bucketed.where(F.col("key") % num_waves == wave)
            .repartition(task_count(spark, total_bytes // num_waves), "key")
            .groupBy("key")
            .applyInArrow(
                lambda bucket: _find_matching_spans(bucket, min_bytes), _SPAN_SCHEMA
            )
            for wave in range(num_waves)
        )
        return store(
            _merge_spans(union_all(store(spans, temp_dir) for spans in spans_per_wave))
        )


def _split_into_chunks(docs: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split long texts into overlapping chunks, so that each window is contained in exactly one chunk."""
    return (
        select_keyed_texts(docs)
        .where(f"doc_id IS NOT NULL AND octet_length(text) >= {min_bytes}")
        .withColumn("text", F.col("text").cast("binary"))
        .selectExpr(
            *ROW_KEY,
            f"""inline(transform(
                sequence(0, length(text) - {min_bytes}, {stride}),
                n -> struct(n AS origin, substr(text, n + 1, {stride + min_bytes - 1}) AS text)))""",
        )
    )


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the anchor of every full window in ``data``."""
    ngram_bytes = max(8, min_bytes // 16 * 8)
    prefixes = pack_uint64_prefixes(data).astype(np.uint64)
    num_ngrams = len(data) - ngram_bytes + 1
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes = (
            hashes ^ (hashes >> 32) ^ prefixes[offset : offset + num_ngrams]
        ) * 0x9E3779B97F4A7C15
    ngrams_covered = 1
    ngrams_per_window = min_bytes - ngram_bytes + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        ngrams_covered = ngrams_covered + step
    return hashes


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor of each run of windows that share an anchor within a text."""
    batch_starts = range(0, len(data) - min_bytes + 1, _CACHED_POSITIONS)
    anchors = np.concatenate(
        [
            _compute_anchors(data[n : n + _CACHED_POSITIONS + min_bytes - 1], min_bytes)
            for n in batch_starts
        ]
    )
    is_run_start = changes(anchors)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    limits = np.repeat(
        offsets[1:] - min_bytes + 1, np.diff(np.searchsorted(starts, offsets))
    )
    window_counts = np.minimum(np.append(starts[1:], len(anchors)), limits) - starts
    has_windows = window_counts > 0
    return (
        starts[has_windows],
        window_counts[has_windows],
        mix64(anchors[starts[has_windows]]),
    )


def _build_segments(
    block: pa.Table, corpus_counts: CorpusCounts, min_bytes: int, hot_anchor: int
) -> pa.Table:
    """Return a block's candidate segments for matching, and the duplicate spans resolved within the block."""
    data, offsets = flatten_bytes(block["text"])
    starts, window_counts, anchors = _find_anchor_runs(data, offsets, min_bytes)
    anchor_counts = corpus_counts(anchors)
    is_hot = anchor_counts > hot_anchor
    shared_runs = np.flatnonzero((anchor_counts > 1) & ~is_hot)

    def build_rows(
        keys: np.ndarray, positions: np.ndarray, lengths: np.ndarray, content: pa.Array
    ) -> pa.Table:
        source_rows = block.select([*ROW_KEY, "origin"]).take(
            np.searchsorted(offsets, positions, "right") - 1
        )
        offsets_in_chunk = (
            positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
        )
        columns = [
            keys.astype(np.int32),
            source_rows["doc_id"],
            source_rows["variant"],
            lengths.astype(np.int32),
            content,
        ]
        offsets_in_doc = (offsets_in_chunk + source_rows["origin"].to_numpy()).astype(
            np.int32
        )
        return pa.table(
            [*columns, offsets_in_doc], ["key", *ROW_KEY, "length", "bytes", "start"]
        )

    segment_counts = -(-window_counts[shared_runs] // _SEGMENT_WINDOWS)
    run_ids = np.repeat(shared_runs, segment_counts)
    shifts = concat_ranges(0, segment_counts) * _SEGMENT_WINDOWS
    lengths = (
        np.minimum(window_counts[run_ids] - shifts, _SEGMENT_WINDOWS) + min_bytes - 1
    )
    regular_rows = build_rows(
        anchors[run_ids],
        starts[run_ids] + shifts,
        lengths,
        _extract_byte_ranges(data, starts[run_ids] + shifts, lengths),
    )

    hot_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
    row_indices = np.searchsorted(offsets, hot_starts, "right") - 1
    doc_ids = block["doc_id"].to_numpy()[row_indices]
    is_repeat = (
        longest_previous_factors(data, hot_starts, doc_ids, min_bytes, min_bytes) > 0
    )
    _, span_starts, span_ends = merge_intervals(
        row_indices[is_repeat], hot_starts[is_repeat], hot_starts[is_repeat] + min_bytes
    )
    resolved_rows = build_rows(
        mix64(span_starts.astype(np.uint64)),
        span_starts,
        span_ends - span_starts,
        pa.nulls(len(span_starts), pa.binary()),
    )
    first_starts = hot_starts[~is_repeat]
    lengths = np.full(len(first_starts), min_bytes)
    hot_rows = build_rows(
        _hash_windows(data, first_starts, min_bytes),
        first_starts,
        lengths,
        _extract_byte_ranges(data, first_starts, lengths),
    )

    # Group identical segments within a text so that each is shuffled once, with all its start offsets.
    segments = pa.concat_tables([regular_rows, resolved_rows, hot_rows])
    grouped = segments.group_by(
        segments.column_names[:-1], use_threads=False
    ).aggregate([("start", "list")])
    return grouped.rename_columns({"start_list": "starts"})


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = int(lengths.max(initial=1))
    padded = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )[starts]
    return pack(
        lengths_to_offsets(lengths), padded[np.arange(max_length) < lengths[:, None]]
    )


def _hash_windows(data: np.ndarray, starts: np.ndarray, min_bytes: int) -> np.ndarray:
    prefixes = pack_uint64_prefixes(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, min_bytes - 8, 8), min_bytes - 8]:
        hashes = mix64(hashes ^ prefixes[starts + offset])
    return hashes


def _first_occurrence_mask(bucket: pa.Table) -> np.ndarray:
    """Flag the segments that have non-null bytes and no duplicate with a smaller ``doc_id``."""
    encoded = bucket["bytes"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    doc_ids = bucket["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return (doc_ids == min_doc_ids[codes]) & bucket["bytes"].is_valid().to_numpy()


def _find_matching_spans(bucket: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of a bucket's suffixes whose longest previous factor covers a full window.

    Suffixes of identical segments would tie to the last byte, which is the sort's worst case. Only the
    earliest occurrence is sorted: it is the previous factor of its duplicates, and of everything they match.
    """
    is_first = _first_occurrence_mask(bucket)
    first_rows = np.flatnonzero(is_first)
    duplicate_rows = np.flatnonzero(~is_first)
    data, offsets = flatten_bytes(bucket["bytes"].take(first_rows))
    window_counts = np.diff(offsets) - min_bytes + 1
    suffix_starts = concat_ranges(offsets[:-1], window_counts)
    segment_indices = lengths_to_row_indices(window_counts)
    doc_ids = bucket["doc_id"].to_numpy()[first_rows][segment_indices]
    matches = np.flatnonzero(
        longest_previous_factors(data, suffix_starts, doc_ids, min_bytes, min_bytes)
    )
    run_starts, run_lengths = runs(suffix_starts[matches] - np.arange(len(matches)))
    matched_segments = segment_indices[matches[run_starts]]

    row_indices = np.concatenate([first_rows[matched_segments], duplicate_rows])
    span_offsets = np.concatenate(
        [
            suffix_starts[matches[run_starts]] - offsets[matched_segments],
            np.zeros_like(duplicate_rows),
        ]
    )
    lengths = np.concatenate(
        [run_lengths + min_bytes - 1, bucket["length"].to_numpy()[duplicate_rows]]
    )
    occurrences = bucket["starts"].combine_chunks().take(row_indices)
    parent_indices = pc.list_parent_indices(occurrences).to_numpy()
    starts = occurrences.flatten().to_numpy() + span_offsets[parent_indices]
    spans = (
        bucket.select(ROW_KEY)
        .take(row_indices[parent_indices])
        .append_column("start", pa.array(starts, pa.int32()))
    )
    return spans.append_column(
        "end", pa.array(starts + lengths[parent_indices], pa.int32())
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each row key."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opened", merged_start)
        .withColumn("opened", F.max("opened").over(window_spec))
        .groupBy(*ROW_KEY, "opened")
        .agg(F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(F.expr("sort_array(collect_list(struct(opened AS start, end))) AS spans"))
    )


def _remove_spans(
    data: Column | str, spans_column: str, whole_characters: bool = False
) -> Column:
    """Remove the sorted spans in ``spans_column`` from the binary column ``data``."""

    def remove_from_text(
        text: bytes | None, spans: list[dict[str, int]] | None
    ) -> bytes | None:
        if not spans:
            return text
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        pieces = (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            piece.decode(errors="ignore").encode() if whole_characters else piece
            for piece in pieces
        )

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES
            ):
                yield pa.array(
                    map(
                        remove_from_text,
                        texts[batch_slice].to_pylist(),
                        spans[batch_slice].to_pylist(),
                    ),
                    pa.binary(),
                )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return F.arrow_udf(process_batches, "BINARY").asNondeterministic()(
        data, spans_column
    )
