"""Split a large CSV file into record-aligned chunks that tasks can read in parallel.

A task that starts at a line in the middle of a file cannot know whether it is inside a quoted cell.
Each block therefore computes its first record offset and final quote state for both cases. Scanning
these summaries in file order resolves the actual record boundaries. The resulting chunks are read
directly from the source file and parsed exactly like small files. No text is shuffled or written.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from vaultloom.sources.csv_grammar import escaped, record_pattern
from vaultloom.sources.encodings import detect_codec_and_bom, is_separator_unambiguous
from vaultloom.sources.task_files import resolve_uri

BLOCK_BYTES = 16 << 20

_SEARCH_BYTES = 1 << 16
_BLOCKS_PER_TASK = 4
_FILE_FIELDS = {
    **dict.fromkeys(
        ["location", "file_path", "codepage", "column_sep", "row_sep"], pa.string()
    ),
    "file_id": pa.int64(),
    "size": pa.int64(),
}
_BODY_SCHEMA = pa.schema({**_FILE_FIELDS, "body": pa.int64()})
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        **dict.fromkeys(["start", "start_if_quoted"], pa.int64()),
        **dict.fromkeys(
            ["decodes", "has_quote", "ends_quoted", "ends_quoted_if_quoted"], pa.bool_()
        ),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "header_text": pa.string(),
        "is_first": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_chunks(files: DataFrame, total_bytes: int, block_bytes: int) -> DataFrame:
    """Return one row per chunk with the file columns, ``header_text``, ``start``, ``end`` and ``is_first``.

    The first chunk starts at the header. An undecodable file yields one empty chunk. The block size is
    reduced below ``block_bytes`` as needed to give every core a block and every file several blocks.
    """

    def add_body_offset(file: dict) -> Iterator[dict]:
        with closing(_CsvFile(file)) as reader:
            yield {**file, "body": reader.skip_preamble(file["skip_rows"])}

    def summarize_block(block: dict) -> Iterator[dict]:
        with closing(_CsvFile(block)) as reader:
            start = (
                block["from"]
                if block["from"] == block["body"]
                else reader.next_line(block["from"])
            )
            end = reader.next_line(block["from"] + block["step"])
            if start < end or block["from"] == block["body"]:
                yield {**block, **reader.outline(start, end)}

    blocks = _flat_map_rows(
        _repartition_by_size(files.select(*_FILE_FIELDS, "skip_rows"), total_bytes),
        add_body_offset,
        _BODY_SCHEMA,
    )
    min_blocks = max(
        files.sparkSession.sparkContext.defaultParallelism, _BLOCKS_PER_TASK
    )
    step = min(block_bytes, total_bytes // min_blocks + 1)
    blocks = blocks.selectExpr(
        "*", f"least({step}, size DIV {_BLOCKS_PER_TASK} + 1) AS step"
    )
    blocks = blocks.selectExpr("*", "explode(sequence(body, size, step)) AS `from`")
    summaries = _flat_map_rows(
        _repartition_by_size(blocks, total_bytes),
        summarize_block,
        _BLOCK_SUMMARY_SCHEMA,
    )
    return summaries.groupBy("location").applyInArrow(
        _resolve_chunk_boundaries, from_arrow_schema(_CHUNK_SCHEMA)
    )


def read_chunks(chunks: DataFrame, total_bytes: int) -> DataFrame:
    """Add the decoded ``text`` of each chunk."""

    def add_text(chunk: dict) -> Iterator[dict]:
        with closing(_CsvFile(chunk)) as reader:
            yield {**chunk, "text": reader.text(chunk["start"], chunk["end"])}

    return _flat_map_rows(
        _repartition_by_size(chunks, total_bytes),
        add_text,
        _CHUNK_SCHEMA.append(pa.field("text", pa.string())),
    )


def _repartition_by_size(rows: DataFrame, total_bytes: int) -> DataFrame:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, total_bytes // (_BLOCKS_PER_TASK * BLOCK_BYTES)))


def _flat_map_rows(
    rows: DataFrame, func: Callable[[dict], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over the rows, emitting one batch per row since each can expand to megabytes of data."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(func(row)), schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def _resolve_chunk_boundaries(outlines: pa.Table) -> pa.Table:
    blocks = outlines.sort_by("start").to_pylist()
    file = blocks[0]
    if not all(block["decodes"] for block in blocks):
        return pa.Table.from_pylist(
            [{**file, "is_first": True, "start": 0, "end": 0}], _CHUNK_SCHEMA
        )
    last_quote_block_start = max(
        (block["start"] for block in blocks if block["has_quote"]), default=-1
    )
    boundaries, in_quotes = [], False
    for block in blocks:
        # Treat an unclosed quote as literal text.
        suffix = (
            "_if_quoted"
            if in_quotes and block["start"] <= last_quote_block_start
            else ""
        )
        boundaries.append(block[f"start{suffix}"])
        in_quotes = block[f"ends_quoted{suffix}"]
    byte_ranges = list(pairwise([*sorted(set(boundaries) - {None}), file["size"]]))
    with closing(_CsvFile(file)) as reader:
        header = re.match(
            record_pattern(file["column_sep"], file["row_sep"]),
            reader.text(*byte_ranges[0]),
        )[0]
    chunks = [
        {"start": start, "end": end, "is_first": start == boundaries[0]}
        for start, end in byte_ranges
    ]
    return pa.Table.from_pylist(
        [{**file, **chunk, "header_text": header or None} for chunk in chunks],
        _CHUNK_SCHEMA,
    )


class _CsvFile:
    """Random-access reader for a CSV file. All positions are byte offsets."""

    def __init__(self, file: dict) -> None:
        file_system, path = resolve_uri(file["location"])
        self._file = file_system.open_input_file(path)
        self._size = file["size"]
        self._column_sep = file["column_sep"]
        self._row_sep = file["row_sep"]
        self._codec, self._mark = detect_codec_and_bom(
            file["codepage"], self._file.read_at(4, 0)
        )

    def close(self) -> None:
        self._file.close()

    def text(self, start: int, end: int) -> str | None:
        """Return the text between two line-start offsets, or None if it cannot be decoded."""
        try:
            return self._file.read_at(end - start, start).decode(self._codec)
        except UnicodeError:
            return None

    def next_line(self, offset: int) -> int:
        """Return the end of the first unambiguous row separator at or after ``offset``, or EOF if there is none."""
        if not is_separator_unambiguous(self._codec, self._row_sep):
            return self._size
        sep = self._bytes(self._row_sep)
        code_unit_size = len(self._bytes("a"))
        overlap_prefixes = tuple(
            self._bytes(other_sep[:n])
            for other_sep in (self._column_sep, self._row_sep)
            for n in range(1, len(other_sep))
            if self._row_sep.startswith(other_sep[n:])
        )
        for window_start in range(offset, self._size, _SEARCH_BYTES):
            lookbehind = min(window_start, max(map(len, overlap_prefixes), default=0))
            data = self._file.read_at(
                lookbehind + _SEARCH_BYTES + len(sep), window_start - lookbehind
            )
            index = lookbehind - 1
            while (index := data.find(sep, index + 1)) >= 0:
                if (
                    window_start - lookbehind + index
                ) % code_unit_size == 0 and not data.endswith(
                    overlap_prefixes, 0, index
                ):
                    return window_start - lookbehind + index + len(sep)
        return self._size

    def skip_preamble(self, skip_rows: int) -> int:
        """Return the header offset after skipping ``skip_rows`` lines and any empty lines, or EOF if not found."""
        start = self._mark
        while start < self._size:
            end = self.next_line(start + _SEARCH_BYTES)
            if (text := self.text(start, end)) is None:
                break
            *skipped, remainder = text.split(self._row_sep, skip_rows)
            skip_rows -= len(skipped)
            remainder = remainder[
                re.match(f"(?:{escaped(self._row_sep)})*+", remainder).end() :
            ]
            if remainder and not skip_rows:
                return start + len(self._bytes(text[: -len(remainder)]))
            start = end
        return self._size

    def outline(self, start: int, end: int) -> dict:
        """Summarize a block's first record offsets and quote states for :func:`_resolve_chunk_boundaries`."""
        if (text := self.text(start, end)) is None:
            return {"start": start, "decodes": False}
        pattern = record_pattern(
            self._column_sep, self._row_sep, closed=True
        ) + escaped(self._row_sep)
        records_regex = re.compile(f"(?:{pattern})*+")
        text_if_quoted = '"' + text
        continuation = re.match(pattern, text_if_quoted)
        return {
            "start": start,
            "start_if_quoted": continuation
            and start + len(self._bytes(continuation[0][1:])),
            "decodes": True,
            "has_quote": '"' in text,
            "ends_quoted": records_regex.match(text).end() < len(text),
            "ends_quoted_if_quoted": records_regex.match(text_if_quoted).end()
            < len(text_if_quoted),
        }

    def _bytes(self, text: str) -> bytes:
        return text.encode(self._codec)
