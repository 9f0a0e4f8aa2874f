import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vaultloom.llm.arrays import (
    merge_intervals,
    lengths_to_offsets,
    pack,
    pack_varints,
    row_sums,
    slice_by_size,
    unpack,
    unpack_varints,
)
from vaultloom.llm.words import ALPHANUMERIC, TokenizedTexts

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    rows, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_intervals(rows, starts, starts + lengths)))
    covered = {
        (row, point)
        for row, start, length in intervals
        for point in range(start, start + length)
    }
    assert [
        (row, point) for row, start, end in merged for point in range(start, end)
    ] == sorted(covered)
    assert not any((row, end) in covered for row, _, end in merged)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 1 << 29) | st.integers(126, 129), max_size=4)))
def test_ragged_row_sums_and_pack_round_trip(rows):
    offsets = lengths_to_offsets([len(row) for row in rows])
    values = np.array([value for row in rows for value in row], np.uint32)
    assert row_sums(values, offsets).tolist() == list(map(sum, rows))
    for unpacked, bounds in (
        unpack(pack(offsets, values)[1:], "u4"),
        unpack_varints(pack_varints(offsets, values)[1:]),
    ):
        assert [
            unpacked[start:end].tolist() for start, end in zip(bounds, bounds[1:])
        ] == rows[1:]


def test_slices_cover_all_rows_regardless_of_size():
    assert list(slice_by_size(np.array([4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.array([], np.int64), 10)) == []


@no_deadline
@given(st.lists(st.none() | st.text("aB9 ,\n\x00É🙂", max_size=12), max_size=5))
def test_words_map_to_source_byte_offsets(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    for text_index, text in enumerate(texts):
        matches = list(
            re.finditer(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )
        assert tokenized.spaced(text_index).split() == [match[0] for match in matches]
        spans = [
            tokenized.byte_span(text_index, n, n + 1)
            for n in range(tokenized.counts[text_index])
        ]
        assert spans == [match.span() for match in matches]
