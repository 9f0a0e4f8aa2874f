"""Task-local helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor in any key."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal keys."""
    starts = np.flatnonzero(changes(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals within each row. The result is sorted."""
    row_offsets = rows * (int(ends.max(initial=0)) + 1)
    order = np.argsort(starts + row_offsets)
    max_ends = np.maximum.accumulate((ends + row_offsets)[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = (starts + row_offsets)[order[1:]] > max_ends[:-1]
    first_indices = order[is_start]
    return (
        rows[first_indices],
        starts[first_indices],
        max_ends[np.roll(is_start, -1)] - row_offsets[first_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices, each of which may exceed ``target_size`` by less than its last row's size."""
    starts, lengths = runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each row of numbers into one binary value, which the JVM transfers as opaque bytes."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and offsets."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_varints(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like :func:`pack`, but encode mostly small numbers as varints: 7 bits per byte, high bit set on the last."""
    sizes = np.searchsorted(128 ** np.arange(1, 5), values, "right") + 1
    encoded = (np.repeat(values, sizes) >> 7 * concat_ranges(0, sizes)).astype(
        np.uint8
    ) & 127
    starts = lengths_to_offsets(sizes)
    encoded[starts[1:] - 1] |= 128
    return pack(starts[offsets], encoded)


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_varints` into values and offsets."""
    encoded, offsets = flatten_bytes(packed)
    starts = np.append(0, np.flatnonzero(encoded >= 128) + 1)
    return row_sums(
        (encoded & 127) << 7 * concat_ranges(0, np.diff(starts)), starts
    ), np.searchsorted(starts, offsets)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
