"""Convert texts to sets of word shingles, ordered by ascending corpus frequency."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from vaultloom.llm.arrays import (
    changes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from vaultloom.llm.blocks import CorpusCounts, map_blocks_with_counts
from vaultloom.llm.frames import BATCH_BYTES, select_keyed_texts
from vaultloom.llm.words import NON_SPACE, TokenizedTexts

BITMAP_WORDS = 8

_SHINGLE_SET_SCHEMA = (
    "doc_id BIGINT, variant BIGINT, copies BIGINT, size BIGINT, digest BINARY, "
    "shared ARRAY<BIGINT>, commonness DOUBLE, bitmap ARRAY<BIGINT>"
)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each distinct row key with its ``copies`` and the ``size`` of its set of 64-bit shingle hashes.

    A set with too many shingles that occur in no other set cannot reach the similarity ``threshold``,
    and has a null ``digest``. The remaining sets have:

    - ``digest``, a hash that is identical for equal sets;
    - ``shared``, the shingles that may also occur in other rows, rarest first;
    - ``commonness``, the mean log corpus frequency, which is highest for a group's most central sets;
    - ``bitmap``, in which each shared shingle flips one bit. The Hamming distance of two bitmaps is a
      lower bound on the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2020).
    """
    return map_blocks_with_counts(
        select_keyed_texts(docs),
        lambda block: np.concatenate(_sets(block["text"], width)),
        partial(_build_ordered_sets, width=width, threshold=threshold),
        _SHINGLE_SET_SCHEMA,
        block_bytes,
    )


def _sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A non-blank text of under ``width`` words has one shingle."""
    words = TokenizedTexts(texts, NON_SPACE, lower=True)
    # Zero-pad each text so that its shingles do not extend into the next one.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = padded
    for shift in range(1, width):
        hashes = mix64(hashes[:-1]) + padded[shift:]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    )
    return [shingles[changes(shingles)] for shingles in sorted_hashes]


def _build_ordered_sets(
    block: pa.Table, corpus_counts: CorpusCounts, width: int, threshold: Fraction
) -> pa.Table:
    shingle_sets = _sets(block["text"], width)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    offsets = lengths_to_offsets(sizes)
    frequencies = corpus_counts(np.concatenate(shingle_sets))
    shared_sizes = row_sums((frequencies > 1).astype(np.int64), offsets)
    shared_sizes[shared_sizes * threshold.denominator < sizes * threshold.numerator] = 0

    digests = [None] * len(shingle_sets)
    shared_shingles = [np.empty(0, np.int64)]
    bitmaps = [np.empty(0, np.int64)]
    for row in np.flatnonzero(shared_sizes):
        digests[row] = xxhash.xxh3_128_digest(shingle_sets[row])
        frequency_order = np.argsort(
            frequencies[offsets[row] : offsets[row + 1]], kind="stable"
        )
        shared_shingles.append(
            shingle_sets[row][frequency_order[-shared_sizes[row] :]].view(np.int64)
        )
        bit_flips = np.bincount(
            shared_shingles[-1] % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
        )
        bitmaps.append(np.packbits(bit_flips % 2).view(np.int64))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "variant": block["variant"],
            "copies": block["copies"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(
                lengths_to_offsets(shared_sizes), np.concatenate(shared_shingles)
            ),
            "commonness": row_sums(np.log(frequencies), offsets) / np.maximum(sizes, 1),
            "bitmap": to_list_array(
                lengths_to_offsets(BITMAP_WORDS * (shared_sizes > 0)),
                np.concatenate(bitmaps),
            ),
        }
    )
