"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vaultloom.llm.arrays import flatten_bytes, to_list_array, lengths_to_offsets, pack


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or zero."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts:
    """A batch of texts split into words. A word is a maximal run of bytes of the same nonzero class.

    Attributes:
        values: All words in order, as UTF-8 bytes; ``lower`` lowercases ASCII letters only.
        offsets: The start offset of each text's words in ``values``.
        counts: The number of words in each text, or zero for a null text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        byte_classes: bytes,
        lower: bool = False,
    ) -> None:
        data, self._text_starts = flatten_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        class_ids = np.frombuffer(raw.translate(byte_classes), np.uint8)
        is_boundary = np.empty(len(raw) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self._text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
        self._starts = boundaries[word_runs]
        self._lengths = boundaries[word_runs + 1] - self._starts
        self.values = pack(
            lengths_to_offsets(self._lengths),
            np.frombuffer(
                raw.translate(None, _get_separator_bytes(byte_classes)), np.uint8
            ),
        )
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the unique words and each word's index into that list."""
        encoded = self.values.dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        unique_words, indices = self.distinct()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[indices]

    def spaced(self, text_index: int) -> bytes:
        """Join one text's words with single spaces, adding a leading and a trailing space."""
        return (
            b" %b "
            % pc.binary_join(
                to_list_array(self.offsets[text_index : text_index + 2], self.values),
                b" ",
            )[0].as_py()
        )

    def spaces(self, text_index: int) -> np.ndarray:
        """Return the byte offsets of the spaces in :meth:`spaced`. Space ``n`` precedes word ``n``."""
        return lengths_to_offsets(
            self._lengths[self.offsets[text_index] : self.offsets[text_index + 1]] + 1
        )

    def byte_span(
        self, text_index: int, first_word: int, end_word: int
    ) -> tuple[int, int]:
        """Convert a half-open word range to a byte range in the original text."""
        first = self.offsets[text_index] + first_word
        last = self.offsets[text_index] + end_word - 1
        text_start = self._text_starts[text_index]
        return int(self._starts[first] - text_start), int(
            self._starts[last] + self._lengths[last] - text_start
        )


def _get_separator_bytes(byte_classes: bytes) -> bytes:
    return bytes(byte for byte, class_id in enumerate(byte_classes) if not class_id)
