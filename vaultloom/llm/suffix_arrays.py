"""Suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for one task's suffixes."""

from __future__ import annotations

import numpy as np

from vaultloom.llm.arrays import changes


def pack_uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian uint64, which preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order and the LCP array: each rank's common prefix length with the previous rank.
    Each pass reads the next few bytes of the suffixes that are still tied, and sorts only the groups
    in which those bytes differ.
    """
    prefixes = pack_uint64_prefixes(data)
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    # A 64-bit sort key packs the group id with as many suffix bytes as fit.
    bytes_per_pass = (64 - max(len(starts), 1).bit_length()) // 8
    tied_ranks = order.copy()
    positions = starts.copy()
    group_ids = np.zeros(len(starts), np.uint64)
    for offset in range(0, depth, bytes_per_pass):
        width = min(bytes_per_pass, depth - offset)
        keys = group_ids << 8 * width | prefixes[positions + offset] >> 64 - 8 * width
        needs_sort = np.zeros(len(starts) + 1, bool)
        needs_sort[group_ids[changes(keys) & ~changes(group_ids)]] = True
        target = np.flatnonzero(needs_sort[group_ids])
        if not len(target):
            continue
        source = target[np.argsort(keys[target])]
        order[tied_ranks[target]], keys[target], positions[target] = (
            order[tied_ranks[source]],
            keys[source],
            positions[source],
        )

        is_group_start = changes(keys)
        new_boundaries = np.flatnonzero(is_group_start & ~changes(group_ids))
        byte_place_values = 256 ** np.arange(width, dtype=np.uint64)
        unmatched_bytes = np.searchsorted(
            byte_place_values, keys[new_boundaries] ^ keys[new_boundaries - 1], "right"
        )
        lcp[tied_ranks[new_boundaries]] = offset + width - unmatched_bytes
        active = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied_ranks = tied_ranks[active]
        positions = positions[active]
        group_ids = np.cumsum(is_group_start[active], dtype=np.uint64)
    return order, lcp


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    corpus_positions: np.ndarray,
    depth: int,
    min_length: int = 1,
) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with a suffix earlier in the corpus.

    ``corpus_positions`` orders the suffixes in the corpus; suffixes with equal positions never match.
    Lengths are capped at ``depth``, and those below ``min_length`` are returned as zero. Among earlier
    suffixes, the longest match is the nearest one on either side in suffix order (Crochemore and Ilie, 2008).
    """
    order, lcp = sort_suffixes(data, starts, depth)
    lcp[lcp < min_length] = 0
    positions_by_rank = corpus_positions[order]
    left_lcp = _lcp_with_previous_smaller(positions_by_rank, lcp)
    right_lcp = _lcp_with_previous_smaller(
        positions_by_rank[::-1], np.roll(lcp, -1)[::-1]
    )[::-1]
    factors = np.empty(len(starts), np.int32)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _lcp_with_previous_smaller(
    corpus_positions: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Return each rank's minimum ``lcp`` back to the previous smaller corpus position, using pointer jumping."""
    min_lcp = lcp.copy()
    previous = np.arange(len(corpus_positions)) - 1
    active = np.flatnonzero(min_lcp)
    while len(
        active := active[corpus_positions[previous[active]] >= corpus_positions[active]]
    ):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] > 0]
    return min_lcp
