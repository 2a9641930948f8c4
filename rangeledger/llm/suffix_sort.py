"""Digit extraction and sorting passes for a depth-limited radix sort of suffixes within a single task.

A *window* is the first ``depth`` bytes of a suffix. Sorting stops at that depth, so each remaining group consists
of identical windows. A window's leading digit is its minimizer rather than its first byte: the lowest hash among
its ``gram``-byte substrings (Roberts et al. 2004). Identical windows always share a leading digit, and adjacent
windows usually do, so a whole *run* of them can be shuffled as one piece.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rangeledger.llm.arrays import splitmix64

MAX_DEPTH = 1 << 14

# Positions within a tile fit in the low 16 bits of a 32-bit rank.
_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint32(0xFFFF)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Runs(NamedTuple):
    """Run ``i`` has ``count[i]`` windows with leading digit ``digit[i]``, starting at byte ``start[i]`` of text ``text[i]``."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    digit: np.ndarray


def split_runs_by_leading_digit(
    data: np.ndarray, offsets: np.ndarray, depth: int, gram: int
) -> Runs:
    """Split the windows of all texts into runs. Windows never span texts and are distinct within each run."""
    boundaries = np.sort(np.concatenate([offsets, offsets - depth + 1]))
    start_chunks = [np.empty(0, np.int64)]
    digit_chunks = [np.empty(0, np.uint64)]
    previous_minimizer_position = -1
    for tile_offset in range(0, len(data) - depth + 1, _TILE_SIZE):
        hashes = _substring_hashes(
            data[tile_offset : tile_offset + _TILE_SIZE + depth - 1], gram
        )
        min_indices = _sliding_window_argmin(hashes, depth - gram + 1)
        is_run_start = np.concatenate(
            [
                [tile_offset + int(min_indices[0]) != previous_minimizer_position],
                min_indices[1:] != min_indices[:-1],
            ]
        )
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [tile_offset, tile_offset + len(min_indices)]
                    )
                )
            ]
            - tile_offset
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        start_chunks.append(tile_offset + run_starts)
        digit_chunks.append(hashes[min_indices[run_starts]])
        previous_minimizer_position = tile_offset + int(min_indices[-1])

    run_starts = np.concatenate(start_chunks)
    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    window_counts = np.diff(run_starts, append=len(data) - depth + 1)
    digits = splitmix64(np.concatenate(digit_chunks)).view(np.int64)
    within_text = run_starts + depth <= offsets[text_indices + 1]
    return Runs(
        *(
            column[within_text]
            for column in (
                text_indices,
                run_starts - offsets[text_indices],
                window_counts,
                digits,
            )
        )
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position using prefix doubling."""
    hashes, prefix_length = data.astype(np.uint64), 1
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
        prefix_length = prefix_length + step
    return hashes * _HASH_MULTIPLIER


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every ``width`` consecutive hashes, comparing only high bits. Ties use the leftmost index."""
    ranks = (hashes >> np.uint64(32)).astype(np.uint32) & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint32
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        current_width = current_width + step
    return ranks & _POSITION_MASK


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose window duplicates that of an earlier entry in ``suffixes``.

    ``suffixes`` are positions in ``data``, already sorted by ascending ``group_ids``. Each pass splits every
    group by the next bytes, most significant first, and drops singleton groups.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed_bytes = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    group_ids = group_ids.astype(np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(suffixes):
        width = min((63 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_depth)
        keys = group_ids << np.uint64(8 * width) | packed_bytes[sorted_depth:].take(
            suffixes
        ) >> np.uint64(64 - 8 * width)
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable")
            keys = keys.take(order)
            suffixes = suffixes.take(order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        has_duplicate_key = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[has_duplicate_key]
        group_ids = np.cumsum(is_boundary[:-1][has_duplicate_key], dtype=np.uint64)
        sorted_depth += width
    return suffixes[1:][group_ids[1:] == group_ids[:-1]]
