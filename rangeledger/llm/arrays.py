"""NumPy views of Arrow arrays for vectorized text processing.

A ragged array is stored as flat values plus ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    value_offsets = lists.offsets.to_numpy()
    return to_list_array(lists.flatten(), value_offsets[offsets] - value_offsets[0])


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge arrays computed separately for the true and false rows of ``mask``, restoring the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_maximal_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal true runs in ``mask``. Runs never cross item boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _chunk_boundaries(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise(
        [0, *(np.flatnonzero(np.diff(starts // chunk_bytes)) + 1), len(texts)]
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each at most ``chunk_bytes`` bytes plus one text, to bound task memory."""
    return (texts[start:end] for start, end in _chunk_boundaries(texts, chunk_bytes))


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches at the boundaries that :func:`iter_text_chunks` uses for ``column``."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in _chunk_boundaries(batch[column], chunk_bytes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``ngram_size`` tokens, in order."""
    num_ngrams = max(len(tokens) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes + tokens[offset : offset + num_ngrams]) * np.uint64(_HASH_BASE)
    return hashes


class Characters:
    """Unicode code points of a batch of texts, stored as a ragged array."""

    def __init__(self, texts: pa.Array):
        self.joined = to_bytes_and_offsets(texts)[0].tobytes().decode()
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self._present = np.flatnonzero(np.bincount(self.codes))

    def where(self, predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Return a mask of characters matching an Arrow string predicate, evaluated once per distinct character."""
        lookup = np.zeros(self._present.max(initial=0) + 1, bool)
        lookup[self._present] = predicate(
            pa.array(map(chr, self._present.tolist()), pa.string())
        ).to_numpy(False)
        return lookup.take(self.codes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


class Words:
    """Word ``hashes`` and ``lengths`` for a batch of texts. A word is a case-insensitive run of letters and digits."""

    def __init__(self, texts: pa.Array):
        characters = Characters(pc.utf8_lower(texts))
        starts, ends = find_maximal_runs(
            characters.where(pc.utf8_is_alnum), characters.offsets
        )
        self.lengths = ends - starts
        self.offsets = np.searchsorted(starts, characters.offsets)

        # Compute polynomial prefix hashes over all characters, then rescale each word's segment to start at power zero.
        num_chars = len(characters.codes)
        powers = np.cumprod(np.full(num_chars + 1, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(num_chars + 1, np.uint64)
        np.cumsum(characters.codes.view(np.uint64) * powers[:-1], out=prefix_sums[1:])
        inverse_power = np.uint64(pow(_HASH_BASE, -num_chars, 1 << 64))
        self.hashes = splitmix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * powers[num_chars - starts]
            * inverse_power
        )
