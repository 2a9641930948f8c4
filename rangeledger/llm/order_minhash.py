"""Order MinHash sketches (Marçais et al. 2019) of a text, and the pairwise alignment that they approximate.

A text is represented as a sequence of k-mers, each ``shingle_words`` consecutive words. Two texts are aligned with
insertions and deletions of k-mers, and their similarity is the fraction of alignment columns that match.
It equals the Jaccard similarity when edits preserve order, and is lower when passages are reordered.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from rangeledger.llm.arrays import ngram_hashes, splitmix64

TOLERANCE = 1e-9
"""Floating-point tolerance, so that a similarity exactly at the threshold is not rejected."""

_HASH_BATCH_SIZE = 1 << 16
_TILE_COLUMNS = 2048
_INITIAL_BAND_WIDTH = 64


def label_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeated k-mers get distinct labels."""
    occurrences = np.zeros(len(kmers), np.uint64)
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        occurrences[np.argsort(kmers, kind="stable")] = np.arange(
            len(kmers)
        ) - np.searchsorted(sorted_kmers, sorted_kmers)
    return splitmix64(kmers + occurrences)


def count_banded_matches(rows: list[int], columns: list[int], band_width: int) -> int:
    """Count the matches in an alignment at least as good as any within ``band_width`` of the corner diagonals.

    Uses the bit-parallel longest common subsequence recurrence (Crochemore et al. 2001). Columns are processed
    in tiles, and each tile visits only the rows inside the band. Memory usage is linear.
    """
    upper = band_width + max(len(columns) - len(rows), 0)
    lower = band_width + max(len(rows) - len(columns), 0)
    carries = bytearray(len(rows))
    matches = 0
    for tile_start in range(0, len(columns), _TILE_COLUMNS):
        tile = columns[tile_start : tile_start + _TILE_COLUMNS]
        position_masks: dict[int, int] = {}
        for position, kmer in enumerate(tile):
            position_masks[kmer] = position_masks.get(kmer, 0) | 1 << position
        unmatched = full_mask = (1 << len(tile)) - 1
        for row in range(
            max(tile_start - upper, 0), min(tile_start + len(tile) + lower, len(rows))
        ):
            match_mask = unmatched & position_masks.get(rows[row], 0)
            total = unmatched + match_mask + carries[row]
            carries[row] = total > full_mask
            unmatched = total & full_mask | unmatched - match_mask
        matches += len(tile) - unmatched.bit_count()
    return matches


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector with a configurable similarity threshold and LSH parameters.

    Each of the ``tables`` samples ``sample`` k-mers of a text. With the defaults, a pair exactly at the threshold
    collides in at least one table 99.9% of the time, and a pair at 0.9 is missed once in fifty million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sample: int = 6
    tables: int = 24
    seed: int = 0
    _factors: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sample, self.tables) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all counts must be positive: {self}"
            )
        # Each table gets one odd multiplier to rank the k-mers, plus one per sample position.
        factors = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.tables, self.sample + 1), np.uint64
        )
        object.__setattr__(self, "_factors", factors | np.uint64(1))

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return a text's hashed k-mers. A text shorter than a shingle yields one, and an empty text yields none."""
        return ngram_hashes(words, min(self.shingle_words, max(len(words), 1)))

    def buckets(self, kmers: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per table: the hash of that table's lowest-ranked k-mers, in text order.

        Short texts use smaller samples. A text near a sample-size boundary is also sketched at the smaller size,
        so that it can collide with shorter near duplicates.
        """
        if not len(kmers):
            return np.empty(0, np.int64)
        labelled = label_kmer_occurrences(kmers)
        min_match_length = max(math.ceil(self.threshold * len(kmers) - TOLERANCE), 1)
        tables_per_batch = max(_HASH_BATCH_SIZE // len(kmers), 1)
        keys = []
        for size in range(
            self._sample_size(min_match_length), self._sample_size(len(kmers)) + 1
        ):
            for start in range(0, self.tables, tables_per_batch):
                factors = self._factors[start : start + tables_per_batch]
                sample_positions = np.sort(
                    np.argpartition(factors[:, :1] * labelled, size - 1)[:, :size]
                )
                keys.append(
                    (labelled[sample_positions] * factors[:, 1 : size + 1]).sum(axis=1)
                )
        return np.concatenate(keys).view(np.int64)

    def _sample_size(self, length: int) -> int:
        return min(self.sample, max(length.bit_length() - 1, 1))

    def aligns(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two k-mer sequences meet the threshold, widening the band only while that could help."""
        min_matches = math.ceil(
            self.threshold / (1 + self.threshold) * (len(first) + len(second))
            - TOLERANCE
        )
        common = np.intersect1d(
            label_kmer_occurrences(first),
            label_kmer_occurrences(second),
            assume_unique=True,
        )
        if len(common) < min_matches:
            return False
        rows = first.tolist()
        columns = second.tolist()
        band_width = _INITIAL_BAND_WIDTH
        while count_banded_matches(rows, columns, band_width) < min_matches:
            if band_width >= min(len(rows), len(columns)) - min_matches:
                return False
            band_width *= 8
        return True
