"""Assign a source block to each slot of a mixture, using only the source sizes and no document data."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from rangeledger.llm.arrays import splitmix64, expand_ranges

SLOT_SCHEMA = "shard long, slot long, source_number long, epoch long, block long, block_words long"

_FEISTEL_ROUNDS = 4


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each share and redistributing the excess by weight among the rest."""
    capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~capped].sum()
        shares = np.where(
            capped,
            caps,
            weights * (total - caps[capped].sum()) / (uncapped_weight or 1),
        )
        if (shares <= caps).all():
            return shares
        capped |= shares > caps


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range
    (Black and Rogaway 2002), so the permutation is never materialized in memory.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + np.uint64(1)) >> np.uint64(1)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ splitmix64(keys[pending] + right * _FEISTEL_ROUNDS + round_idx)
                & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending].astype(np.uint64)]
    return values.astype(np.int64)


def sample_multinomial_batches(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial counts per source, ``batch_size`` draws at a time, until the quotas are exhausted.

    Probabilities are proportional to the remaining quotas, and draws that exceed a quota are resampled, so the
    totals match the quotas exactly.
    """
    remaining = quotas.copy()
    while remaining.any():
        counts = np.zeros_like(remaining)
        while shortfall := min(batch_size, remaining.sum()) - counts.sum():
            capacity = remaining - counts
            counts += np.minimum(
                rng.multinomial(shortfall, capacity / capacity.sum()), capacity
            )
        remaining -= counts
        yield counts


@dataclass(frozen=True)
class MixturePlan:
    """A plan for sampling ``goals[i]`` words from source ``i`` of ``sizes[i]`` words, in blocks across epochs.

    Blocks are allocated first to *bundles* of shards and then to each shard, so tasks can plan bundles independently.
    """

    sizes: np.ndarray
    goals: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The number of blocks to sample from each source."""
        epochs, remainder = np.divmod(self.goals, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def bundles(self) -> int:
        """The number of bundles, which is also the number of shards per bundle. Trailing ones may be empty."""
        return math.isqrt(int(self.quotas.sum()) // self.shard_blocks) + 1

    def slots(self, bundle_id: int) -> Iterator[pa.RecordBatch]:
        """Yield one record batch matching ``SLOT_SCHEMA`` for each shard in the bundle."""
        bundle_counts = sample_multinomial_batches(
            self.quotas,
            self.bundles * self.shard_blocks,
            np.random.default_rng([self.seed, 0]),
        )
        draw_offsets = sum(islice(bundle_counts, bundle_id), np.zeros_like(self.sizes))
        rng = np.random.default_rng([self.seed, bundle_id + 1])
        shard_counts = sample_multinomial_batches(
            next(bundle_counts, np.zeros_like(self.sizes)), self.shard_blocks, rng
        )
        for shard_id, counts in enumerate(shard_counts, bundle_id * self.bundles):
            source_ids = np.repeat(np.arange(len(counts)), counts)
            slot_cols = {
                "shard": np.full(len(source_ids), shard_id),
                "slot": rng.permutation(len(source_ids)),
            }
            yield pa.record_batch(
                {
                    **slot_cols,
                    "source_number": source_ids,
                    **self._drawn(source_ids, expand_ranges(draw_offsets, counts)),
                }
            )
            draw_offsets += counts

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def _drawn(
        self, source_ids: np.ndarray, draw_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each draw to its epoch, block and word count. Full blocks are shuffled; the partial block comes last."""
        sizes = self.sizes[source_ids]
        epoch, epoch_offset = np.divmod(draw_indices, self._blocks(sizes))
        keys = splitmix64(
            splitmix64(splitmix64(source_ids) + np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        num_full_blocks = sizes // self.block_words
        block = epoch_offset.copy()
        is_full = epoch_offset < num_full_blocks
        block[is_full] = permute_indices(
            epoch_offset[is_full], num_full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(sizes, self.goals[source_ids] - epoch * sizes)
            - epoch_offset * self.block_words
        )
        return {
            "epoch": epoch,
            "block": block,
            "block_words": np.minimum(remaining_words, self.block_words),
        }
