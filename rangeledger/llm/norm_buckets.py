"""Exact top-k inner product search for a query block over a partition of vectors (LEMP; Teflioudi et al. 2015).

Vectors are bucketed by norm and scanned in descending norm order. A query's minimum score, divided by its norm
and by the bucket's largest norm, is its *local threshold*: the minimum cosine similarity a hit in that bucket needs.
Above 1, the bucket is skipped. A high threshold bounds each coordinate of a candidate to an interval, which is
looked up in the bucket's sorted lists. Otherwise candidates are pruned by norm only. Pruning uses floating point
with a tolerance, and the remaining inner products are computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from rangeledger.llm.arrays import expand_ranges

BUCKET_VECTORS = 512
PRUNING_TOLERANCE = 1e-6
NO_MIN_SCORE = np.iinfo(np.int64).min

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_FOCUS_COORDINATES = 3
_MIN_COORDINATE_THRESHOLD = 0.7
# Approximate cost of one inner product via a sorted-list lookup, relative to one in a dense matrix multiplication.
_SPARSE_COST = 6
_PREFIX_STEP = 128


class Vectors(NamedTuple):
    """Integer vectors, one per row, with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Vectors:
        """Create an instance from ids and values, computing the norms."""
        return cls(ids, values, np.linalg.norm(values, axis=1))

    def take(self, indices: np.ndarray | slice) -> Vectors:
        """Return the vectors at the given row indices."""
        return Vectors(*(column[indices] for column in self))

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors are unchanged."""
        return self.values / np.maximum(self.norms, 1)[:, None]


class Hits(NamedTuple):
    """Search results: ``score[i]`` is the inner product of the query in row ``query[i]`` and vector ``vec_id[i]``."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class Bucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        self._lists: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def search(
        self, queries: Vectors, min_scores: np.ndarray, k: int
    ) -> Iterator[Hits]:
        """Yield a superset of each query's top ``k`` hits among those that reach its minimum score."""
        min_norms = np.where(
            min_scores > 0,
            min_scores / np.maximum(queries.norms, 1) * (1 - PRUNING_TOLERANCE),
            0,
        )
        local_thresholds = min_norms / max(self.vectors.norms[0], 1)
        candidate_counts = np.searchsorted(-self.vectors.norms, -min_norms, "right")

        selective_rows = np.flatnonzero(
            (local_thresholds >= _MIN_COORDINATE_THRESHOLD) & (candidate_counts > 0)
        )
        if len(selective_rows):
            use_index, query_idx, vector_idx = self.by_coordinates(
                queries.take(selective_rows),
                local_thresholds[selective_rows],
                candidate_counts[selective_rows],
            )
            candidate_counts[selective_rows[use_index]] = 0
            paired_queries = queries.take(selective_rows[query_idx])
            candidates = self.vectors.take(vector_idx)
            ids_differ = paired_queries.ids != candidates.ids
            yield Hits(
                selective_rows[query_idx][ids_differ],
                candidates.ids[ids_differ],
                _exact_inner_products(paired_queries, candidates, np.vecdot)[
                    ids_differ
                ],
            )

        prefix_sizes = -(-candidate_counts // _PREFIX_STEP) * _PREFIX_STEP
        for prefix_size in np.unique(prefix_sizes[prefix_sizes > 0]):
            query_rows = np.flatnonzero(prefix_sizes == prefix_size)
            hits = self.by_length(
                queries.take(query_rows), min_scores[query_rows], prefix_size, k
            )
            yield hits._replace(query=query_rows[hits.query])

    def by_length(
        self, queries: Vectors, min_scores: np.ndarray, prefix_size: int, k: int
    ) -> Hits:
        """Score the queries against the ``prefix_size`` vectors with the largest norms."""
        candidates = self.vectors.take(slice(prefix_size))
        ids_differ = queries.ids[:, None] != candidates.ids
        scores = np.where(
            ids_differ, _exact_inner_products(queries, candidates, np.inner), _LOWEST
        )
        if scores.shape[1] > k and (min_scores == NO_MIN_SCORE).any():
            min_scores = np.maximum(min_scores, np.partition(scores, -k)[:, -k])
        query_idx, vector_idx = np.nonzero(ids_differ & (scores >= min_scores[:, None]))
        return Hits(
            query_idx, candidates.ids[vector_idx], scores[query_idx, vector_idx]
        )

    def by_coordinates(
        self,
        queries: Vectors,
        local_thresholds: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of queries that are cheaper to prune by coordinate than by norm, and their candidate pairs."""
        unit_vectors, sorted_indices, sorted_coords = self._sorted_lists()
        unit_queries = queries.directions()
        focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
        # If a vector is within some angle of the query, their angles to any axis differ by at most that angle.
        axis_angles = np.arccos(
            np.clip(np.take_along_axis(unit_queries, focus_dims, 1), -1, 1)
        )
        max_angles = np.arccos(np.minimum(local_thresholds, 1))[:, None]
        lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - PRUNING_TOLERANCE
        upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + PRUNING_TOLERANCE

        start, end = (
            np.searchsorted(sorted_coords, 4 * focus_dims[:, 0] + bound[:, 0])
            for bound in (lower, upper)
        )
        use_index = (end - start) * _SPARSE_COST < candidate_counts
        counts = (end - start) * use_index
        query_idx = np.repeat(np.arange(len(counts)), counts)
        vector_idx = sorted_indices[expand_ranges(start, counts)]
        coordinates = unit_vectors[vector_idx[:, None], focus_dims[query_idx]]
        in_bounds = (
            (lower[query_idx] <= coordinates) & (coordinates <= upper[query_idx])
        ).all(axis=1)
        return use_index, query_idx[in_bounds], vector_idx[in_bounds]

    def _sorted_lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unit vectors and the flattened sort indices and sorted values, with dimension c offset by 4c."""
        if self._lists is None:
            unit_vectors = self.vectors.directions()
            sorted_coords = np.sort(unit_vectors, axis=0) + 4 * np.arange(
                unit_vectors.shape[1]
            )
            self._lists = (
                unit_vectors,
                np.argsort(unit_vectors, axis=0).T.ravel(),
                sorted_coords.T.ravel(),
            )
        return self._lists


def bucket_by_norm(vectors: Vectors, bucket_size: int = BUCKET_VECTORS) -> list[Bucket]:
    """Split the vectors into buckets in descending norm order."""
    order = np.argsort(-vectors.norms)
    return [
        Bucket(vectors.take(order[start : start + bucket_size]))
        for start in range(0, len(order), bucket_size)
    ]


def find_top_k_hits(
    queries: Vectors,
    buckets: list[Bucket],
    k: int,
    min_scores: np.ndarray | int = NO_MIN_SCORE,
) -> Hits:
    """Return each query's top ``k`` inner products, excluding its own id and breaking ties by smaller id.

    Hits below a query's minimum score may be omitted.
    """
    top_hits = Hits(*np.empty((3, 0), np.int64))
    min_scores = np.full(len(queries.ids), min_scores)
    for bucket in buckets:
        hits = Hits(
            *map(np.concatenate, zip(top_hits, *bucket.search(queries, min_scores, k)))
        )
        order = np.lexsort((hits.vec_id, ~hits.score, hits.query))
        rank = np.arange(len(order)) - np.searchsorted(
            hits.query[order], hits.query[order]
        )
        top_hits = Hits(*(column[order[rank < k]] for column in hits))
        kth_idx = order[rank == k - 1]
        np.maximum.at(min_scores, hits.query[kth_idx], hits.score[kth_idx])
    return top_hits


def _exact_inner_products(
    left: Vectors,
    right: Vectors,
    product_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute exact inner products, using floats if every sum fits in 53 bits and Python integers otherwise."""
    if left.norms.max(initial=0) * right.norms.max(initial=0) < 2**52:
        return product_fn(left.values.astype(float), right.values.astype(float)).astype(
            np.int64
        )
    products = product_fn(left.values.astype(object), right.values.astype(object))
    return np.clip(products, _LOWEST, _HIGHEST).astype(np.int64)
