import math
from unittest.mock import patch

import numpy as np
import pytest

from rangeledger.llm import vector_search
from rangeledger.llm.norm_buckets import Vectors, find_top_k_hits, bucket_by_norm
from rangeledger.llm.vector_search import (
    nearest_embeddings,
    quantize_embeddings,
    top_inner_products,
)
from tests.llm.support import make_corpus, run_reference_query
from tests.support import assert_same_rows, rows_of

pytestmark = pytest.mark.concurrent

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def random_vectors(count, dimension, spread):
    rng = np.random.default_rng(dimension)
    directions = rng.normal(size=(count, dimension))
    scales = (
        100
        * np.exp(spread * rng.normal(size=count))
        / np.linalg.norm(directions, axis=1)
    )
    values = np.floor(directions * scales[:, None]).astype(np.int64)
    values[::7], values[5] = values[0], 0
    return values


def brute_force_top_k(values, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = values @ values[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        hits += [(query_id, vec_id, scores[vec_id]) for vec_id in ranked_ids[:k]]
    return hits


def test_report_matches_reference_query(session, sample_dir):
    expected = run_reference_query("nearest_embeddings", sample_dir, "embeddings")
    assert_same_rows(nearest_embeddings(session, sample_dir), expected)


@pytest.mark.parametrize(
    ("dimension", "spread"), [(1, 1), (2, 0), (3, 0.05), (8, 1), (64, 0)]
)
def test_pruning_preserves_exact_top_k(dimension, spread):
    values = random_vectors(3000, dimension, spread)
    vectors = Vectors.of(np.arange(3000), values)
    hits = find_top_k_hits(vectors.take(slice(100)), bucket_by_norm(vectors, 300), 5)
    assert list(zip(*hits)) == brute_force_top_k(values, range(100), 5)


def test_local_threshold_selects_pruning_strategy():
    vectors = Vectors.of(np.arange(500), random_vectors(500, 3, 0))
    (bucket,), query = bucket_by_norm(vectors), vectors.take([1])
    uses_coordinate_pruning, _, candidate_indices = bucket.by_coordinates(
        vectors.take([1, 1]), np.array([0.999, 0.7]), np.array([500, 500])
    )
    assert (
        uses_coordinate_pruning.tolist() == [True, False]
        and 1 in bucket.vectors.ids[candidate_indices]
        and len(candidate_indices) < 10
    )
    assert not list(bucket.search(query, np.array([20_000]), 5))


def test_partitioned_search_matches_brute_force(session):
    values = random_vectors(400, 4, 0.5)
    vectors_df = make_corpus(session, enumerate(values.tolist()), VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df.where("vec_id < 120"), vectors_df, 3, lane_components=200
    )
    assert [
        (query_id, *hit) for query_id, _, *hit in rows_of(result_df)
    ] == brute_force_top_k(values, range(120), 3)


def test_low_norm_partitions_are_pruned_before_shuffle(spark):
    values = random_vectors(2000, 4, 1)
    session = spark.newSession()
    candidate_counts = []
    vectors_df = make_corpus(session, enumerate(values.tolist()), VECTOR_SCHEMA)

    def search_spy(queries_df, candidates_df, k, original_search=vector_search._search):
        if candidates_df.sparkSession is session:
            candidate_counts.append(candidates_df.count())
        return original_search(queries_df, candidates_df, k)

    with patch.object(vector_search, "_search", search_spy):
        result_df = top_inner_products(
            vectors_df.where("vec_id BETWEEN 10 AND 409"),
            vectors_df,
            3,
            lane_components=500,
        )
    assert [
        (query_id, *hit) for query_id, _, *hit in rows_of(result_df)
    ] == brute_force_top_k(values, range(10, 410), 3)
    assert sum(candidate_counts) < 4 * 2000 / 5


def test_handles_edge_case_rows(session):
    rows = [
        (0, [1.0, -0.001]),
        (1, [-1.0]),
        (2, []),
        (3, [0.5, 0.0, 9.0]),
        (3, [0.5]),
        (4, [2.0**40, 1.0]),
    ]
    rows += [
        (5, [1e38]),
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
    ]
    vectors_df = quantize_embeddings(
        make_corpus(session, rows, "vec_id long, embedding array<float>")
    )
    assert rows_of(
        top_inner_products(vectors_df.where("vec_id IN (0, 7)"), vectors_df, 9)
    ) == [
        *[(0, 1, 5, 2**63 - 1), (0, 2, 4, 2**56 - 256), (0, 3, 3, 32768)],
        *[(0, 4, 3, 32768), (0, 5, 2, 0), (0, 6, 1, -65536)],
    ]


def test_no_queries_or_candidates_returns_no_hits(session):
    empty_df = make_corpus(session, [], VECTOR_SCHEMA)
    single_row_df = make_corpus(session, [(1, [1])], VECTOR_SCHEMA)
    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]
