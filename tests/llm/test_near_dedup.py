import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rangeledger.llm import near_dedup, order_minhash
from rangeledger.llm.arrays import Words
from rangeledger.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_report,
    find_near_duplicates,
    find_cross_cluster_pairs,
)
from rangeledger.llm.order_minhash import OrderMinHash, count_banded_matches
from tests.llm.support import assert_columns_preserved, make_corpus, random_words
from tests.support import rows_of


def lcs_length(left, right):
    dp_row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def brute_force_clusters(texts):
    """Map each ID to its connected component's minimum ID by aligning all text pairs that share enough shingles."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        shingles[doc_id] = [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
    shingle_counts = {
        doc_id: Counter(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        total = len(shingles[left]) + len(shingles[right])
        if (
            clusters[left] == clusters[right]
            or 9 * min(len(shingles[left]), len(shingles[right])) < 4 * total
        ):
            continue
        if (
            shingle_counts[left].keys().isdisjoint(shingle_counts[right])
            or 9 * (shingle_counts[left] & shingle_counts[right]).total() < 4 * total
        ):
            continue
        if 9 * lcs_length(shingles[left], shingles[right]) >= 4 * total:
            min_label, max_label = sorted([clusters[left], clusters[right]])
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def test_banded_alignment_matches_full_lcs(monkeypatch):
    monkeypatch.setattr(order_minhash, "_TILE_COLUMNS", 7)
    rng = random.Random(0)
    for _ in range(400):
        left, right = (rng.choices(range(4), k=rng.randint(0, 40)) for _ in range(2))
        expected = lcs_length(left, right)
        assert count_banded_matches(left, right, 0) <= expected
        assert (
            count_banded_matches(left, right, min(len(left), len(right)) - expected)
            == expected
        )


def test_reordered_and_repeated_passages_reduce_similarity():
    method = OrderMinHash()
    kmers = np.random.default_rng(0).integers(0, 2**63, 1000, np.uint64)
    assert method.aligns(kmers, kmers[:800]) and not method.aligns(kmers, kmers[:799])
    assert method.aligns(kmers[100:], kmers[:900])
    assert not method.aligns(kmers, np.roll(kmers, 500)) and not method.aligns(
        kmers, np.tile(kmers, 2)
    )
    assert not set(method.buckets(kmers)) & set(method.buckets(kmers[::-1]))


@pytest.mark.parametrize("length", [5, 10, 35, 70, 400])
def test_pairs_at_the_threshold_share_a_bucket(length):
    method = OrderMinHash()
    rng = np.random.default_rng(length)
    kmer_sequences = rng.integers(0, 2**63, (300, length), np.uint64)
    assert (
        sum(
            not set(method.buckets(kmers)) & set(method.buckets(kmers[length // 5 :]))
            for kmers in kmer_sequences
        )
        <= 2
    )


@pytest.mark.concurrent
def test_report_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in sample_documents}
    )
    cluster_sizes = Counter(expected.values())
    actual = rows_of(near_duplicate_report(spark.newSession(), sample_dir))
    assert actual == sorted(
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in expected.items()
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "method",
    [OrderMinHash(), OrderMinHash(sample=1, tables=8)],
    ids=["default", "crowded"],
)
def test_clusters_match_brute_force_for_groups_chains_and_boilerplate(session, method):
    rng = random.Random(3)
    base_words, boilerplate, chain_words = (random_words(rng, 100) for _ in range(3))
    texts = [apply_random_edits(rng, base_words, rng.randint(1, 6)) for _ in range(80)]
    texts += [boilerplate + random_words(rng, rng.randint(8, 60)) for _ in range(60)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(40)]
    texts = {
        doc_id: " ".join(words)
        for doc_id, words in enumerate(rng.sample(texts, len(texts)))
    }
    actual = rows_of(
        find_near_duplicates(make_corpus(session, texts.items()), method),
        "doc_id",
        "class_id",
    )
    assert dict(actual) == brute_force_clusters(texts)


@pytest.mark.concurrent
def test_clusters_chain_without_single_task_final_pass(spark):
    rng = random.Random(4)
    chain_words = random_words(rng, 100)
    texts = {
        doc_id: " ".join(
            chain_words := apply_random_edits(
                rng, chain_words, 9 if doc_id == 12 else 1
            )
        )
        for doc_id in range(20)
    }
    clusters_df = find_near_duplicates(
        make_corpus(spark.newSession(), texts.items()), last_pass_edges=0
    )
    assert dict(rows_of(clusters_df, "doc_id", "class_id")) == brute_force_clusters(
        texts
    )


def test_texts_with_permuted_paragraphs_are_paired_only_within_buckets(spark):
    rng = random.Random(0)
    session = spark.newSession()
    candidate_counts = []
    paragraphs = [" ".join(random_words(rng, 40)) for _ in range(10)]
    texts = {doc_id: " ".join(rng.sample(paragraphs, 10)) for doc_id in range(400)}

    def count_and_verify(pairs_df, *args, verify=near_dedup._verified):
        if pairs_df.sparkSession is session:
            candidate_counts.append(pairs_df.distinct().count())
        return verify(pairs_df, *args)

    with patch.object(near_dedup, "_verified", count_and_verify):
        assert find_near_duplicates(make_corpus(session, texts.items())).count() == 400
    method = OrderMinHash()
    word_hashes = (
        Words(pa.array([text])).hashes.astype("<u4") for text in texts.values()
    )
    sketches = [
        set(method.buckets(method.kmers(doc_hashes))) for doc_hashes in word_hashes
    ]
    assert (
        candidate_counts[-1]
        <= sum(not left.isdisjoint(right) for left, right in combinations(sketches, 2))
        < 400 * 399 / 4
    )


def make_single_bucket_corpus(spark, num_docs, length_expr):
    """Build singleton clusters sharing a template of 96 k-mers. ``length_expr`` is a SQL expression over ``id``."""
    bucket_exprs = ["7L AS bucket", "0L AS largest", "100 AS shortest"]
    return spark.range(num_docs).selectExpr(
        *bucket_exprs,
        "id AS node",
        "id AS component",
        f"{length_expr} AS length",
        "96 AS shared",
    )


@pytest.mark.concurrent
def test_prunes_candidate_pairs_for_million_texts_sharing_a_template(spark):
    members_df = make_single_bucket_corpus(
        spark, 1_000_000, "CASE id WHEN 0 THEN 100 WHEN 1 THEN 116 ELSE 117 END"
    )
    assert rows_of(find_cross_cluster_pairs(members_df, OrderMinHash())) == [(0, 1)]


@pytest.mark.concurrent
def test_skewed_bucket_is_split_across_partitions(spark):
    pairs_df = find_cross_cluster_pairs(
        make_single_bucket_corpus(spark, 1200, "100"), OrderMinHash()
    )
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 1200 * 1199 // 2
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.concurrent
def test_edge_case_rows(session):
    long_text = " ".join(random_words(random.Random(0), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (4, "Two words"),
        (5, "two, WORDS"),
        (None, "two words"),
    ]
    docs_df = make_corpus(
        session,
        [
            *rows,
            (None, "alone"),
            (6, long_text),
            (7, f"new {long_text[:500_000]} and {long_text[500_009:]}"),
        ],
    )
    assert rows_of(find_near_duplicates(docs_df)) == [
        *[(None, None, 1), (None, 4, 4), (1, 1, 2), (2, 1, 2), (3, 3, 1)],
        *[(4, 4, 4), (4, 4, 4), (5, 4, 4), (6, 6, 2), (7, 6, 2)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert rows_of(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,), (6,)]
    assert_columns_preserved(deduplicated_df, docs_df)


@pytest.mark.concurrent
def test_empty_input(session):
    assert find_near_duplicates(make_corpus(session, [])).count() == 0
