"""Near-duplicate clustering, with Order MinHash for candidate generation and banded alignment for verification.

Comparing all pairs in a bucket is quadratic in its size, so clusters are built in three passes:

1. Align every member with the shortest text in its bucket. This resolves pairs and most groups of duplicates.
2. If a bucket still contains multiple clusters, rebucket its members by their rarest shared k-mers. This prefix
   filter (Xiao et al. 2008) has no false negatives, but separates texts that only share boilerplate. Then align
   every member with the most representative text in its new bucket.
3. Prune members that cannot match even the shortest remaining text in their bucket, which removes most texts
   generated from the same template. Rebucket the rest by both their k-mer and their Order MinHash bucket, which
   separates texts that contain the same passages in a different order. Then align members outside the largest
   cluster with the bucket's other clusters, salting large buckets to spread them across tasks.

Two texts are only ever aligned if they share an Order MinHash bucket.

Each row of *members* assigns a ``node`` (one distinct text of ``length`` k-mers) to a ``bucket``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.llm.arrays import Words, to_binary_array, iter_text_chunks
from rangeledger.llm.corpus import read_table, valid_utf8_text, staged, text_digest
from rangeledger.llm.order_minhash import (
    TOLERANCE,
    OrderMinHash,
    label_kmer_occurrences,
)
from rangeledger.operators.components import LAST_PASS_EDGES, connected_components
from rangeledger.operators.lookups import lookup_join
from rangeledger.operators.salting import auto_salted_join

_ALIGNMENTS_PER_GROUP = 32


def find_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    last_pass_edges: int = LAST_PASS_EDGES,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``class_id`` and ``class_size`` of its near-duplicate cluster.

    A cluster is a connected component of similar texts, identified by its smallest id (nulls last). Full texts are
    compared, ignoring case and punctuation. Null text is treated as empty, and a text with no words matches only
    exact duplicates. Duplicate rows are all counted and get the same result. Empty input gives an empty result.
    ``last_pass_edges`` limits the edges that a single task may connect locally and does not affect the result.
    """
    clusters = _cluster_documents(docs, method, last_pass_edges)
    return clusters.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicates` cluster: the one whose id is the ``class_id``."""
    canonical_keys = (
        _cluster_documents(docs, method)
        .where("node = first.node")
        .select(F.struct("doc_id", "digest").alias("key"))
    )
    canonical_rows = docs.select(_row_key(), F.struct("*").alias("row")).join(
        canonical_keys, "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether deduplication keeps the document."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.expr("doc_id <=> class_id"))


def _row_key() -> Column:
    return F.struct("doc_id", text_digest().alias("digest")).alias("key")


def _cluster_documents(
    docs: DataFrame, method: OrderMinHash, last_pass_edges: int = LAST_PASS_EDGES
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``node``, with its cluster's ``first`` row and ``class_size``."""
    sketches = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        _sketch(_word_hashes(), method).alias("sketch"),
    )
    nodes = staged(
        sketches.select(
            "doc_id",
            "digest",
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    # Collapse exact duplicates into a single node before the similarity search.
    representatives = staged(
        nodes.groupBy("digest").agg(F.min("node").alias("original"))
    )
    distinct_nodes = nodes.join(
        representatives.selectExpr("original AS node"), "node", "left_semi"
    )
    members = distinct_nodes.select(
        "node", "length", F.explode("buckets").alias("bucket")
    )
    members = staged(_with_pivot(members, "length"))

    candidate_nodes = nodes.join(members.select("node").distinct(), "node").withColumn(
        "key", F.struct("doc_id", "digest")
    )
    candidate_docs = (
        docs.select(_row_key(), "text")
        .join(candidate_nodes, "key")
        .dropDuplicates(["key"])
    )
    words = staged(
        candidate_docs.select("node", "buckets", _word_hashes().alias("words"))
    )
    components = _find_similarity_components(members, words, method, last_pass_edges)

    assignments = lookup_join(
        nodes.select("doc_id", "digest", "node"), representatives, "digest", "inner"
    )
    assignments = lookup_join(
        assignments, components.toDF("original", "component"), "original"
    )
    assignments = staged(
        assignments.select(
            "doc_id",
            "digest",
            "node",
            F.coalesce("component", "original").alias("component"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest", "node")
    clusters = assignments.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return lookup_join(assignments, clusters, "component", "inner")


def _find_similarity_components(
    members: DataFrame, words: DataFrame, method: OrderMinHash, last_pass_edges: int
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that is similar to another node."""
    edges = _verified(
        _pivot_pairs(members.withColumn("shared", F.col("length")), method),
        words,
        method,
    )
    components = connected_components(edges, last_pass_edges)

    unresolved = _filter_multi_cluster_buckets(
        _with_component(members.where("node != pivot.node"), components)
    )
    unresolved = unresolved.select("node", "length", "component").distinct()
    members = staged(
        _filter_multi_cluster_buckets(
            _rare_kmer_buckets(unresolved, words, method)
        ).drop("largest", "shortest")
    )
    if members.isEmpty():
        return components
    members = staged(_with_pivot(members, "own", "component"))
    edges = edges.union(
        _verified(
            _pivot_pairs(members.where("component != pivot.component"), method),
            words,
            method,
        )
    )
    components = connected_components(edges, last_pass_edges)

    members = _filter_multi_cluster_buckets(
        _with_component(
            members.where("node != pivot.node").drop("component", "pivot"), components
        )
    )
    members = staged(
        members.where(_can_meet_threshold(F.col("shared"), "shortest", method)).drop(
            "largest", "shortest"
        )
    )
    if members.isEmpty():
        return components
    pairs = find_cross_cluster_pairs(
        staged(_filter_multi_cluster_buckets(_split_by_order_minhash(members, words))),
        method,
    )
    pairs = pairs.select(F.least("node", "hub"), F.greatest("node", "hub")).toDF(
        "node", "hub"
    )
    return connected_components(
        components.union(_verified(pairs, words, method)), last_pass_edges
    )


def _split_by_order_minhash(members: DataFrame, words: DataFrame) -> DataFrame:
    """Split each bucket by its members' Order MinHash buckets, using only those that still span multiple clusters."""
    nodes = (
        members.select("node", "length", "component")
        .distinct()
        .join(words.select("node", "buckets"), "node")
    )
    minhash_members = _filter_multi_cluster_buckets(
        nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")
    )
    joined = members.join(
        staged(minhash_members.selectExpr("node", "bucket AS order")), "node"
    )
    return joined.withColumn("bucket", F.xxhash64("bucket", "order")).drop("order")


def _with_pivot(members: DataFrame, rank_col: str, *extra_cols: str) -> DataFrame:
    """Drop singleton buckets and add each bucket's ``pivot``, the member with the smallest ``rank_col``."""
    # A scalar rank orders nodes consistently across buckets. Unlike a struct, it lets Spark aggregate without sorting.
    rank = F.shiftleft(F.col(rank_col).cast("long"), 32) + F.hash("node")
    pivot = F.struct(
        *(F.min_by(name, rank).alias(name) for name in ("node", "length", *extra_cols))
    )
    pivots = (
        members.groupBy("bucket")
        .agg(pivot.alias("pivot"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return lookup_join(members, pivots.drop("size"), "bucket", "inner")


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(members, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets, adding each bucket's ``largest`` cluster and ``shortest`` length."""
    cluster_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.min("length").alias("length")
    )
    largest_cluster = F.max(F.struct("size", "component"))["component"].alias("largest")
    min_length = F.min("length").alias("shortest")
    buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(largest_cluster, min_length, F.count("*").alias("classes"))
        .where("classes > 1")
    )
    return lookup_join(members, buckets.drop("classes"), "bucket", "inner")


def _rare_kmer_buckets(
    nodes: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Apply the prefix filter: bucket each node by every k-mer that could be the rarest it shares with a similar text.

    ``shared`` is an upper bound on its k-mer overlap with that text, and ``own`` counts its k-mers that appear in no
    other cluster. K-mers that occur in exactly the same nodes share a bucket.
    """
    kmers = nodes.join(words, "node").withColumn(
        "kmer", F.explode_outer(_labelled_kmers(F.col("words"), method))
    )
    kmer_stats = kmers.groupBy("kmer").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64("node")).alias("bucket"),
        (F.min("component") != F.max("component")).alias("spans_classes"),
    )
    shared_kmers = lookup_join(
        kmers, kmer_stats.where("spans_classes"), "kmer", "inner"
    )
    shared_kmers = shared_kmers.groupBy(
        "node", "length", "component", "frequency", "bucket"
    ).count()
    node_window = Window.partitionBy("node")
    overlap_bounds = shared_kmers.withColumns(
        {
            "shared": F.sum("count").over(
                node_window.orderBy(F.desc("frequency"), "bucket")
            ),
            "own": F.col("length") - F.sum("count").over(node_window),
        }
    )
    return overlap_bounds.where(
        F.col("shared") + TOLERANCE >= method.threshold * F.col("length")
    ).drop("frequency", "count")


def _can_meet_threshold(
    shared: Column, other_length_col: str, method: OrderMinHash
) -> Column:
    """Check whether an overlap of ``shared`` k-mers meets the similarity threshold, given both text lengths."""
    return shared + TOLERANCE >= method.threshold * (
        F.col("length") + F.col(other_length_col) - shared
    )


def _pivot_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    can_match = _can_meet_threshold(
        F.least("shared", "pivot.length"), "pivot.length", method
    )
    return (
        members.where("node != pivot.node")
        .where(can_match)
        .selectExpr("node", "pivot.node AS hub")
    )


def find_cross_cluster_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return cross-cluster (``node``, ``hub``) pairs within each bucket that have enough ``shared`` k-mers to align.

    ``members`` must also include ``component`` and each bucket's ``largest`` cluster and ``shortest`` length.
    """
    candidates = members.where(_can_meet_threshold(F.col("shared"), "shortest", method))
    member_struct = F.struct("node", "component", "length", "shared").alias("outsider")
    smaller_cluster_members = candidates.where("component != largest").select(
        "bucket", member_struct
    )
    pairs = auto_salted_join(
        candidates, smaller_cluster_members, "bucket", _ALIGNMENTS_PER_GROUP
    )
    pairs = pairs.where("component = largest OR component < outsider.component")
    can_match = _can_meet_threshold(
        F.least("shared", "outsider.shared"), "outsider.length", method
    )
    return pairs.where(can_match).selectExpr("node", "outsider.node AS hub")


def _verified(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Keep the (``node``, ``hub``) pairs that share an Order MinHash bucket and whose texts align."""

    @F.arrow_udf("boolean")
    def aligns(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(method.aligns, _iter_kmers(left, method), _iter_kmers(right, method)),
            pa.bool_(),
        )

    # A hub can be a hot key. Attach the nodes' words before joining on it so that Spark detects and splits the skew.
    pairs_with_words = (
        pairs.distinct()
        .join(words, "node")
        .join(words.toDF("hub", "hub_buckets", "hub_words"), "hub")
    )
    pairs_with_words = pairs_with_words.where(
        F.arrays_overlap("buckets", "hub_buckets")
    )
    return staged(
        pairs_with_words.where(aligns("words", "hub_words")).select("node", "hub")
    )


def _word_hashes() -> Column:
    """Return the text's words as packed 32-bit hashes."""

    def pack_hashes(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return to_binary_array(words.hashes.astype("<u4"), 4 * words.offsets)

    @F.arrow_udf("binary")
    def word_hashes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(pack_hashes, iter_text_chunks(texts))))

    return word_hashes(valid_utf8_text())


def _iter_kmers(words: pa.Array, method: OrderMinHash) -> Iterator[np.ndarray]:
    return (method.kmers(np.frombuffer(packed.as_py(), "<u4")) for packed in words)


def _sketch(words: Column, method: OrderMinHash) -> Column:
    @F.arrow_udf("length int, buckets array<long>")
    def sketch(word_hashes: pa.Array) -> pa.Array:
        lengths, buckets = zip(
            *(
                (len(kmers), method.buckets(kmers))
                for kmers in _iter_kmers(word_hashes, method)
            )
        )
        columns = [
            pa.array(lengths, pa.int32()),
            pa.array(buckets, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["length", "buckets"])

    return sketch(words)


def _labelled_kmers(words: Column, method: OrderMinHash) -> Column:
    @F.arrow_udf("array<long>")
    def labelled_kmers(word_hashes: pa.Array) -> pa.Array:
        labelled = [
            label_kmer_occurrences(kmers).view(np.int64)
            for kmers in _iter_kmers(word_hashes, method)
        ]
        return pa.array(labelled, pa.list_(pa.int64()))

    return labelled_kmers(words)
