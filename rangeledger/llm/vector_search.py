"""Exact top-k search by inner product.

Vectors are sorted by descending norm and split into bounded partitions (``lane``). Each query first searches the
highest-norm lane. Its k-th best score there (``floor``) determines the minimum norm a candidate must have. Queries are
then partitioned by that minimum norm (``block``), and each block is joined only to lanes that reach it. Each pair forms
one group, which a task searches using :mod:`rangeledger.llm.norm_buckets`. If all norms are equal, nothing can be pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.llm.corpus import read_table, staged
from rangeledger.llm.norm_buckets import (
    PRUNING_TOLERANCE,
    NO_MIN_SCORE,
    Vectors,
    find_top_k_hits,
    bucket_by_norm,
)
from rangeledger.operators.lookups import union_by_name
from rangeledger.operators.ordered import with_row_number, with_running_aggregates

TOP_K = 5
QUERY_SAMPLE_INTERVAL = 50
COMPONENTS_PER_PARTITION = 1 << 22

_QUERY_BATCH_SIZE = 512
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "vec_id", "score"], pa.int64())
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector`` as floor(scale * x).

    Null embeddings, and those with a null, infinite or NaN component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    valid_embeddings = embeddings.where(
        F.forall(components, lambda x: F.abs(x) < math.inf)
    )
    return valid_embeddings.select(
        "vec_id", F.transform(components, lambda x: F.floor(scale * x)).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    lane_components: int = COMPONENTS_PER_PARTITION,
) -> DataFrame:
    """Return up to ``k`` top ``vec_id`` matches for each ``query_id``, with a 1-based ``rank`` and a ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to the
    smaller id. Vectors with fewer dimensions are zero-padded, and scores are clamped to the range of a long. Rows
    with a null id, vector or component are ignored. Neither input is deduplicated. Empty input produces empty output.

    Each task holds about ``lane_components`` vector components from each side. This does not affect the result.
    """
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    rows_per_block, block_count = _plan_partitions(queries, lane_components, 1)
    rows_per_lane, _ = _plan_partitions(
        vectors,
        lane_components,
        vectors.sparkSession.sparkContext.defaultParallelism // block_count,
    )
    partitioned_vectors = _assign_partitions(
        vectors, F.desc("norm"), rows_per_lane, "lane"
    )

    initial_queries = queries.selectExpr(
        "*",
        f"pmod(xxhash64(row), {block_count}) AS block",
        "0L AS lane",
        "bigint(NULL) floor",
    )
    highest_norm_vectors = partitioned_vectors.where("lane = 0").selectExpr(
        "*", f"explode(sequence(0L, {block_count - 1})) AS block"
    )
    initial_hits = staged(_search(initial_queries, highest_norm_vectors, k))
    min_scores = initial_hits.groupBy(F.col("query").alias("row")).agg(
        F.expr(f"IF(count(*) = {k}, min(score), NULL) floor")
    )
    min_norm_sql = f"IF(floor > 0, floor / greatest(norm, 1) * {1 - PRUNING_TOLERANCE}, 0) AS needed"
    partitioned_queries = _assign_partitions(
        queries.join(min_scores, "row", "left").selectExpr("*", min_norm_sql),
        F.col("needed"),
        rows_per_block,
        "block",
    )

    hits = initial_hits.union(
        _search(
            *_replicate_for_block_join(
                partitioned_queries, partitioned_vectors.where("lane > 0")
            ),
            k,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 5 matches of each embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    columns = [
        "CAST(vec_id AS long)",
        "CAST(vector AS array<long>)",
        "monotonically_increasing_id() AS row",
    ]
    norm_sql = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    return staged(valid_vectors.selectExpr(*columns, norm_sql))


def _plan_partitions(
    vectors: DataFrame, target_components: int, min_partitions: int
) -> tuple[int, int]:
    """Return rows per partition and a partition count of at least ``min_partitions``, sized by ``target_components``."""
    n_rows, width = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0) + 1"
    ).first()
    n_partitions = max(math.ceil(n_rows * width / target_components), min_partitions, 1)
    return max(math.ceil(n_rows / n_partitions), 1), n_partitions


def _assign_partitions(
    vectors: DataFrame, order: Column, rows_per_partition: int, name: str
) -> DataFrame:
    numbered = with_row_number(vectors, [order, "row"], name)
    return staged(
        numbered.withColumn(name, F.expr(f"({name} - 1) div {rows_per_partition}"))
    )


def _replicate_for_block_join(
    queries: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides for each block-lane pair where the lane's maximum norm reaches the block's minimum ``needed``."""
    required_norms = queries.groupBy("block").agg(F.min("needed").alias("norm"))
    norm_bounds = staged(
        union_by_name(
            required_norms, vectors.groupBy("lane").agg(F.max("norm").alias("norm"))
        )
    )
    max_lane_per_block = (
        with_running_aggregates(
            norm_bounds, (), [F.desc("norm"), "block"], {"lane": "max"}
        )
        .dropna()
        .drop("norm")
    )
    max_block_per_lane = (
        with_running_aggregates(norm_bounds, (), ["norm", "lane"], {"block": "max"})
        .dropna()
        .drop("norm")
    )
    return (
        queries.join(max_lane_per_block, "block").withColumn(
            "lane", F.expr("explode(sequence(1L, lane))")
        ),
        vectors.join(max_block_per_lane, "lane").withColumn(
            "block", F.expr("explode(sequence(0L, block))")
        ),
    )


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits per ``block`` and ``lane``, excluding scores below its ``floor`` if set."""

    def search_group(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        query_vectors, candidate_vectors = _pad_to_same_width(query_table, vector_table)
        buckets = bucket_by_norm(candidate_vectors)
        min_scores = query_table["floor"].fill_null(NO_MIN_SCORE).to_numpy()
        results = []
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            hits = find_top_k_hits(
                query_vectors.take(batch_slice), buckets, k, min_scores[batch_slice]
            )
            row_indices = start + hits.query
            results.append(
                pa.table(
                    [
                        query_table["row"].take(row_indices),
                        query_vectors.ids[row_indices],
                        hits.vec_id,
                        hits.score,
                    ],
                    _HITS_SCHEMA.names,
                )
            )
        return pa.concat_tables([_HITS_SCHEMA.empty_table(), *results])

    cogrouped = queries.groupBy("block", "lane").cogroup(
        vectors.groupBy("block", "lane")
    )
    return cogrouped.applyInArrow(
        search_group, "query long, query_id long, vec_id long, score long"
    )


def _pad_to_same_width(*tables: pa.Table) -> Iterator[Vectors]:
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = np.concatenate(lengths).max(initial=1)
    for table, column, length in zip(tables, columns, lengths):
        values = np.zeros((len(table), width), np.int64)
        values[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
        yield Vectors.of(table["vec_id"].to_numpy(), values)
