"""Exact deduplication that avoids shuffle skew from very frequent texts.

Misra-Gries sketches identify candidate heavy hitters (Misra and Gries 1982; Agarwal et al., "Mergeable
summaries", 2012). The candidates are counted exactly, and the id to keep for each confirmed heavy hitter is
broadcast, so its duplicates are resolved map-side. Every group that is still shuffled is known to be small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.llm.corpus import read_table, staged, text_digest

HEAVY_HITTER_LIMIT = 10_000
"""A text is a heavy hitter if it occurs in more than 1 in N rows, so there are fewer than N heavy hitters."""


def sketch_frequent_digests(
    batches: Iterable[pa.RecordBatch], num_counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries sketch of ``digest``. Each ``weight`` undercounts by at most rows / (num_counters + 1)."""
    sketch = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        updates = pa.table(
            {
                "digest": batch["digest"].cast(pa.binary()),
                "weight": np.ones(len(batch), np.int64),
            }
        )
        merged = (
            pa.concat_tables([sketch, updates])
            .group_by("digest", use_threads=False)
            .aggregate([("weight", "sum")])
        )
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > num_counters:
            weights = (
                weights - np.partition(weights, -num_counters - 1)[-num_counters - 1]
            )
        sketch = pa.table({"digest": merged["digest"], "weight": weights}).filter(
            weights > 0
        )
    yield from sketch.to_batches()


def find_heavy_hitters(
    digests: DataFrame, heavy_hitter_limit: int = HEAVY_HITTER_LIMIT
) -> DataFrame:
    """Return the ``digest``, ``keep_id`` and exact ``group_size`` of each heavy hitter in (doc_id, digest) rows."""
    threshold = digests.count() / heavy_hitter_limit
    sketches = digests.select("digest").mapInArrow(
        lambda batches: sketch_frequent_digests(batches, 2 * heavy_hitter_limit),
        "digest binary, weight long",
    )
    # The combined undercount is below half the threshold, and at most 2 * heavy_hitter_limit digests pass this filter.
    candidates = (
        sketches.groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") > threshold / 2)
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return staged(exact_counts.where(F.col("group_size") > max(threshold, 1)))


def find_exact_duplicates(
    docs: DataFrame, heavy_hitter_limit: int = HEAVY_HITTER_LIMIT
) -> DataFrame:
    """Return each row's ``doc_id`` and text ``digest``, with the ``keep_id`` and ``group_size`` of its duplicate group.

    Texts of any length are compared by their bytes, and null is treated as empty. The largest id is kept, with null
    ids ranked last. Repeated rows are all counted and get the same result. Empty input produces empty output.
    """
    digests = _compute_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, heavy_hitter_limit))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent)
        .select("doc_id", "digest", "keep_id", "group_size")
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_hitter_limit: int = HEAVY_HITTER_LIMIT
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns. Repeated rows are kept once."""
    heavy_hitters = F.broadcast(
        find_heavy_hitters(_compute_digests(docs), heavy_hitter_limit)
    )
    rows = docs.select(
        "doc_id", text_digest().alias("digest"), F.struct("*").alias("row")
    )
    candidates = rows.join(heavy_hitters, "digest", "left").where(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
    return candidates.withColumn("place", row_number).where("place = 1").select("row.*")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", text_digest().alias("digest")))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which member of its exact-duplicate group is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
