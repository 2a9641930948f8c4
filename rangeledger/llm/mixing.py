"""Mix the sources of a corpus according to target weights.

Each source's documents are concatenated and packed into fixed-length blocks of words. Every output shard samples
multinomial block counts from the sources, and each source's blocks are read in a pseudorandom order that is
reshuffled every epoch. Slots are then joined to their blocks on the block index. Only counts are shuffled until
the text is requested, and no step collects a whole source into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.llm.corpus import (
    document_key,
    create_local_df,
    read_table,
    deduplicate_by_key,
    get_shuffle_partitions,
    staged,
    text_or_empty,
)
from rangeledger.llm.mixture_plan import (
    SLOT_SCHEMA,
    MixturePlan,
    allocate_capped_shares,
)
from rangeledger.operators.lookups import lookup_join
from rangeledger.operators.ordered import with_running_aggregates

MAX_SOURCES = 1_000_000
"""Limits the size of the per-source table that is collected to the driver for planning and then broadcast."""

_WORD_PATTERN = r"\S+"

Weights = Mapping[str | None, float]


def repeating_weights(
    sources: Sequence[str | None], pattern: Sequence[float] = (5, 2, 1)
) -> Weights:
    """Assign weights to the sources by cycling through ``pattern``."""
    return dict(zip(sources, cycle(pattern)))


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``scale`` times the corpus word count by weight, capped at ``max_epochs`` per source.

    ``weights`` maps each source to its weight; omitted sources default to 0. It may also be a function that builds
    this mapping from the sources in the corpus, which it receives sorted by code point with null last.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights] = repeating_weights
    scale: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`mix_sources`.

    ``sources`` has each ``source`` with its ``source_size`` and ``target``. ``packed`` has each row's ``key``,
    ``size`` and ``offset`` within its source. Each row of ``pieces`` maps ``length`` words of a document, beginning
    at word ``start``, to word ``position`` of the block at a given ``shard`` and ``slot``.
    """

    docs: DataFrame
    plan: MixturePlan
    sources: DataFrame
    packed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, total words ``taken`` and ``source``."""
        join_keys = ["source_number", "offset", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        doc_usage = (
            lookup_join(self.packed, sampled_counts, join_keys)
            .fillna({"taken": 0})
            .join(F.broadcast(self.sources), "source_number")
        )
        return doc_usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return ``shard``, ``slot``, ``source`` and ``words`` per block. Only an epoch's last block may be partial."""
        passages = self._passages(self.pieces, "shard", "slot", "position")
        words = F.regexp_extract_all("passage", F.lit(_WORD_PATTERN), 0).alias("words")
        ordered_words = F.sort_array(F.collect_list(F.struct("position", words)))[
            "words"
        ]
        return passages.groupBy("shard", "slot", "row.source").agg(
            F.flatten(ordered_words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the corpus schema, with one row per epoch and contiguous passage of a document.

        Fully sampled documents keep their text. Otherwise ``text`` is the passage, with its whitespace preserved.
        Rows are ordered by when their first word was sampled, and partitions cover equal numbers of blocks.
        """
        doc_epoch_keys = ["key", "size", "offset", "epoch"]
        cumulative_length = F.sum("length").over(
            Window.partitionBy(*doc_epoch_keys).orderBy("start")
        )
        pieces_with_gaps = self.pieces.withColumn(
            "skipped", F.col("start") + F.col("length") - cumulative_length
        )
        spans = pieces_with_gaps.groupBy(*doc_epoch_keys, "skipped").agg(
            F.min("start").alias("start"),
            F.sum("length").alias("length"),
            F.min_by(
                F.col("shard") * self.plan.shard_blocks + F.col("slot"), "start"
            ).alias("draw"),
            F.min_by("position", "start").alias("position"),
        )
        passages = self._passages(spans, "draw", "position")
        rows = passages.select(
            "draw",
            "position",
            F.col("row").withField("text", F.col("passage")).alias("row"),
        )
        # Draw indices are contiguous, so they can be range-partitioned and sorted without a sampling pass.
        num_partitions = get_shuffle_partitions(rows)
        partition_id = F.expr(
            f"int(draw div {self.plan.quotas.sum() // num_partitions + 1})"
        )
        return (
            rows.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("draw", "position")
            .select("row.*")
        )

    def _passages(self, spans: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each span's ``passage`` and document ``row``. Texts are split once, or not at all if used whole."""
        span_list = F.collect_list(
            F.struct("start", "length", *passthrough_cols)
        ).alias("cuts")
        rows = (
            spans.groupBy("key", "size", "offset")
            .agg(span_list)
            .join(deduplicate_by_key(self.docs, _source_document_key()), "key")
        )
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(rf"\s*{_WORD_PATTERN}\s*"), 0
        )
        rows = rows.withColumn(
            "words",
            F.when(F.array_min("cuts.length") < F.col("size"), words_with_whitespace),
        )

        def with_passage(span: Column) -> Column:
            span_text = F.array_join(
                F.slice(
                    "words", (span["start"] + 1).cast("int"), span["length"].cast("int")
                ),
                "",
            )
            return span.withField(
                "passage",
                F.when(F.col("words").isNull(), F.col("row.text")).otherwise(span_text),
            )

        return rows.select("row", F.inline(F.transform("cuts", with_passage)))


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> Mixture:
    """Plan a mixture of ``docs`` in which each ``source`` contributes its target, rounded to a whole word.

    Words are delimited by ASCII whitespace. Null and empty texts have no words and are never sampled; long texts
    span multiple blocks. Null is a valid source and id. Duplicate rows are packed separately but take their other
    columns from a single copy. Empty input gives an empty mixture. The result does not depend on row order.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes = staged(
        docs.select(
            _source_document_key().alias("key"),
            F.col("source").cast("string"),
            word_count.alias("size"),
        )
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    weights = config.weights(names) if callable(config.weights) else config.weights
    weight_array = np.array([weights.get(name, 0) for name in names], float)
    targets = allocate_capped_shares(
        weight_array, sizes * float(config.max_epochs), sizes.sum() * config.scale
    )
    plan = MixturePlan(
        sizes,
        np.rint(targets).astype(np.int64),
        config.block_words,
        config.shard_blocks,
        config.seed,
    )

    source_rows = list(zip(range(len(names)), names, sizes, targets))
    spark = docs.sparkSession
    sources = create_local_df(
        spark,
        source_rows,
        "source_number long, source string, source_size long, target double",
    )
    joined = doc_sizes.join(
        F.broadcast(sources), doc_sizes["source"].eqNullSafe(sources["source"])
    )
    packed = _assign_word_offsets(
        joined.select("key", "source_number", "size"), config.seed
    )
    return Mixture(
        docs,
        plan,
        sources,
        packed,
        _fill_slots(packed, _generate_slots(spark, plan), config.block_words),
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document with the default config."""
    return mix_sources(read_table(spark, data_dir, "documents")).usage()


def _source_document_key() -> Column:
    return document_key(F.isnull("source"), F.col("source"))


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    sizes = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mixture may have {MAX_SOURCES} sources; group the small ones first"
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    return names, np.array([sizes[name] for name in names], np.int64)


def _assign_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's starting word ``offset``, concatenating each source's documents in pseudorandom order."""
    sort_keys = [F.xxhash64("key", F.lit(seed)), "key"]
    end_offsets = with_running_aggregates(
        docs.withColumn("offset", F.col("size")),
        ["source_number"],
        sort_keys,
        {"offset": "sum"},
    )
    return staged(end_offsets.withColumn("offset", F.col("offset") - F.col("size")))


def _generate_slots(spark: SparkSession, plan: MixturePlan) -> DataFrame:
    def expand_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            slots
            for batch in batches
            for bundle_id in batch["id"].to_pylist()
            for slots in plan.slots(bundle_id)
        )

    return spark.range(0, plan.bundles, numPartitions=plan.bundles).mapInArrow(
        expand_bundles, SLOT_SCHEMA
    )


def _fill_slots(packed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    overlapping_blocks = F.expr(
        f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words}))"
    )
    # Force a sort-merge join: Spark would underestimate the slots' size from the bundle count and broadcast them.
    joined = (
        packed.where("size > 0")
        .withColumn("block", overlapping_blocks)
        .join(slots.hint("merge"), ["source_number", "block"])
    )
    block_start = F.col("block") * block_words
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + F.col("block_words"))
    span_cols = {
        "start": start - F.col("offset"),
        "position": start - block_start,
        "length": end - start,
    }
    return (
        joined.withColumns(span_cols).where("length > 0").drop("block", "block_words")
    )
