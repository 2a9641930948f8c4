"""Build a prefix trie of conversations to find shared prefixes and measure the savings from deduplicating them.

A node is a distinct prefix of turns. It is identified by its depth and a 128-bit hash of those turns, computed
for all depths in one running aggregate. Totals are then propagated to the root by
:mod:`~rangeledger.llm.time_forward` processing, first within shards and then across shard roots.

A node's *load* is the number of turns remaining in the conversations that pass through it, and its *tier* is that
load divided by the shard size, rounded down. A shard is a connected set of nodes in one tier (Gazit, Miller and Teng
1988). Tier 0 shards are small complete subtrees, called *leaf shards*. Higher tiers form the *trunk*, whose shards
are short paths and number at most twice the total turn count divided by the shard size. Shards therefore stay small
even with a very common prefix or a very long conversation.

Each row of *steps* is one turn of a conversation: ``conv_id``, a one-based ``depth``, the ``digest`` of its role and
text, and its ``size``. Every conversation also has a root step at depth 0, with a null digest and size 0.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.llm.corpus import read_table, staged, text_or_empty
from rangeledger.llm.time_forward import QUEUE_CAPACITY, TOTALS, subtree_totals
from rangeledger.operators.lookups import (
    hot_key_lookup_join,
    lookup_join,
    union_by_name,
)
from rangeledger.operators.ordered import with_row_number, with_running_aggregates

SHARDS_PER_TASK = 4
"""Divides the mean turns per task to give the maximum shard size. Bounds the trunk shard count and all broadcasts."""

_IDS_PER_CHUNK = 4096
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """The result of :func:`build_trie`.

    ``nodes`` has one row per ``node``, with its ``parent``, minimum ``conv_id``, ``depth``, ``parent_conv_id``,
    conversation count ``n_convs``, ``n_children``, the ``n_leaves`` and ``saved_tokens`` of its subtree,
    and the ``digest`` of its last turn. ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn.

        Together with ``ends``, this is enough to reconstruct every conversation.
        """
        turns = (
            _normalize_turns(conversations).select("digest", "role", "text").distinct()
        )
        return lookup_join(self.nodes, turns, "digest").select(
            *self.nodes.columns, "role", "text"
        )

    def summary(self) -> DataFrame:
        """Return each node's metrics and ``ends_sha256``, a hash of the conversation ids that end at the node.

        The ids are hashed as comma-separated decimals in ascending order.
        """
        nodes = self.nodes.join(_terminal_node_digests(self.ends), "node", "left").drop(
            "node", "parent", "digest"
        )
        return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def conversation_steps(
    conversations: DataFrame, size: Column | None = None
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to steps. Other columns are ignored.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, a duplicate row counts as another turn, and rows with a null ``conv_id`` are dropped. Texts are never
    truncated. ``size`` is an expression that measures ``text``, by default in code points.
    """
    turns = _normalize_turns(conversations)
    tied_turns = staged(turns.groupBy("moment").count().where("count > 1"))
    # Text is only needed as a tiebreaker, so leave it out of the sort for all other turns.
    sortable_turns = lookup_join(turns, tied_turns, "moment").select(
        "moment.*",
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie"),
        "digest",
        F.coalesce(F.length("text") if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
    )
    steps = with_row_number(
        staged(sortable_turns), ["turn", "tie"], "depth", ["conv_id"]
    )
    root_steps = steps.where("depth = 1").selectExpr(
        "conv_id", "0L AS depth", "0L AS size"
    )
    return staged(
        union_by_name(steps.select("conv_id", "depth", "digest", "size"), root_steps)
    )


def build_trie(
    steps: DataFrame,
    shard_steps: int | None = None,
    queue_entries: int = QUEUE_CAPACITY,
) -> PrefixTrie:
    """Build a trie from materialized :func:`conversation_steps`. Empty input yields no nodes, not even a root.

    A subtree includes its root. Each node saves the size of its last turn times ``n_convs - 1``. ``shard_steps`` and
    ``queue_entries`` limit shard size and queue memory; they affect only the execution plan, not the result.
    """
    n_partitions = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(math.ceil(steps.count() / (SHARDS_PER_TASK * n_partitions)), 1)
    node_steps = staged(_assign_trie_nodes(steps, skew_threshold))
    nodes = _build_sharded_nodes(
        node_steps, shard_steps or skew_threshold, skew_threshold
    )

    leaf_shards = staged(subtree_totals(nodes.where("tier = 0"), queue_entries))
    trunk = staged(
        _add_child_shard_totals(
            leaf_shards.where("node = shard"), nodes.where("tier > 0")
        )
    )
    trunk = subtree_totals(
        _add_child_shard_totals(_aggregate_shard_roots(trunk, queue_entries), trunk),
        queue_entries,
    )
    metrics = [
        "conv_id",
        "node.depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "weight AS saved_tokens",
    ]
    return PrefixTrie(
        nodes=union_by_name(leaf_shards, staged(trunk)).selectExpr(
            "node", "parent", *metrics, "digest"
        ),
        ends=node_steps.where("ahead = 1").select("conv_id", "node"),
    )


def shared_prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversation count and subtree metrics of every distinct prefix in the ``conversations`` table."""
    return build_trie(
        conversation_steps(read_table(spark, data_dir, "conversations"))
    ).summary()


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty("text")
    return conversations.where("conv_id IS NOT NULL").select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias(
            "moment"
        ),
        role.alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)).alias(
            "digest"
        ),
    )


def _assign_trie_nodes(steps: DataFrame, skew_threshold: int) -> DataFrame:
    """Add each step's trie ``node``, its ``parent``, and ``ahead``, the count of remaining steps including itself."""
    # Hash each turn with its depth so that the XOR of a prefix's hashes is order-sensitive.
    hashed = steps.selectExpr(
        "*", "sha2(concat_ws(':', depth, hex(digest)), 256) AS hash"
    )
    halves = (
        f"xxhash64(substring(hash, {start}, 32)) AS {name}"
        for name, start in (("high", 1), ("low", 33))
    )
    hashed = hashed.selectExpr(*steps.columns, *halves).selectExpr(
        "*", "high AS own_high", "low AS own_low"
    )
    prefixes = with_running_aggregates(
        hashed, ["conv_id"], ["depth"], {"high": "bit_xor", "low": "bit_xor"}
    )
    parent = "struct(depth - 1 AS depth, high ^ own_high AS high, low ^ own_low AS low)"
    node_steps = prefixes.selectExpr(
        *steps.columns,
        "struct(depth, high, low) AS node",
        f"IF(depth > 0, {parent}, NULL)",
    )
    node_steps = staged(node_steps.toDF(*steps.columns, "node", "parent"))
    step_counts = staged(steps.groupBy("conv_id").agg(F.count("*").alias("steps")))
    with_counts = hot_key_lookup_join(
        node_steps, step_counts, "conv_id", f"steps > {skew_threshold}"
    )
    return with_counts.selectExpr("* EXCEPT (steps, depth)", "steps - depth AS ahead")


def _build_sharded_nodes(
    steps: DataFrame, shard_steps: int, skew_threshold: int
) -> DataFrame:
    """Return one row per node, with its ``tier``, ``shard``, ``parent_shard`` and own contribution to ``TOTALS``."""
    tier = F.expr(f"sum(CAST(ahead AS decimal(28))) div {int(shard_steps)} AS tier")
    stats = staged(
        steps.groupBy("node").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), tier
        )
    )
    shard_root = F.first("node").over(
        Window.partitionBy("conv_id", "tier").orderBy("node.depth")
    )
    sharded = hot_key_lookup_join(
        steps, stats, "node", f"n_convs > {skew_threshold}"
    ).withColumn("shard", shard_root)
    nodes = staged(sharded.where("conv_id = first").drop("first", "ahead"))

    parents = nodes.selectExpr(
        "node AS parent",
        "conv_id AS parent_conv_id",
        "shard AS parent_shard",
        "n_convs AS kin",
    )
    with_parents = hot_key_lookup_join(
        nodes, parents, "parent", f"kin > {skew_threshold}"
    )
    initial_totals = [
        "0L AS n_children",
        "0L AS n_leaves",
        "(n_convs - 1) * size AS weight",
    ]
    return with_parents.selectExpr("* EXCEPT (kin, size)", *initial_totals)


def _add_child_shard_totals(shard_roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the final totals of ``shard_roots`` to their parents in ``nodes``, pre-aggregating before the shuffle."""
    sums = F.struct(
        F.count("*").alias("n_children"),
        *(F.sum(name).alias(name) for name in TOTALS[1:]),
    )
    joined = nodes.join(
        shard_roots.groupBy(F.col("parent").alias("node")).agg(sums.alias("below")),
        "node",
        "left",
    )
    return joined.withColumns(
        {name: F.expr(f"{name} + coalesce(below.{name}, 0)") for name in TOTALS}
    ).drop("below")


def _aggregate_shard_roots(trunk: DataFrame, queue_entries: int) -> DataFrame:
    """Return the ``parent`` and final totals of each trunk shard's root. These roots form a single small tree."""
    root_columns = {"parent": "parent_shard", "parent_node": "parent"}
    shards = trunk.groupBy("shard").agg(
        *(
            F.expr(f"min_by({column}, node.depth) AS {name}")
            for name, column in root_columns.items()
        ),
        *(F.sum(name).alias(name) for name in TOTALS),
    )
    shard_tree = shards.withColumnRenamed("shard", "node").withColumn(
        "shard", trunk.agg(F.min("node")).scalar()
    )
    return subtree_totals(shard_tree, queue_entries).selectExpr(
        "parent_node AS parent", *TOTALS
    )


def _terminal_node_digests(terminal_nodes: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for every node at which a conversation ends.

    SHA-256 must be computed sequentially. The ids of a hot node are therefore sorted and serialized in chunks across
    many tasks, and the task that hashes them streams one chunk at a time.
    """
    numbered = with_row_number(terminal_nodes, ["conv_id"], "place", ["node"])
    chunks = numbered.groupBy(
        "node", F.expr(f"(place - 1) div {_IDS_PER_CHUNK} AS chunk")
    ).agg(
        F.expr(
            "array_join(sort_array(collect_list(conv_id))::array<string>, ',') AS ids"
        )
    )
    serialized = chunks.selectExpr(
        "node.*", "chunk", "binary(IF(chunk > 0, ',', '') || ids) AS ids"
    )
    node_key = ["depth", "high", "low"]

    def digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[tuple]:
            rows = (
                row
                for batch in batches
                for row in zip(
                    *(batch[name].to_pylist() for name in (*node_key, "ids"))
                )
            )
            for node, node_chunks in groupby(rows, itemgetter(0, 1, 2)):
                hasher = hashlib.sha256()
                for *_, ids in node_chunks:
                    hasher.update(ids)
                yield *node, hasher.hexdigest()

        digests = iter_digests()
        while batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch))), [*node_key, "ends_sha256"]
            )

    sorted_chunks = serialized.repartition(*node_key).sortWithinPartitions(
        *node_key, "chunk"
    )
    hashed = sorted_chunks.mapInArrow(
        digest_chunks, "depth long, high long, low long, ends_sha256 string"
    )
    return hashed.select(F.struct(*node_key).alias("node"), "ends_sha256")
