"""Shard linked documents using balanced label propagation (Ugander and Backstrom 2013).

Each connected component (*group*) that fits in a shard is first contracted into one weighted node, so it is never
split. Large nodes are assigned first, and the documents of groups that do not fit are distributed by neighbourhood.
In each round, a join finds the shards of each such document's neighbours, and a move is proposed to the shard that
holds most of them. Moves are approved in order of gain per byte, as long as the target has capacity and the source
stays at or above its lower quota. Small nodes and unlinked documents can go anywhere, so they are assigned last to
balance the shard sizes.
"""

from __future__ import annotations

import math
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.llm.corpus import (
    document_key,
    create_local_df,
    read_table,
    deduplicate_by_key,
    staged,
    text_digest,
    text_or_empty,
)
from rangeledger.operators.components import connected_components
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.operators.ordered import with_row_number, with_running_aggregates

SHARDS = 8
MAX_SHARDS = 256
MIN_SLACK = 0.001

# Moves are approved in groups, keyed by source shard, target shard, priority level (gain per byte) and salt bucket.
_PRIORITY_LEVELS = 16
_MAX_SALT_BUCKETS = 64
_MAX_MOVE_GROUPS = MAX_SHARDS**2 * _PRIORITY_LEVELS
_MOVE_GROUP_KEYS = ["shard", "target", "priority"]
_SPLIT_SENTINEL = -1
_EARLY_STOPPING_ROUNDS = 2


class Quotas(NamedTuple):
    """The minimum (``floor``) and maximum (``capacity``) shard size, and the ``total`` size of all documents."""

    floor: float
    capacity: float
    total: float

    def spare(self, loads: np.ndarray) -> float:
        """Return the unassigned size that would remain after filling every shard to the floor."""
        return self.total - np.maximum(loads, self.floor).sum()


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    shards: int = SHARDS,
    slack: float = 0.01,
    rounds: int | None = None,
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``size`` a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    ``links`` has two id columns. Every shard is within ``slack`` of the mean size, plus or minus one document
    or one group smaller than a quarter of that slack. A group is split only if it fits in no shard. Label propagation
    runs until the number of cut links stops decreasing, or for at most ``rounds`` rounds if given.

    Null sizes and sizes below 1 count as 1. Self-loops, duplicate links and links to null ids are ignored. Rows
    that share a linked id get the same shard but separate slots. Existing ``shard`` and ``slot`` columns are
    replaced and all others are preserved. Empty input gives empty output, and the result is deterministic.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"There may be 1 to {MAX_SHARDS} shards, not {shards}; cut shards into files by slot"
        )
    if slack < MIN_SLACK:
        raise ValueError(f"The slack must be at least {MIN_SLACK}, not {slack}")
    rows = staged(
        nodes.select(
            "doc_id",
            F.greatest("size", F.lit(1)).alias("size"),
            F.struct("*").alias("row"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    links = links.toDF("doc_id", "neighbour").where("doc_id != neighbour")
    edges = staged(union_by_name(links, links.toDF("neighbour", "doc_id")).distinct())

    grouped = staged(
        lookup_join(rows, connected_components(links).toDF("doc_id", "group"), "doc_id")
    )
    groups = staged(
        grouped.where("group IS NOT NULL")
        .groupBy("group")
        .agg(F.sum("size").alias("size"))
    )

    # The quotas reserve a quarter of the slack for small groups. At most 4 * shards / slack groups are large.
    size_cutoff = slack * total / shards / 4
    quotas = Quotas(
        total / shards - 3 * size_cutoff, total / shards + 3 * size_cutoff, total
    )
    large_groups = (
        groups.where(F.col("size") > size_cutoff)
        .orderBy(F.desc("size"), "group")
        .take(math.ceil(4 * shards / slack))
    )
    group_shards, loads = assign_group_shards(
        np.array([group.size for group in large_groups], float), shards, quotas
    )
    group_shard_rows = [
        (group.group, shard)
        for group, shard in zip(large_groups, group_shards.tolist())
    ]
    group_shards = create_local_df(
        nodes.sparkSession, group_shard_rows, "group long, shard int"
    )

    split_docs = (
        grouped.join(group_shards.where(f"shard = {_SPLIT_SENTINEL}"), "group")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
    )
    doc_shards = split_docs.limit(0).withColumn("shard", F.lit(0))
    if split_size := sum(group.size for group in large_groups) - loads.sum():
        initial = _assign_balanced_shards(
            split_docs.join(_neighborhood_min_hashes(edges), "doc_id"),
            loads,
            split_size,
            "district",
        ).drop("district")
        doc_shards, loads = _propagate_labels(
            staged(initial), edges, loads, quotas, rounds
        )

    remaining = groups.join(group_shards, "group", "left_anti").withColumn(
        "doc_id", F.col("group")
    )
    remaining = staged(
        _assign_balanced_shards(
            union_by_name(grouped.where("group IS NULL"), remaining),
            loads,
            total - loads.sum(),
        )
    )
    group_shards = union_by_name(
        group_shards, remaining.where("group IS NOT NULL").select(*group_shards.columns)
    )
    linked = lookup_join(
        lookup_join(grouped, group_shards, "group", "inner"),
        doc_shards.selectExpr("doc_id", "shard AS own"),
        "doc_id",
    )
    assigned = union_by_name(
        remaining.where("group IS NULL"),
        linked.withColumn("shard", F.coalesce("own", "shard")),
    )
    numbered = with_row_number(assigned, _order(), "place", ["shard"])
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("place") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def build_star_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Link every ``doc_id`` to the minimum id in its group. A star connects a group with the fewest possible edges."""
    hubs = (
        df.groupBy(group_col)
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
        .where("members > 1")
    )
    return lookup_join(df.select("doc_id", group_col), hubs, group_col, "inner").select(
        "doc_id", "hub"
    )


def assign_document_shards(
    docs: DataFrame, links: DataFrame | None = None, shards: int = SHARDS
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``size``, ``text_crc32``, and assigned ``shard`` and ``slot``.

    The size is the text's UTF-8 byte length plus one for a separator. Null texts are treated as empty. If ``links``
    is omitted, identical texts are linked. Duplicate rows each get their own slot. A row with a null id cannot be
    linked and may be assigned to any shard.
    """
    metadata = docs.select(
        document_key().alias("key"),
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    metadata = staged(metadata)
    return assign_shards(
        metadata.drop("digest"),
        build_star_edges(metadata, "digest") if links is None else links,
        shards,
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write ``docs`` as Parquet, partitioned by shard and sorted by slot, per :func:`assign_document_shards`.

    The output directory must be new. Rows with the same id and text are all written, but take their other columns
    from just one of those rows.
    """
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    rows = (
        assignments.join(deduplicate_by_key(docs, document_key()), "key")
        .select(row.alias("row"))
        .select("row.*")
    )
    rows.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of eight shards of nearly equal byte size, co-locating duplicates where they fit."""
    return assign_document_shards(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _order() -> list[Column | str]:
    return [F.xxhash64("doc_id"), "doc_id", "size"]


def _neighborhood_min_hashes(edges: DataFrame) -> DataFrame:
    """Return the minimum hash over each ``doc_id`` and its neighbours. Nearby documents tend to share this value."""
    return edges.groupBy("doc_id").agg(
        F.min(F.least(F.xxhash64("doc_id"), F.xxhash64("neighbour"))).alias("district")
    )


def _assign_balanced_shards(
    df: DataFrame, loads: np.ndarray, total_size: int, *order_by: str
) -> DataFrame:
    """Assign each row a ``shard`` to balance ``loads``, ordering rows by ``order_by`` and then by id hash.

    ``total_size`` is the sum of the row sizes.
    """
    target_load = np.min(
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    )
    bounds = np.cumsum(np.maximum(target_load - loads, 0))
    midpoint = F.col("filled") - F.col("size") / 2

    def find_shard(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(midpoint < float(bounds[mid]), find_shard(low, mid)).otherwise(
            find_shard(mid + 1, high)
        )

    cumulative = with_running_aggregates(
        df.withColumn("filled", F.col("size")),
        [],
        [*order_by, *_order()],
        {"filled": "sum"},
    )
    return cumulative.withColumn("shard", find_shard(0, len(loads) - 1)).drop("filled")


def assign_group_shards(
    sizes: np.ndarray, shards: int, quotas: Quotas
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's shard and the shard loads, given group ``sizes`` in descending order.

    Each group goes to the least loaded shard. While the quotas are violated, the most and least loaded shards swap
    the pair of groups that best balances them. If no swap helps, the most loaded shard's smallest group is marked
    for splitting. A group that must be split gets shard -1 and adds no load.
    """
    group_shards = np.full(len(sizes), _SPLIT_SENTINEL)
    loads = np.zeros(shards)

    def move_group(group: int, target: int) -> None:
        for shard, sign in ((group_shards[group], -1), (target, 1)):
            loads[shard] += sign * sizes[group] * (shard != _SPLIT_SENTINEL)
        group_shards[group] = target

    for group in np.flatnonzero(sizes <= quotas.capacity):
        move_group(group, loads.argmin())
    while loads.max() > quotas.capacity or quotas.spare(loads) < 0:
        heaviest = loads.argmax()
        lightest = loads.argmin()
        heavy_groups = np.flatnonzero(group_shards == heaviest)
        light_groups = np.flatnonzero(group_shards == lightest)
        load_gap = loads[heaviest] - loads[lightest]
        gaps_after_swap = np.abs(
            load_gap - 2 * np.subtract.outer(sizes[heavy_groups], sizes[light_groups])
        )
        if gaps_after_swap.min(initial=load_gap) < load_gap:
            heavy_idx, light_idx = np.unravel_index(
                gaps_after_swap.argmin(), gaps_after_swap.shape
            )
            move_group(heavy_groups[heavy_idx], lightest)
            move_group(light_groups[light_idx], heaviest)
        else:
            move_group(heavy_groups[-1], _SPLIT_SENTINEL)
    return group_shards, loads


def _propagate_labels(
    state: DataFrame,
    edges: DataFrame,
    loads: np.ndarray,
    quotas: Quotas,
    rounds: int | None,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation. Return the final ``doc_id``, ``size`` and ``shard`` rows, and ``loads`` including them."""
    shards = len(loads)
    size_by_shard = dict(state.groupBy("shard").sum("size").collect())
    loads = loads + [size_by_shard.get(shard, 0) for shard in range(shards)]
    best_cut, stalled_rounds = math.inf, 0
    for round_idx in islice(count(), rounds):
        proposals = staged(_propose_moves(state, edges, shards, round_idx))
        move_groups = (
            proposals.groupBy(*_MOVE_GROUP_KEYS)
            .agg(F.sum("size").alias("size"), F.sum("cut").alias("cut"))
            .toArrow()
        )
        edge_cut = move_groups["cut"].to_numpy().sum()
        move_groups = move_groups.drop_null()
        best_cut, stalled_rounds = min(edge_cut, best_cut), (
            0 if edge_cut < best_cut else stalled_rounds + 1
        )
        if not len(move_groups) or stalled_rounds == _EARLY_STOPPING_ROUNDS:
            break
        min_loads = (
            np.minimum(loads, quotas.floor) - max(quotas.spare(loads), 0) / shards
        )
        approved, loads = approve_moves(
            move_groups.filter(
                _is_move_direction_allowed(move_groups, shards, round_idx)
            ),
            loads,
            quotas.capacity,
            min_loads,
        )
        approved_df = state.sparkSession.createDataFrame(
            approved.select(_MOVE_GROUP_KEYS)
        ).withColumn("new", F.col("target"))
        moved = proposals.join(F.broadcast(approved_df), _MOVE_GROUP_KEYS, "left")
        state = moved.select(
            "doc_id", "size", F.coalesce("new", "shard").alias("shard")
        )
    return state, loads


def _propose_moves(
    state: DataFrame, edges: DataFrame, shards: int, round_idx: int
) -> DataFrame:
    """Add each document's ``cut`` edge count and, if a move would reduce it, the ``target`` shard and ``priority``."""
    neighbor_shards = state.selectExpr("doc_id AS neighbour", "shard AS target")
    neighbor_counts = (
        edges.join(neighbor_shards, "neighbour").groupBy("doc_id", "target").count()
    )
    neighbor_stats = neighbor_counts.groupBy("doc_id").agg(
        F.max(F.struct("count", F.xxhash64("doc_id", "target"), "target")).alias(
            "best"
        ),
        F.map_from_entries(F.collect_list(F.struct("target", "count"))).alias("votes"),
        F.sum("count").alias("degree"),
    )
    internal_degree = F.coalesce(F.try_element_at("votes", "shard"), F.lit(0))
    gain = F.col("best.count") - internal_degree
    priority_level = F.least(
        F.floor(F.log2(1 + F.col("size") / gain)), F.lit(_PRIORITY_LEVELS - 1)
    )
    salt_buckets = min(
        _MAX_MOVE_GROUPS // (shards**2 * _PRIORITY_LEVELS), _MAX_SALT_BUCKETS
    )
    priority = priority_level * salt_buckets + F.pmod(
        F.xxhash64("doc_id", F.lit(round_idx)), F.lit(salt_buckets)
    )
    return state.join(neighbor_stats, "doc_id", "left").select(
        *state.columns,
        F.coalesce(F.col("degree") - internal_degree, F.lit(0)).alias("cut"),
        F.when(gain > 0, F.col("best.target")).alias("target"),
        F.when(gain > 0, priority).alias("priority"),
    )


def _is_move_direction_allowed(
    move_groups: pa.Table, shards: int, round_idx: int
) -> np.ndarray:
    """Return a mask allowing one direction per shard pair in each round, so neighbours do not swap indefinitely."""
    source = move_groups["shard"].to_numpy()
    target = move_groups["target"].to_numpy()
    doubled_distance = 2 * ((target - source) % shards)
    is_forward = (doubled_distance < shards) | (doubled_distance == shards) & (
        source < target
    )
    return is_forward == (round_idx % 2 == 0)


def approve_moves(
    move_groups: pa.Table,
    loads: np.ndarray,
    capacity: float,
    min_loads: np.ndarray | float = 0,
) -> tuple[pa.Table, np.ndarray]:
    """Return the approved move groups, in ascending ``priority`` order, and the resulting loads.

    No load rises above ``capacity`` or falls below its minimum, counting both inflow and outflow in the same round.
    """
    move_groups = move_groups.sort_by(
        [(name, "ascending") for name in ("priority", "target", "shard")]
    )
    headroom = np.maximum(capacity - loads, 0)
    surplus = np.maximum(loads - min_loads, 0)
    while True:
        source, target, size = (
            move_groups[name].to_numpy() for name in ("shard", "target", "size")
        )
        outflow = np.bincount(source, size, len(loads))
        inflow = np.bincount(target, size, len(loads))
        fits = _cumsum_by_shard(size, target) <= (headroom + outflow)[target]
        fits &= _cumsum_by_shard(size * fits, source) <= (surplus + inflow)[source]
        if fits.all():
            return move_groups, loads - outflow + inflow
        move_groups = move_groups.filter(fits)


def _cumsum_by_shard(sizes: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Return the running total of ``sizes`` within each shard."""
    order = np.argsort(shards, kind="stable")
    totals = np.bincount(shards, sizes)
    running_totals = np.empty(len(sizes))
    running_totals[order] = np.cumsum(sizes[order])
    return running_totals - (np.cumsum(totals) - totals)[shards]
