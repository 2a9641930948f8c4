"""Detect overlapping serial ranges within a return, between returns, and against new requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.codes import OK, ChangeCode, OverlapCode, Status
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.rules import first_matching_code
from rangeledger.functions.serials import (
    BOUNDS,
    lowest_overlapping_pair,
    filter_valid_ranges,
)
from rangeledger.operators.blocks import find_lowest_conflicts, aggregate_overlaps
from rangeledger.operators.components import with_component
from rangeledger.operators.coverage import chain_overlaps, depth_runs, disjoint_cover
from rangeledger.operators.intervals import join_points
from rangeledger.operators.lookups import lookup_join
from rangeledger.plans.calls import get_checkable_calls
from rangeledger.plans.return_ranges import (
    filter_active_returns,
    get_active_ranges,
    get_valid_ranges,
)
from rangeledger.settings import MAX_CHECK_WIDTH
from rangeledger.sources.tables import Tables


def find_active_overlaps(
    ranges: DataFrame, returns: DataFrame, max_width: int | None = None
) -> DataFrame:
    """Return each distinct range that overlaps active ranges, with ``overlap_count`` and the lowest match as ``witness``."""
    active_ranges = get_active_ranges(returns).selectExpr(
        *BOUNDS,
        "1 AS overlap_count",
        "struct(return_id, range_min, range_max) AS witness",
    )
    return aggregate_overlaps(
        ranges, active_ranges, {"overlap_count": "sum", "witness": "min"}, max_width
    )


def check_return_overlaps(candidates: DataFrame, returns: DataFrame) -> DataFrame:
    """Check whether each active return in ``candidates`` overlaps itself or another active return in ``returns``."""
    candidates = filter_active_returns(candidates)
    external_overlaps = (
        find_lowest_conflicts(
            get_valid_ranges(candidates), get_active_ranges(returns), "return_id"
        )
        .groupBy("return_id")
        .agg(
            *alias_columns(outside="min(struct(rival AS other, range_min, range_max))")
        )
    )
    internal_overlaps = (
        candidates.select("return_id", filter_valid_ranges("ranges").alias("proper"))
        .where("size(proper) > 0")
        .select("return_id", lowest_overlapping_pair(F.col("proper")).alias("pair"))
    )
    code = first_matching_code(
        [
            (OverlapCode.ANOTHER_RETURN, "outside IS NOT NULL"),
            (OverlapCode.ITSELF, "pair IS NOT NULL"),
        ]
    )
    return internal_overlaps.join(external_overlaps, "return_id", "left").select(
        "return_id",
        *alias_columns(
            code=code,
            own_min="coalesce(outside.range_min, pair.upper.range_min)",
            own_max="coalesce(outside.range_max, pair.upper.range_max)",
            other_return_id="coalesce(outside.other.return_id, IF(pair IS NULL, NULL, return_id))",
            other_min="coalesce(outside.other.range_min, pair.lower.range_min)",
            other_max="coalesce(outside.other.range_max, pair.lower.range_max)",
        ),
    )


def check_reopening_conflicts(candidates: DataFrame, returns: DataFrame) -> DataFrame:
    """Check whether each cancelled return in ``candidates`` overlaps an active return in ``returns``."""
    cancelled = candidates.where(f"status = {Status.CANCELLED}")
    ranges = get_valid_ranges(cancelled).select("return_id", *BOUNDS)
    conflicts = lookup_join(
        ranges, find_active_overlaps(ranges, returns), BOUNDS, "inner"
    )
    lowest_conflicts = conflicts.groupBy("return_id").agg(
        *alias_columns(witness="min(witness)")
    )
    return cancelled.join(lowest_conflicts, "return_id", "left").selectExpr(
        "return_id",
        f"IF(witness IS NULL, {OK}, {ChangeCode.CARDS_CLAIMED}) AS code",
        "witness.return_id AS other_return_id",
        "witness.range_min AS other_min",
        "witness.range_max AS other_max",
    )


def range_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active ranges that overlap each checkable call (code 1 if any), and report the lowest."""
    tables = Tables(spark, data_dir)
    calls = get_checkable_calls(tables["desk_calls"])
    return lookup_join(
        calls,
        find_active_overlaps(calls, tables["card_returns"], MAX_CHECK_WIDTH),
        BOUNDS,
    ).selectExpr(
        "call_id",
        "int(witness IS NOT NULL) AS code",
        "coalesce(overlap_count, 0) AS overlap_count",
        "witness.return_id",
        "witness.range_min AS other_min",
        "witness.range_max AS other_max",
    )


def self_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of ranges within one return that would refund the same serials twice.

    Each range's start is joined to the ranges that contain it, so distant ranges are never compared.
    """
    ranges = get_valid_ranges(
        Tables(spark, data_dir)["card_returns"].where("size(ranges) > 1")
    )
    starts = ranges.selectExpr(
        "return_id",
        "range_min AS serial",
        "position AS later",
        "range_max AS later_max",
    )
    pairs = join_points(
        ranges.select("return_id", "position", *BOUNDS), starts, ["return_id"]
    )
    return pairs.where("serial > range_min OR later > position").selectExpr(
        "return_id",
        "least(position, later) AS position_a",
        "greatest(position, later) AS position_b",
        "serial AS shared_min",
        "least(range_max, later_max) AS shared_max",
        "shared_max - shared_min + 1 AS shared_count",
    )


def return_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active return code 2 if it overlaps another or 1 if only itself, with the lowest overlapping pair."""
    returns = Tables(spark, data_dir)["card_returns"]
    return check_return_overlaps(returns, returns)


def reopen_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cancelled returns that can no longer be reopened (code 30011), and report the conflicting range."""
    returns = Tables(spark, data_dir)["card_returns"]
    return check_reopening_conflicts(returns, returns)


def double_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of serials claimed by two or more active returns, with the lowest return id for each."""
    active_ranges = get_active_ranges(Tables(spark, data_dir)["card_returns"]).select(
        "return_id", *BOUNDS
    )
    disjoint_ranges = disjoint_cover(active_ranges, ["return_id"]).withColumn(
        "claims", F.lit(1)
    )
    runs = pin(depth_runs(disjoint_ranges, ["claims"]).where("claims > 1"))
    return runs.join(
        aggregate_overlaps(runs, active_ranges, {"return_id": "min"}), BOUNDS
    ).selectExpr(
        "range_min AS run_min",
        "range_max AS run_max",
        "range_max - range_min + 1 AS size",
        "claims",
        "return_id AS first_return_id",
    )


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active returns into connected components by shared serials, so each cluster can be resolved as a unit."""
    edges = chain_overlaps(
        get_active_ranges(Tables(spark, data_dir)["card_returns"]), "return_id"
    )
    returns = edges.groupBy("return_id").agg(
        *alias_columns(new_serials="sum(new_serials)")
    )
    members = pin(
        with_component(
            returns, "return_id", edges.select("return_id", "neighbour"), "cluster_id"
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        *alias_columns(cluster_size="count(*)", cluster_serials="sum(new_serials)")
    )
    return lookup_join(members, clusters, "cluster_id").select(
        "return_id", "cluster_id", "cluster_size", "cluster_serials"
    )
