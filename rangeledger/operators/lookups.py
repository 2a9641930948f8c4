"""Skew-tolerant many-to-one joins and per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, keeping the plan eligible for skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and a
    table just aggregated by the join key does not. The ``coalesce`` merges no partitions; it only discards
    the known output partitioning. Spark still broadcasts the lookup table if it is small enough.
    """
    return df.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), keys, how)


def hot_key_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, is_hot: Column | str
) -> DataFrame:
    """Left join to a stored lookup table with one row per key, in which ``is_hot`` identifies the hot keys.

    Rows with a hot key use a broadcast join and are never shuffled. To limit the broadcast size,
    ``is_hot`` must match a bounded number of lookup rows.
    """
    hot_lookup = F.broadcast(lookup_df.where(is_hot))
    return df.join(hot_lookup, key).unionByName(
        df.join(hot_lookup, key, "left_anti").join(lookup_df, key, "left")
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles at most one row per key."""
    return _select_row_per_key("min", df, keys, order)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles at most one row per key."""
    return _select_row_per_key("max", df, keys, order)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    fields = [
        *order,
        *(column for column in df.columns if column not in (*keys, *order)),
    ]
    selected_row = F.expr(f"{agg_func}(struct({', '.join(fields)})) AS _row")
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "_row.*")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
