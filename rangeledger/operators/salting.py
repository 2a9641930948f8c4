"""Salted many-to-many joins for cases where one key may produce a large share of the output.

Adaptive query execution splits a join by input size and cannot detect output skew. Here a hot key's row pairs
are divided into a grid with one salt per cell (Okcan and Riedewald 2011). Each side hashes its rows into buckets and
replicates them once per bucket of the other side. A key's salts map to consecutive partitions to balance the load.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS_PER_SALT = 1 << 16
MAX_HOT_KEYS = 4096
"""Limits the broadcast size. Any key ranked below this limit accounts for only a small share of the output."""


def salted_join(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    pair_counts: Mapping[int, float],
) -> DataFrame:
    """Inner join on ``keys`` with salting. ``pair_counts`` maps each hot key's ``xxhash64`` to its expected output rows."""
    num_partitions = _get_shuffle_partitions(salted_df)
    grids = {
        key_hash: (_compute_salt_count(pair_count, PAIRS_PER_SALT, num_partitions), 1)
        for key_hash, pair_count in pair_counts.items()
    }
    return _grid_join(salted_df, replicated_df, keys, grids)


def auto_salted_join(
    left: DataFrame, right: DataFrame, key: str, lane_pairs: int = PAIRS_PER_SALT
) -> DataFrame:
    """Inner join on ``key``, salting hot keys detected from row counts. Both inputs should be cheap to read twice.

    ``lane_pairs`` is the target number of output rows per salt; lower it when downstream processing is expensive.
    No single task reads all the rows of a hot key, even if the key is missing from the other side.
    """
    right_counts = right.groupBy(key).agg(F.count("*").alias("others"))
    key_counts = (
        left.groupBy(key)
        .count()
        .join(right_counts, key, "full")
        .fillna(1, ["count", "others"])
    )
    key_counts = key_counts.selectExpr(
        f"xxhash64({key})", "count", "others", "double(count) * others AS pairs"
    )
    hot_keys = (
        key_counts.where(f"pairs > {lane_pairs}")
        .orderBy(F.desc("pairs"))
        .take(MAX_HOT_KEYS)
    )
    num_partitions = _get_shuffle_partitions(left)
    grids = {
        key_hash: _compute_grid_shape(
            left_count,
            right_count,
            _compute_salt_count(pair_count, lane_pairs, num_partitions),
        )
        for key_hash, left_count, right_count, pair_count in hot_keys
    }
    return _grid_join(left, right, [key], grids)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_salt_count(
    pair_count: float, pairs_per_salt: int, num_partitions: int
) -> int:
    return min(int(pair_count // pairs_per_salt) + 1, 2 * num_partitions)


def _compute_grid_shape(
    left_count: int, right_count: int, salt_count: int
) -> tuple[int, int]:
    """Return the bucket count for each side. Equal bucket sizes on both sides minimize replication."""
    left_buckets = min(
        max(round(math.sqrt(salt_count * left_count / right_count)), 1), salt_count
    )
    return left_buckets, math.ceil(salt_count / left_buckets)


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grids: dict[int, tuple[int, int]],
) -> DataFrame:
    if not grids:
        return left.join(right, list(keys))
    left_buckets, right_buckets = zip(*grids.values())
    hot_keys = left.sparkSession.createDataFrame(
        pa.table({"_key": list(grids), "_left": left_buckets, "_right": right_buckets})
    )
    key_hash = F.xxhash64(*keys)
    num_partitions = _get_shuffle_partitions(left)

    def salt_and_repartition(
        df: DataFrame, bucket_count_col: str, salts_sql: str
    ) -> DataFrame:
        with_grid = df.join(
            F.broadcast(hot_keys), key_hash == F.col("_key"), "left"
        ).fillna(1, ["_left", "_right"])
        bucketed = with_grid.withColumn(
            "_band", F.pmod(F.xxhash64(*df.columns), F.col(bucket_count_col))
        )
        salted = bucketed.selectExpr(*df.columns, f"explode({salts_sql}) AS _lane")
        partition_id = (
            (F.pmod(key_hash, F.lit(num_partitions)) + F.col("_lane")) % num_partitions
        ).cast("int")
        return salted.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )

    salted_left = salt_and_repartition(
        left, "_left", "sequence(_band * _right, (_band + 1) * _right - 1)"
    )
    salted_right = salt_and_repartition(
        right, "_right", "sequence(_band, _left * _right - 1, _right)"
    )
    return salted_left.join(salted_right, [*keys, "_lane", "_task"]).drop(
        "_lane", "_task"
    )
