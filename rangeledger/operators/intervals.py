"""Explode well-formed ranges into serials, or join them to the points they contain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeledger.operators.salting import MAX_HOT_KEYS, PAIRS_PER_SALT, salted_join

_CHUNK_SIZE = 10_000

# Right shift that maps a serial to its cell (bin), by range size. No range spans more than about 4,000 cells.
_CELL_BITS = f"""CASE WHEN range_max - range_min < {1 << 17} THEN 5
                      WHEN range_max - range_min < {1 << 27} THEN 15 ELSE 22 END"""
_CELL_SIZE_COUNT = 3
_RANGE_COUNT_THRESHOLD = 64


def _split_into_chunks(ranges: DataFrame) -> DataFrame:
    return ranges.selectExpr(
        "*", f"explode(sequence(range_min, range_max, {_CHUNK_SIZE})) AS _chunk"
    )


def explode_ranges(
    ranges: DataFrame, output_col: str = "serial", order: Sequence[str] = ()
) -> DataFrame:
    """Explode each range into one row per serial. If ``order`` is given, sort by it and then by serial.

    Ranges are shuffled as chunks of at most 10,000 serials, which spreads a wide range across tasks. The partition
    count is explicit, because Spark would otherwise coalesce partitions with small input but large output.
    """
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if order:
        chunks = (
            _split_into_chunks(ranges)
            .repartitionByRange(num_partitions, *order, "_chunk")
            .sortWithinPartitions(*order, "_chunk")
        )
    else:
        chunks = _split_into_chunks(ranges).repartition(
            num_partitions, "_chunk", *ranges.columns
        )
    serials_sql = f"sequence(_chunk, least(_chunk + {_CHUNK_SIZE - 1}, range_max))"
    return chunks.selectExpr(*ranges.columns, f"explode({serials_sql}) AS {output_col}")


def join_points(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each range to the points that match on ``keys`` and whose ``serial`` falls in the range.

    The range join runs as an equi-join by binning serials into cells. Wide ranges use coarser cells, and
    points are replicated once per cell size in use: normally one, at most three. Ranges are counted per
    cell first, so that hot cells can be salted across tasks.
    """
    join_keys = ["_cell", "_bits", *keys]
    explode_cells_sql = "explode(sequence(shiftright(range_min, _bits), shiftright(range_max, _bits))) AS _cell"
    range_cells = ranges.selectExpr("*", f"{_CELL_BITS} AS _bits").selectExpr(
        "*", explode_cells_sql
    )
    # Also count every cell under a null key, which yields one summary row per cell size in use.
    cell_hashes = range_cells.select(
        "_bits", F.explode(F.array(F.xxhash64(*join_keys), F.lit(None))).alias("hot")
    )
    cell_stats = (
        cell_hashes.groupBy("_bits", "hot")
        .count()
        .selectExpr("*", "count * pow(2, _bits) AS pairs")
    )
    filtered_stats = cell_stats.where(
        f"hot IS NULL OR count > {_RANGE_COUNT_THRESHOLD} AND pairs > {PAIRS_PER_SALT}"
    ).drop("count")
    stats_rows = filtered_stats.orderBy(F.isnotnull("hot"), F.desc("pairs")).take(
        _CELL_SIZE_COUNT + MAX_HOT_KEYS
    )

    bits_in_use = F.lit(
        [bits for bits, key_hash, _ in stats_rows if key_hash is None]
    ).cast("array<int>")
    point_cells = points.withColumn("_bits", F.explode(bits_in_use)).selectExpr(
        "*", "shiftright(serial, _bits) AS _cell"
    )
    joined = salted_join(
        range_cells,
        point_cells,
        join_keys,
        {
            key_hash: pair_count
            for _, key_hash, pair_count in stats_rows
            if key_hash is not None
        },
    )
    return joined.where("serial >= range_min AND serial <= range_max").drop(
        "_cell", "_bits"
    )
