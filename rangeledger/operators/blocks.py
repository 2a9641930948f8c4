"""Range aggregations that avoid materializing every matching pair of rows.

Serials are indexed by a 64-ary tree of blocks: level 0 blocks contain serials, and higher levels contain
smaller blocks. A range decomposes into a few *spans*, each a ``block`` and a 64-bit ``mask`` of the children
it fully covers. A serial has one *position* per level: a block and a single-bit mask. A serial is in a range
if and only if one of its positions falls in one of the spans, and at most one position can match.

One side is pre-aggregated by block and mask (the number of masks per block is bounded), and the other
is equi-joined to it on block. Cost scales with the input sizes, regardless of how wide the ranges are or
how heavily they overlap.

All ranges must be well-formed. Ranges without a match are omitted from the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS
from rangeledger.operators.bitmaps import (
    WORD_BITS,
    bit_mask_sql,
    range_mask_sql,
    word_index_sql,
)
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.operators.ordered import (
    Measures,
    build_agg_columns,
    with_running_aggregates,
    aggregate_prior_events,
)

_LEVELS = 5
# A range moves up a level once it would need more spans than this.
_MAX_SPANS = 4


def _top_level_sql(size: str) -> str:
    return " + ".join(
        f"int({size} >= {_MAX_SPANS << (WORD_BITS * level)})"
        for level in range(1, _LEVELS)
    )


def _max_level_in_use(ranges: DataFrame, max_range_size: int | None = None) -> Column:
    """Return the highest span level used by ``ranges``. Passing ``max_range_size`` avoids a scan."""
    if max_range_size is not None:
        return F.expr(_top_level_sql(str(max_range_size)))
    return ranges.selectExpr(
        _top_level_sql("coalesce(max(range_max - range_min + 1), 0)")
    ).scalar()


def _explode_spans(ranges: DataFrame, start_sql: str = "range_min") -> DataFrame:
    """Explode each range into one row per span, covering ``start_sql`` through ``range_max``."""
    top_level = _top_level_sql("range_max - range_min + 1")
    per_level = ranges.selectExpr(
        "*", f"explode(sequence(0, {top_level})) AS _level"
    ).selectExpr(
        "*",
        f"_level = {top_level} AS _is_top",
        f"-shiftright(-({start_sql}), {WORD_BITS} * _level) AS _first",
        f"shiftright(range_max + 1, {WORD_BITS} * _level) - 1 AS _last",
    )
    # Below the top level, keep only the two partial boundary blocks; the next level up covers full blocks.
    word_bounds = f"{word_index_sql('_first')}, {word_index_sql('_last')}"
    mask = range_mask_sql("_first", "_last", "_word")
    return (
        per_level.where("_first <= _last")
        .selectExpr(
            "*",
            f"explode(IF(_is_top, sequence({word_bounds}), array({word_bounds}))) AS _word",
        )
        .where(f"_is_top OR {mask} != -1")
        .selectExpr(
            *ranges.columns, f"_word * {_LEVELS} + _level AS block", f"{mask} AS mask"
        )
    )


def _explode_positions(df: DataFrame, serial_col: str, max_level: Column) -> DataFrame:
    """Explode each row into the positions of ``serial_col``, one per level up to ``max_level``."""
    child = f"shiftright({serial_col}, {WORD_BITS} * _level)"
    per_level = df.where(f"{serial_col} IS NOT NULL").withColumn(
        "_level", F.explode(F.sequence(F.lit(0), max_level))
    )
    return per_level.selectExpr(
        *df.columns,
        f"{word_index_sql(child)} * {_LEVELS} + _level AS block",
        f"{bit_mask_sql(child)} AS mask",
    )


def _build_overlap_blocks(
    ranges: DataFrame, other_ranges: DataFrame, max_range_size: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Encode both sides as blocks and masks so that only overlapping ranges match, and exactly once.

    When two ranges overlap, the right one either starts later and inside the left one, or contains its
    first serial. The second case uses negative block IDs so that the two cases cannot collide.
    """
    inverted_block = {"block": F.expr("~block")}
    left = union_by_name(
        _explode_spans(ranges, "range_min + 1"),
        _explode_positions(
            ranges, "range_min", _max_level_in_use(other_ranges)
        ).withColumns(inverted_block),
    )
    right = union_by_name(
        _explode_positions(
            other_ranges, "range_min", _max_level_in_use(ranges, max_range_size)
        ),
        _explode_spans(other_ranges).withColumns(inverted_block),
    )
    return left, right


def _join_blocks(
    left: DataFrame, index: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    joined = lookup_join(
        left, index.withColumnRenamed("mask", "_theirs"), [*keys, "block"], "inner"
    )
    return joined.where("(mask & _theirs) != 0")


def _aggregate_matches(
    left: DataFrame,
    right: DataFrame,
    measures: Measures,
    group_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    index = right.groupBy(*keys, "block", "mask").agg(*build_agg_columns(measures))
    return (
        _join_blocks(left, index, keys)
        .groupBy(*keys, *group_cols)
        .agg(*build_agg_columns(measures))
    )


def _flag_matches(left: DataFrame, right: DataFrame, flag_col: str) -> DataFrame:
    index = right.groupBy("block").agg(*alias_columns(mask="bit_or(mask)"))
    return (
        _join_blocks(left, index).selectExpr(*BOUNDS, f"true AS {flag_col}").distinct()
    )


def _explode_children(df: DataFrame) -> DataFrame:
    """Explode each mask into one ``child`` row per set bit, so that matching rows share a key."""
    # A span's bits are contiguous, and the length of the mask's binary string locates the highest one.
    end = "block * 64 + length(bin(mask))"
    children = f"explode(sequence({end} - bit_count(mask), {end} - 1)) AS child"
    return df.selectExpr("* EXCEPT (block, mask)", children)


def aggregate_points_in_ranges(
    ranges: DataFrame, points: DataFrame, measures: Measures, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the points whose ``serial`` falls in each distinct range, grouped by their ``by`` columns."""
    positions = _explode_positions(
        points.selectExpr("serial", *by, *measures), "serial", _max_level_in_use(ranges)
    )
    index = positions.groupBy("block", "mask", *by).agg(*build_agg_columns(measures))
    return (
        _join_blocks(_explode_spans(ranges.select(*BOUNDS).distinct()), index)
        .groupBy(*BOUNDS, *by)
        .agg(*build_agg_columns(measures))
    )


def flag_ranges_with_points(
    ranges: DataFrame,
    points: DataFrame,
    flag_col: str,
    max_range_size: int | None = None,
) -> DataFrame:
    """Return the distinct ranges that contain any point's ``serial``, with ``flag_col`` set to true.

    Points are packed into one bitmap word per 64 serials before the shuffle.
    """
    positions = _explode_positions(
        points.select("serial"), "serial", _max_level_in_use(ranges, max_range_size)
    )
    return _flag_matches(_explode_spans(ranges.select(*BOUNDS)), positions, flag_col)


def aggregate_overlaps(
    ranges: DataFrame,
    other_ranges: DataFrame,
    measures: Measures,
    max_range_size: int | None = None,
) -> DataFrame:
    """For each distinct range, aggregate the measures of the ``other_ranges`` that overlap it."""
    left, right = _build_overlap_blocks(
        ranges.select(*BOUNDS).distinct(),
        other_ranges.selectExpr(*BOUNDS, *measures),
        max_range_size,
    )
    return _aggregate_matches(left, right, measures, BOUNDS)


def flag_overlapping_ranges(
    ranges: DataFrame,
    other_ranges: DataFrame,
    flag_col: str,
    max_range_size: int | None = None,
) -> DataFrame:
    """Return the distinct ranges that overlap any of ``other_ranges``, with ``flag_col`` set to true."""
    return _flag_matches(
        *_build_overlap_blocks(
            ranges.select(*BOUNDS), other_ranges.select(*BOUNDS), max_range_size
        ),
        flag_col,
    )


def aggregate_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    point_col: str,
    measures: Measures,
    max_range_size: int,
) -> DataFrame:
    """For each distinct ``key`` and ``point_col``, aggregate that key's ranges that contain the point."""
    positions = _explode_positions(
        points.select(key, point_col),
        point_col,
        _max_level_in_use(ranges, max_range_size),
    )
    return _aggregate_matches(
        positions,
        _explode_spans(ranges.select(key, *BOUNDS, *measures)),
        measures,
        [point_col],
        [key],
    )


def find_lowest_conflicts(
    ranges: DataFrame, other_ranges: DataFrame, owner_col: str
) -> DataFrame:
    """For each owner and range, return the lowest overlapping range of another owner as the ``rival`` struct.

    Keeping the two lowest owners per mask is enough, since at most one of them can be a self-match.
    """
    left, right = _build_overlap_blocks(
        ranges.select(owner_col, *BOUNDS), other_ranges.select(owner_col, *BOUNDS)
    )
    owner_rank = F.row_number().over(
        Window.partitionBy("block", "mask").orderBy(owner_col)
    )
    candidates = (
        right.groupBy("block", "mask", owner_col)
        .agg(*alias_columns(rival=f"min(struct({owner_col}, range_min, range_max))"))
        .withColumn("_place", owner_rank)
        .where("_place <= 2")
        .select("block", "mask", "rival")
    )
    conflicts = _join_blocks(left, candidates).where(
        f"rival.{owner_col} != {owner_col}"
    )
    return conflicts.groupBy(owner_col, *BOUNDS).agg(*alias_columns(rival="min(rival)"))


def aggregate_containing_ranges(
    ranges: DataFrame, key: str, measures: Measures
) -> DataFrame:
    """For each range, aggregate the ranges with the same key that contain it, including itself.

    Expects one row per key and range. A containing range must cover the inner range's first serial, so
    candidates are matched on that position. A running aggregate then counts those that end no earlier.
    """
    inner = _explode_positions(
        ranges.selectExpr(key, *BOUNDS, "true AS _asks"),
        "range_min",
        _max_level_in_use(ranges),
    )
    start_positions = inner.select(key, "block", "mask").distinct()
    outer = _join_blocks(
        _explode_spans(ranges.selectExpr(key, *BOUNDS, *measures, "false AS _asks")),
        start_positions,
        [key],
    )
    combined = union_by_name(
        outer.drop("mask").withColumnRenamed("_theirs", "mask"), inner
    )
    running_aggs = with_running_aggregates(
        combined, [key, "block", "mask"], [F.desc("range_max"), "_asks"], measures
    )
    return (
        running_aggs.where("_asks")
        .groupBy(key, *BOUNDS)
        .agg(*build_agg_columns(measures))
    )


def aggregate_prior_points(
    ranges: DataFrame, points: DataFrame, measures: Measures, max_range_size: int
) -> DataFrame:
    """Like :func:`aggregate_points_in_ranges`, but per ``turn`` and range, using only points with a lower ``turn``."""
    positions = _explode_positions(
        points.select("turn", "serial", *measures),
        "serial",
        _max_level_in_use(ranges, max_range_size),
    )
    return _aggregate_prior_matches(
        _explode_spans(ranges.select("turn", *BOUNDS)), positions, measures
    )


def aggregate_prior_overlaps(
    ranges: DataFrame, other_ranges: DataFrame, measures: Measures
) -> DataFrame:
    """Like :func:`aggregate_overlaps`, but per ``turn`` and range, using only ``other_ranges`` with a lower ``turn``."""
    left, right = _build_overlap_blocks(
        ranges.select("turn", *BOUNDS), other_ranges.select("turn", *BOUNDS, *measures)
    )
    return _aggregate_prior_matches(left, right, measures)


def _aggregate_prior_matches(
    left: DataFrame, right: DataFrame, measures: Measures
) -> DataFrame:
    occupied_blocks = right.groupBy("block").agg(
        *alias_columns(mask="bit_or(mask)", _since="min(turn)")
    )
    candidates = (
        _join_blocks(left, occupied_blocks).where("turn > _since").select(*left.columns)
    )
    prior_aggs = aggregate_prior_events(
        _explode_children(candidates), _explode_children(right), "child", measures
    )
    return prior_aggs.groupBy("turn", *BOUNDS).agg(*build_agg_columns(measures))
