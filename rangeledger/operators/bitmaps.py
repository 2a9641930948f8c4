"""Sets of serial numbers stored as bitmaps of 64-bit words.

Cards are issued with consecutive serials, so map-side aggregation reduces a task's rows to few words before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS, is_valid_range
from rangeledger.operators.intervals import join_points
from rangeledger.operators.lookups import union_by_name

WORD_BITS = 6

# Each bit of the broadcast bitmap covers 128 serials, so all ten-digit serials fit in 1.3 million words.
_FINE_BUCKET_SQL = "shiftright({}, 7)"
# A wide range would fill many of those words, so it uses buckets of 2^25 serials instead, at negative word indices.
_COARSE_BUCKET_SQL = "(shiftright({}, 25) - 512)"
_WIDE_RANGE_THRESHOLD = 1 << 21
_BITMAP_FILTER_WORDS = 1 << 20


def word_index_sql(value: str) -> str:
    """Return SQL for the index of the word that holds the bit for ``value``."""
    return f"shiftright({value}, {WORD_BITS})"


def bit_mask_sql(value: str) -> str:
    """Return SQL for the single-bit mask of ``value`` within its word."""
    return f"shiftleft(1L, int({value} & 63))"


def range_mask_sql(lower: str, upper: str, word_index: str) -> str:
    """Return SQL for the mask of the bits in one word that lie between ``lower`` and ``upper``, inclusive."""
    lower_mask = f"shiftleft(-1L, int(greatest({lower} - {word_index} * 64, 0)))"
    upper_mask = (
        f"shiftrightunsigned(-1L, int(greatest({word_index} * 64 + 63 - {upper}, 0)))"
    )
    return f"({lower_mask} & {upper_mask})"


def explode_range_words(
    ranges: DataFrame, lower: str = "range_min", upper: str = "range_max"
) -> DataFrame:
    """Explode each range into one row per overlapping ``word``, with the mask of covered bits as ``wanted``."""
    words = ranges.selectExpr(
        "*",
        f"explode(sequence({word_index_sql(lower)}, {word_index_sql(upper)})) AS word",
    )
    return words.selectExpr("*", f"{range_mask_sql(lower, upper, 'word')} AS wanted")


def prefilter_by_ranges(
    points: DataFrame, ranges: DataFrame | None, narrow: bool = False
) -> DataFrame:
    """Drop points whose ``serial`` is far from all ``ranges`` before any shuffle. Points within a range are always kept.

    A batch of calls references a small fraction of the card master. The size of the broadcast bitmap is bounded by
    the ten-digit serial space, not by data volume. Set ``narrow`` to skip one probe if the ranges are known to be narrow.
    """
    if ranges is None:
        return points
    is_wide = "false" if narrow else f"range_max - range_min >= {_WIDE_RANGE_THRESHOLD}"
    first_bucket, last_bucket = (
        f"IF({is_wide}, {_COARSE_BUCKET_SQL.format(bound)}, {_FINE_BUCKET_SQL.format(bound)})"
        for bound in BOUNDS
    )
    bitmap = explode_range_words(
        ranges.where(is_valid_range()).select(*BOUNDS), first_bucket, last_bucket
    )
    bitmap = F.broadcast(
        bitmap.groupBy("word").agg(*alias_columns(wanted="bit_or(wanted)"))
    )
    buckets = {
        "_stretch": _FINE_BUCKET_SQL.format("serial"),
        "_region": _COARSE_BUCKET_SQL.format("serial"),
    }
    bit_tests = {
        name: f"({name} & {bit_mask_sql(bucket)}) != 0"
        for name, bucket in buckets.items()
    }
    if narrow:
        join_condition = F.expr(
            f"_word = {word_index_sql(buckets['_stretch'])} AND {bit_tests['_stretch']}"
        )
        return points.join(
            bitmap.toDF("_word", "_stretch"), join_condition, "left_semi"
        )
    for name, bucket in buckets.items():
        points = points.join(
            bitmap.toDF("_word", name),
            F.expr(f"_word = {word_index_sql(bucket)}"),
            "left",
        ).drop("_word")
    return points.where(" OR ".join(bit_tests.values())).drop(*buckets)


def split_by_bitmap_filter(
    df: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose integer ``key`` may be in ``lookup_keys`` and the rest.

    Keys wrap around in a broadcast bitmap of at most 2^20 words, so the first DataFrame may contain false
    positives and still needs an exact join.
    """
    word_index = F.expr(f"pmod({word_index_sql(key)}, {_BITMAP_FILTER_WORDS})")
    bitmap = F.broadcast(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            *alias_columns(_wanted=f"bit_or({bit_mask_sql(key)})")
        )
    )
    joined = df.join(bitmap, word_index == F.col("_word"), "left")
    is_candidate = F.expr(f"((_wanted & {bit_mask_sql(key)}) != 0) IS TRUE")
    return joined.where(is_candidate).select(*df.columns), joined.where(
        ~is_candidate
    ).select(*df.columns)


def _to_bit_masks(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    valid_points = points.where("serial IS NOT NULL")
    return valid_points.selectExpr(
        *group_cols,
        f"{word_index_sql('serial')} AS word",
        f"{bit_mask_sql('serial')} AS mask",
    )


def pack_sparse_bitmaps(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pack points like :func:`pack_bitmaps`, but with a single bit per row. This is cheaper for sparse points."""
    return (
        _to_bit_masks(points, group_cols)
        .groupBy(*group_cols, "word", "mask")
        .agg(*alias_columns(copies="count(*)"))
    )


def pack_bitmaps(
    points: DataFrame, group_cols: Sequence[str], filter_ranges: DataFrame | None = None
) -> DataFrame:
    """Pack points losslessly into rows of ``group_cols``, ``word``, ``mask`` and ``copies``.

    Each set bit in a mask represents ``copies`` points. Points with the same serial and group map to the same bit.
    Bit parity detects pairs of duplicates, so the input is rescanned only if three or more points share a bit.
    ``filter_ranges`` restricts processing to points in or near the given narrow ranges.
    """
    words = _to_bit_masks(
        prefilter_by_ranges(points, filter_ranges, narrow=True), group_cols
    ).groupBy(*group_cols, "word")
    words = words.agg(
        *alias_columns(
            mask="bit_or(mask)", twice="bit_or(mask) ^ bit_xor(mask)", rows="count(*)"
        )
    )
    words = pin(
        words.selectExpr("*", "rows > bit_count(mask) + bit_count(twice) AS crowded")
    )
    masks_sql = "explode(array_remove(array(mask, twice), 0L)) AS mask"
    packed = words.where("NOT crowded").selectExpr(
        *group_cols, "word", masks_sql, "1L AS copies"
    )
    words_to_recount = words.where("crowded")
    if words_to_recount.isEmpty():
        return packed
    join_key = F.struct(*group_cols, "word").alias("group")
    recount_ranges = words_to_recount.selectExpr(
        "word * 64 AS range_min", "word * 64 + 63 AS range_max"
    )
    recounted = pack_sparse_bitmaps(
        prefilter_by_ranges(points, recount_ranges, narrow=True), group_cols
    ).select("*", join_key)
    return union_by_name(
        packed,
        recounted.join(words_to_recount.select(join_key), "group", "left_semi").drop(
            "group"
        ),
    )


def join_ranges_to_bitmaps(ranges: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join ranges of any width to packed bitmap words, counting each word's points within the range as ``inside``."""
    word_ranges = ranges.selectExpr(
        "* EXCEPT (range_min, range_max)",
        "range_min AS _first",
        "range_max AS _last",
        *(f"{word_index_sql(bound)} AS {bound}" for bound in BOUNDS),
    )
    point_count_sql = f"bit_count(mask & {range_mask_sql('_first', '_last', 'word')}) * copies AS inside"
    joined = join_points(word_ranges, bitmaps.withColumn("serial", F.col("word")))
    return joined.selectExpr(
        "* EXCEPT (range_min, range_max, serial, _first, _last)", point_count_sql
    )
