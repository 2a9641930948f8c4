"""Helpers for serial numbers and the inclusive ranges stored in the ``range_min`` and ``range_max`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeledger.functions.columns import with_columns_evaluated_once

SERIAL_DIGITS = 10
MAX_SERIAL = 10**SERIAL_DIGITS - 1
BOUNDS = ["range_min", "range_max"]


def parse_serial(column: Column | str) -> Column:
    """Parse one to ten ASCII digits as a serial number, ignoring surrounding spaces. Return null if invalid."""
    digits = F.trim(column)
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{SERIAL_DIGITS}}}\z"), digits.try_cast("long")
    )


def with_serial(df: DataFrame, source_col: str = "icc") -> DataFrame:
    """Add a ``serial`` column parsed from ``source_col``."""
    return with_columns_evaluated_once(df, serial=parse_serial(source_col))


def pad_serial(serial_col: str) -> Column:
    """Zero-pad a serial number to the format printed on the card."""
    return F.expr(f"lpad(string({serial_col}), {SERIAL_DIGITS}, '0')")


def range_label() -> Column:
    """Format a range for display, e.g. ``0000000011 - 0000000019``."""
    return F.concat_ws(" - ", pad_serial("range_min"), pad_serial("range_max"))


def _valid_range_sql(min_col: str, max_col: str) -> str:
    return f"{min_col} >= 0 AND {min_col} <= {max_col} AND {max_col} <= {MAX_SERIAL}"


def is_valid_range() -> Column:
    """Check that both bounds are valid serial numbers and in order. Evaluates to null if a bound is missing."""
    return F.expr(_valid_range_sql(*BOUNDS))


def range_size() -> Column:
    """Return the number of serials in a valid range."""
    return F.expr("range_max - range_min + 1")


def filter_valid_ranges(ranges_col: str) -> Column:
    """Keep only the valid ranges in an array of range structs. A null array becomes empty."""
    return F.expr(
        f"coalesce(filter({ranges_col}, r -> {_valid_range_sql('r.range_min', 'r.range_max')}), array())"
    )


def lowest_overlapping_pair(ranges_col: Column) -> Column:
    """Return the lowest pair of overlapping ranges in an array as ``(lower, upper)``, or null if none overlap.

    After sorting, a range that overlaps any later range also overlaps the next one, so only adjacent
    ranges are compared. The first two struct fields must be ``range_min`` and ``range_max``.
    """
    sorted_ranges = F.sort_array(ranges_col)
    adjacent_pairs = F.zip_with(
        sorted_ranges,
        F.slice(sorted_ranges, 2, F.size(ranges_col)),
        lambda lower, upper: F.struct(lower.alias("lower"), upper.alias("upper")),
    )
    return F.get(
        F.filter(
            adjacent_pairs, lambda pair: pair.upper.range_min <= pair.lower.range_max
        ),
        0,
    )
