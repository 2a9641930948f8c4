"""Audits of the serial ranges that should still be in the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.codes import CardStatus
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS, is_valid_range, with_serial
from rangeledger.operators.bitmaps import prefilter_by_ranges
from rangeledger.operators.blocks import aggregate_overlaps, aggregate_points_in_ranges
from rangeledger.operators.coverage import disjoint_cover, gaps
from rangeledger.operators.intervals import join_points
from rangeledger.operators.lookups import lookup_join
from rangeledger.operators.ordered import with_row_number
from rangeledger.plans.calls import get_requested_ranges, deduplicate_calls
from rangeledger.plans.dimensions import get_code_list
from rangeledger.plans.return_ranges import RANGE_COLUMNS, get_active_ranges
from rangeledger.sources.store import Store
from rangeledger.sources.tables import Tables


def get_stock_ranges(tables: Tables) -> DataFrame:
    """Return the valid warehouse ranges, which may be adjacent, overlapping or nested."""
    return tables["warehouse_ranges"].where(is_valid_range())


def warehouse_status_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count cards by warehouse range and status, and write the result to ``warehouse_status_audit``.

    All ranges are numbered in ``range_min`` order, including invalid or empty ones that produce no output row.
    """
    store = Store(spark, data_dir, output_dir)
    numbered_ranges = with_row_number(
        store["warehouse_ranges"], ["range_min"], "range_no"
    )
    stock = get_stock_ranges(store)
    cards = prefilter_by_ranges(with_serial(store["cards"]), stock).selectExpr(
        "serial", "status", "1 AS card_count"
    )
    counts = aggregate_points_in_ranges(
        stock, cards, {"card_count": "sum"}, by=["status"]
    )
    status_names = get_code_list(
        store["code_lists"], "CARD_STATUS", status="code", status_name="name"
    )
    audit = counts.join(numbered_ranges, BOUNDS).join(status_names, "status", "left")
    columns = ["range_no", *BOUNDS, "status", "status_name", "card_count"]
    return store.replace("warehouse_status_audit", audit.select(*columns))


def warehouse_mismatch_audit(
    spark: SparkSession, data_dir: str, *, expected_status: int = CardStatus.IN_STOCK
) -> DataFrame:
    """Flag each warehouse range containing cards with a non-null status other than ``expected_status``."""
    tables = Tables(spark, data_dir)
    stock = get_stock_ranges(tables)
    mismatched_cards = with_serial(
        tables["cards"].where(f"status != {int(expected_status)}")
    )
    counts = aggregate_points_in_ranges(
        stock,
        prefilter_by_ranges(mismatched_cards, stock).selectExpr(
            "serial", "1 AS strays"
        ),
        {"strays": "sum"},
    )
    return stock.join(counts, BOUNDS, "left").selectExpr(
        *BOUNDS,
        "range_max - range_min + 1 AS size",
        "coalesce(strays, 0) AS mismatches",
        "mismatches > 0 AS alert",
    )


def out_of_stock_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    universe: Sequence[int] | None = None,
) -> DataFrame:
    """Save the serial ranges not covered by warehouse stock to ``out_of_stock_ranges`` for write-off.

    ``universe`` gives the inclusive serial bounds to consider; it defaults to the minimum and maximum card serial.
    """
    store = Store(spark, data_dir, output_dir)
    serial_bounds = with_serial(store["cards"]).selectExpr(
        "coalesce(min(serial), 0)", "coalesce(max(serial), -1)"
    )
    min_serial, max_serial = map(int, universe or serial_bounds.first())
    clipped_gaps = gaps(get_stock_ranges(store)).selectExpr(
        f"greatest(range_min, {min_serial}) AS gap_min",
        f"least(range_max, {max_serial}) AS gap_max",
        "gap_max - gap_min + 1 AS size",
    )
    return store.replace("out_of_stock_ranges", clipped_gaps.where("size > 0"))


def missing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and face value of in-stock cards outside all warehouse ranges, grouped by gap and lot.

    These cards are missing from the warehouse, so an inventory count would write them off.
    """
    tables = Tables(spark, data_dir)
    in_stock_cards = with_serial(
        tables["cards"].where(f"status = {CardStatus.IN_STOCK}")
    ).select("serial", "lot")
    missing_by_gap_and_lot = join_points(
        pin(gaps(get_stock_ranges(tables))), in_stock_cards
    ).groupBy(*BOUNDS, "lot")
    totals = missing_by_gap_and_lot.agg(
        *alias_columns(
            first_serial="min(serial)", last_serial="max(serial)", card_count="count(*)"
        )
    )
    return totals.join(
        get_code_list(tables["code_lists"], "LOT", lot="code", price="price"),
        "lot",
        "left",
    ).selectExpr(
        "range_min AS gap_min",
        "range_max AS gap_max",
        "lot",
        "first_serial",
        "last_serial",
        "card_count",
        "card_count * price AS face_value",
    )


def warehouse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag check calls whose range, regardless of width, overlaps warehouse stock, as those cards were never sold."""
    tables = Tables(spark, data_dir)
    requested_ranges = (
        get_requested_ranges(tables["desk_calls"])
        .where(is_valid_range())
        .select("call_id", *BOUNDS)
    )
    stock = get_stock_ranges(tables).selectExpr(
        *BOUNDS, "1 AS stock_ranges", "range_min AS stock_min"
    )
    overlaps = aggregate_overlaps(
        requested_ranges, stock, {"stock_ranges": "sum", "stock_min": "min"}
    )
    return lookup_join(
        deduplicate_calls(requested_ranges), overlaps, BOUNDS, "inner"
    ).select(
        "call_id",
        *BOUNDS,
        "stock_ranges",
        F.greatest("range_min", "stock_min").alias("first_serial"),
    )


def stock_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per active range, the serial count and amount claimed for cards that never left the warehouse."""
    tables = Tables(spark, data_dir)
    claimed_ranges = get_active_ranges(tables["card_returns"]).select(*RANGE_COLUMNS)
    stock = pin(disjoint_cover(get_stock_ranges(tables))).selectExpr(
        *BOUNDS,
        "range_max - range_min + 1 AS stocked",
        "range_min AS stock_min",
        "range_max AS stock_max",
    )
    overlaps = aggregate_overlaps(
        claimed_ranges,
        stock,
        {"stocked": "sum", "stock_min": "min", "stock_max": "max"},
    )
    # The matched stock ranges are disjoint, so only the first and last can extend beyond the claimed range.
    leakage = lookup_join(claimed_ranges, overlaps, BOUNDS, "inner").selectExpr(
        "*",
        "greatest(range_min, stock_min) AS first_serial",
        "least(range_max, stock_max) AS last_serial",
        "stocked - (first_serial - stock_min) - (stock_max - last_serial) AS leaked_count",
        "leaked_count * denomination AS leaked_amount",
    )
    return leakage.select(
        "return_id",
        "position",
        "leaked_count",
        "first_serial",
        "last_serial",
        "leaked_amount",
    )
