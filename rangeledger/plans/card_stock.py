"""Inventory reports on the card master: runs of consecutive serials, lot reconciliation and refund liability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.codes import CardStatus
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS, is_valid_range, with_serial
from rangeledger.operators.bitmaps import join_ranges_to_bitmaps, pack_bitmaps
from rangeledger.operators.coverage import depth_runs
from rangeledger.operators.lookups import union_by_name
from rangeledger.plans.cards import serials_to_ranges
from rangeledger.plans.dimensions import get_code_list
from rangeledger.plans.return_ranges import get_active_ranges
from rangeledger.sources.tables import Tables

# Maximum number of serials per page. Ten-digit serials need at most 152,588 pages.
PAGE_SIZE = 65_536


def card_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the card master into maximal runs of consecutive serials with the same lot, status and fraud flag.

    Duplicate serials resolve to the card with the lowest id. Runs are computed per page and then
    merged across page boundaries, so a very large lot is never sorted in a single task.
    """
    tables = Tables(spark, data_dir)
    group_cols = ["lot", "status", "fraud"]
    cards_and_reports = union_by_name(
        tables["cards"].select("icc", "card_id", "lot", "status"),
        tables["fraud_cards"].select("icc"),
    )
    serials = (
        with_serial(cards_and_reports)
        .groupBy("serial")
        .agg(
            *alias_columns(
                cards="count(card_id)",
                lot="min_by(lot, card_id)",
                status="min_by(status, card_id)",
                fraud="count(*) > count(card_id)",
            )
        )
        .where("serial IS NOT NULL AND cards > 0")
        .selectExpr("*", f"serial div {PAGE_SIZE} AS page")
    )
    page_window = Window.partitionBy("page", *group_cols).orderBy("serial")
    page_runs = (
        serials.withColumn("run", F.col("serial") - F.row_number().over(page_window))
        .groupBy("page", *group_cols, "run")
        .agg(
            *alias_columns(
                run_min="min(serial)", run_max="max(serial)", card_count="count(*)"
            )
        )
    )
    at_page_boundary = f"run_min % {PAGE_SIZE} = 0 OR (run_max + 1) % {PAGE_SIZE} = 0"
    merge_window = Window.partitionBy("seam", *group_cols).orderBy("run_min")
    return (
        page_runs.selectExpr("*", f"IF({at_page_boundary}, -1, run_min) AS seam")
        .withColumn("run", F.col("run_max") - F.sum("card_count").over(merge_window))
        .groupBy("seam", *group_cols, "run")
        .agg(
            *alias_columns(
                run_min="min(run_min)",
                run_max="max(run_max)",
                card_count="sum(card_count)",
            )
        )
        .select("run_min", "run_max", "card_count", *group_cols)
    )


def lot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lot's cards in the warehouse, on the fraud list and in returns, and compute its refund liability.

    ``outstanding`` cards are sold and appear in none of the three sources, so they can still be refunded at the lot
    price. The sources are first merged into disjoint runs so that each card matches at most once.
    """
    tables = Tables(spark, data_dir)
    flag_cols = ["in_warehouse", "fraud", "returned"]
    flagged_ranges = union_by_name(
        tables["warehouse_ranges"].selectExpr(*BOUNDS, "1 AS in_warehouse"),
        serials_to_ranges(with_serial(tables["fraud_cards"])).selectExpr(
            *BOUNDS, "1 AS fraud"
        ),
        get_active_ranges(tables["card_returns"]).selectExpr(*BOUNDS, "1 AS returned"),
    )
    runs = depth_runs(flagged_ranges.where(is_valid_range()), flag_cols).where(
        f"{' + '.join(flag_cols)} > 0"
    )
    cards = with_serial(tables["cards"]).selectExpr(
        "serial", "lot", f"int(status <=> {CardStatus.SOLD}) AS sold"
    )
    bitmaps = pin(pack_bitmaps(cards, ["lot", "sold"]))
    partial_counts = union_by_name(
        tables["cards"].selectExpr("lot", "1 AS card_count"),
        bitmaps.selectExpr("lot", "sold * bit_count(mask) * copies AS outstanding"),
        join_ranges_to_bitmaps(runs, bitmaps).selectExpr(
            "lot",
            "-sold * inside AS outstanding",
            *(f"IF({flag} > 0, inside, 0) AS {flag}" for flag in flag_cols),
        ),
    )
    count_cols = ["card_count", *flag_cols, "outstanding"]
    return (
        partial_counts.groupBy("lot")
        .agg(
            *alias_columns(**{name: f"coalesce(sum({name}), 0)" for name in count_cols})
        )
        .join(
            get_code_list(tables["code_lists"], "LOT", lot="code", price="price"),
            "lot",
            "left",
        )
        .selectExpr("lot", "price", *count_cols, "outstanding * price AS liability")
    )
