"""Audits and statistics over the card history, the largest table.

Windows are partitioned by card and page of versions rather than by card alone. A page holds at most 65,536
rows and a card has at most 65,536 pages, regardless of the length of its history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import day_of, month_of
from rangeledger.operators.lookups import union_by_name
from rangeledger.operators.ordered import build_agg_columns
from rangeledger.sources.tables import Tables

_PAGE_BITS = 16
# 2**13 registers give a relative standard error of about 1.2 percent.
_SKETCH_BITS = 13


def _page_expr(version_expr: str) -> str:
    return f"shiftright(bigint({version_expr}), {_PAGE_BITS})"


def find_status_changes(history: DataFrame) -> DataFrame:
    """Return the versions whose status differs from that of ``version - 1``, where both statuses are non-null."""
    # Replicate each page's last version into the next page so that lag() works across the boundary.
    paged = history.where("status IS NOT NULL").selectExpr(
        "*",
        f"explode(sequence({_page_expr('version')}, {_page_expr('version + 1L')})) AS page",
    )
    page_window = Window.partitionBy("card_id", "page").orderBy("version")
    with_previous = paged.withColumns(
        {
            "old_version": F.lag("version").over(page_window),
            "old_status": F.lag("status").over(page_window),
        }
    )
    changes = with_previous.where("old_version + 1L = version AND old_status != status")
    return changes.selectExpr(
        "card_id", "user_id", "start_date", "old_status", "status AS new_status"
    )


def card_changes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status changes per user and status transition, and find the peak day for each."""
    tables = Tables(spark, data_dir)
    group_cols = ["user_id", "old_status", "new_status"]
    changes = find_status_changes(tables["card_history"]).withColumn(
        "day", day_of("start_date")
    )
    # Count changes per card and per day in a single pass; each row belongs to one of the two grouping sets.
    counts = changes.groupingSets(
        [[*group_cols, "card_id"], [*group_cols, "day"]], *group_cols, "card_id", "day"
    ).count()
    daily = counts.groupBy(*group_cols, "day").agg(
        *alias_columns(
            cards="count(card_id)", changes="sum(count) FILTER (WHERE card_id IS NULL)"
        )
    )
    summary = daily.groupBy(*group_cols).agg(
        *alias_columns(
            change_count="sum(changes)",
            card_count="sum(cards)",
            peak="min(struct(-changes AS rank, day)) FILTER (WHERE day IS NOT NULL)",
        )
    )
    return summary.join(
        tables["staff"].select("user_id", "login"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "login",
        "old_status",
        "new_status",
        "change_count",
        "card_count",
        "peak.day AS peak_day",
        "coalesce(-peak.rank, 0) AS peak_count",
    )


def _summarize_pages(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate the history per card and page. The live card row is assigned to the page of its current version."""
    page_expr = f"{_page_expr('version')} AS page"
    combined = union_by_name(
        history.selectExpr(
            "* EXCEPT (archived_icc)", "archived_icc IS NOT NULL AS archived", page_expr
        ),
        cards.selectExpr(
            "card_id",
            "true AS live",
            "version AS live_version",
            "status AS live_status",
            page_expr,
        ),
    )
    # The live card row has a null version here, so it sorts first.
    page_window = Window.partitionBy("card_id", "page").orderBy("version")
    is_current = F.col("version") == F.first("live_version").over(page_window)
    overlaps_next = F.col("end_date") > F.lead("start_date").over(page_window)
    max_cols = [
        "live",
        "live_version",
        "live_status",
        "is_current",
        "overlap",
        "archived",
    ]
    return (
        combined.withColumns({"is_current": is_current, "overlap": overlaps_next})
        .groupBy("card_id", "page")
        .agg(
            *build_agg_columns(dict.fromkeys(max_cols, "max")),
            *alias_columns(
                versions="count(version)",
                lowest="min(version)",
                highest="max(version)",
                first_start="min_by(start_date, version)",
                last_end="max_by(end_date, version)",
                current_status="max(status) FILTER (WHERE is_current)",
            ),
        )
    )


def card_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inconsistencies between each card and its history, which restores and refunds depend on.

    The fault types are no_current_version, status_mismatch, stale_version, version_gap, overlap and orphan.
    """
    tables = Tables(spark, data_dir)
    pages = _summarize_pages(tables["cards"], tables["card_history"])
    card_window = Window.partitionBy("card_id").orderBy("lowest")
    fault_flags = (
        pages.withColumn(
            "overlap",
            F.col("overlap")
            | (F.col("last_end") > F.lead("first_start").over(card_window)),
        )
        .groupBy("card_id")
        .agg(
            *alias_columns(
                no_current_version="max(live) AND max(is_current) IS NOT TRUE",
                status_mismatch="max(is_current) AND NOT max(current_status) <=> max(live_status)",
                stale_version="max(highest) > max(live_version)",
                version_gap="min(lowest) != 1 OR max(highest) != sum(versions)",
                overlap="max(overlap)",
                orphan="max(live) IS NULL AND NOT max(archived)",
            )
        )
    )
    return (
        fault_flags.unpivot("card_id", None, "fault", "found")
        .where("found")
        .drop("found")
    )


def month_end_card_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Count cards by status at each month end, based on the card history.

    A card takes the status of its highest version that had started by month end. Counts are aggregated per
    span of months before the spans are exploded, so the work does not multiply with the number of months.
    """
    start_month = F.lit(first_month.replace(day=1))
    end_month = F.lit(last_month.replace(day=1))
    history = Tables(spark, data_dir)["card_history"].where("start_date IS NOT NULL")
    monthly = (
        history.withColumn("since", F.greatest(month_of("start_date"), start_month))
        .where(F.col("since") <= end_month)
        .groupBy("card_id", "since")
        .agg(*alias_columns(version="max(version)", status="max_by(status, version)"))
    )
    card_window = Window.partitionBy("card_id").orderBy("since")
    spans = (
        monthly.withColumn("highest", F.max("version").over(card_window))
        .where("version = highest")
        .withColumn(
            "through",
            F.coalesce(F.add_months(F.lead("since").over(card_window), -1), end_month),
        )
        .groupBy("status", "since", "through")
        .count()
    )
    months = spans.selectExpr(
        "explode(sequence(since, through, INTERVAL 1 MONTH)) AS month",
        "status",
        "count",
    )
    return months.groupBy("month", "status").agg(
        *alias_columns(card_count="sum(count)")
    )


def approx_cards_handled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards handled per user and year, per user, and overall.

    Only HyperLogLog sketches are shuffled, and the rollups merge them instead of rescanning the history.
    """
    history = Tables(spark, data_dir)["card_history"].where(
        "user_id IS NOT NULL AND start_date IS NOT NULL"
    )
    yearly = history.groupBy("user_id", F.year(day_of("start_date")).alias("year")).agg(
        *alias_columns(
            version_count="count(*)", sketch=f"hll_sketch_agg(card_id, {_SKETCH_BITS})"
        )
    )
    rollup_aggs = alias_columns(
        version_count="coalesce(sum(version_count), 0)", sketch="hll_union_agg(sketch)"
    )
    rollup = union_by_name(
        yearly, yearly.groupBy("user_id").agg(*rollup_aggs), yearly.agg(*rollup_aggs)
    )
    return rollup.selectExpr(
        "user_id",
        "year",
        "version_count",
        "hll_sketch_estimate(sketch) AS card_estimate",
    )
