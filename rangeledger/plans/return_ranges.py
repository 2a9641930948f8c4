"""Serial ranges of card returns: flattening, totals and card lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.codes import Status
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import (
    BOUNDS,
    MAX_SERIAL,
    is_valid_range,
    pad_serial,
    filter_valid_ranges,
    range_size,
    with_serial,
)
from rangeledger.operators.blocks import (
    flag_ranges_with_points,
    aggregate_points_in_ranges,
)
from rangeledger.operators.intervals import explode_ranges, join_points
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.plans.dimensions import get_code_list
from rangeledger.sources.store import Replace, Store
from rangeledger.sources.tables import Tables

RANGE_COLUMNS = ["return_id", "position", "range_min", "range_max", "denomination"]


def get_valid_ranges(returns: DataFrame) -> DataFrame:
    """Explode returns into one row per valid range, with its 1-based ``position``, ``size`` and the return's columns."""
    exploded = returns.selectExpr(
        "* EXCEPT (ranges)", "posexplode(ranges) AS (index, element)"
    )
    flattened = exploded.selectExpr(
        "* EXCEPT (index, element)", "index + 1 AS position", "element.*"
    )
    return flattened.where(is_valid_range()).withColumn("size", range_size())


def filter_referenced_returns(returns: DataFrame, references: DataFrame) -> DataFrame:
    """Keep the returns whose ``return_id`` appears at least once in ``references``."""
    return returns.join(
        references.select("return_id").distinct(), "return_id", "left_semi"
    )


def filter_active_returns(returns: DataFrame) -> DataFrame:
    """Keep the returns that are not cancelled."""
    return returns.where(f"status != {Status.CANCELLED}")


def get_active_ranges(returns: DataFrame) -> DataFrame:
    """Get the valid ranges of all non-cancelled returns."""
    return get_valid_ranges(filter_active_returns(returns))


def with_totals(returns: DataFrame) -> DataFrame:
    """Add ``range_count``, ``card_count`` and ``amount`` over the valid ranges, without a shuffle.

    ``priced_amount`` equals ``amount``, but is null rather than 0 if no range has a denomination.
    """
    size_expr = "(r.range_max - r.range_min + 1)"
    add_amount_expr = f"(total, r) -> coalesce(coalesce(total, 0) + {size_expr} * r.denomination, total)"
    return returns.withColumn("proper", filter_valid_ranges("ranges")).selectExpr(
        "* EXCEPT (proper)",
        "bigint(size(proper)) AS range_count",
        f"aggregate(proper, 0L, (total, r) -> total + {size_expr}) AS card_count",
        f"aggregate(proper, bigint(NULL), {add_amount_expr}) AS priced_amount",
        "coalesce(priced_amount, 0) AS amount",
    )


def load_return_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each return's ``ranges`` array into ``return_ranges`` and quarantine invalid rows.

    Returns the union of both tables; ``outcome`` is 'loaded' or the quarantine reason.
    """
    store = Store(spark, data_dir, output_dir)
    exploded = store.checked("card_returns").selectExpr(
        "return_id", "posexplode_outer(ranges) AS (index, element)"
    )
    validated = exploded.selectExpr(
        "return_id", "coalesce(index + 1, 0) AS position", "element.*"
    ).selectExpr(
        "*",
        f"""CASE WHEN position = 0 THEN 'no_ranges'
                 WHEN (range_min BETWEEN 0 AND {MAX_SERIAL} AND range_max BETWEEN 0 AND {MAX_SERIAL})
                      IS NOT TRUE THEN 'bad_bound'
                 WHEN range_min > range_max THEN 'inverted' END AS outcome""",
    )
    store.commit(
        {
            "return_ranges": Replace(
                validated.where("outcome IS NULL").drop("outcome")
            ),
            "return_range_quarantine": Replace(validated.where("outcome IS NOT NULL")),
        }
    )
    return union_by_name(
        store["return_ranges"].withColumn("outcome", F.lit("loaded")),
        store["return_range_quarantine"],
    )


def active_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid ranges of returns whose status is not tagged CANCELED."""
    tables = Tables(spark, data_dir)
    statuses = get_code_list(tables["code_lists"], "STATUS", status="code", tag="tag")
    returns = tables["card_returns"].join(
        statuses.where("upper(tag) = 'CANCELED'"), "status", "left_anti"
    )
    return get_valid_ranges(returns).select(*RANGE_COLUMNS)


def expand_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each returned range into one row per serial, including serials with no matching card."""
    ranges = get_valid_ranges(Tables(spark, data_dir)["card_returns"]).select(
        *RANGE_COLUMNS
    )
    return explode_ranges(ranges).select(
        "return_id",
        "position",
        "serial",
        *alias_columns(icc=pad_serial("serial")),
        "denomination",
    )


def cards_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each returned range to its live cards. An unmatched range yields one row with null card columns."""
    tables = Tables(spark, data_dir)
    ranges = get_valid_ranges(tables["card_returns"]).select(
        "return_id", "position", *BOUNDS
    )
    cards = with_serial(tables["cards"]).select("card_id", "serial", "status", "lot")
    matched_ranges = flag_ranges_with_points(ranges, cards, "occupied")
    # Union in the unmatched ranges to avoid skew: joining the matches back would put each wide range in one task.
    range_cards = union_by_name(
        join_points(ranges, cards),
        lookup_join(ranges, matched_ranges, BOUNDS, "left_anti"),
    )
    return range_cards.select(
        "return_id", "position", "card_id", "serial", "status", "lot"
    )


def return_denominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards by return and denomination."""
    ranges = get_valid_ranges(Tables(spark, data_dir)["card_returns"])
    return ranges.groupBy("return_id", "denomination").agg(
        *alias_columns(card_count="sum(size)")
    )


def return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range count, card count and amount of each return, each defaulting to 0."""
    returns = with_totals(Tables(spark, data_dir)["card_returns"])
    return returns.select("return_id", "range_count", "card_count", "amount")


def range_listing(
    spark: SparkSession, data_dir: str, *, return_id: int | None = None
) -> DataFrame:
    """List the ranges of one or all returns with their amount and fraud report count."""
    tables = Tables(spark, data_dir)
    returns = tables["card_returns"]
    if return_id is not None:
        returns = returns.where(F.col("return_id") == return_id)
    ranges = get_valid_ranges(returns)
    fraud_reports = with_serial(tables["fraud_cards"]).selectExpr(
        "serial", "1 AS fraud_count"
    )
    return lookup_join(
        ranges,
        aggregate_points_in_ranges(ranges, fraud_reports, {"fraud_count": "sum"}),
        BOUNDS,
    ).select(
        "return_id",
        "position",
        *alias_columns(
            icc_min=pad_serial("range_min"), icc_max=pad_serial("range_max")
        ),
        "denomination",
        *alias_columns(card_count="size", amount="size * denomination"),
        "fraud_count",
    )
