"""Refund rollups, bank transfers and payment audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rangeledger.checkpoints import pin
from rangeledger.codes import NO_BANK, Payment, Status
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS
from rangeledger.functions.text import trim_to_null
from rangeledger.functions.times import month_of
from rangeledger.operators.intervals import join_points
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.operators.ordered import with_running_aggregates
from rangeledger.plans.cards import get_card_denominations
from rangeledger.plans.dimensions import get_code_list
from rangeledger.plans.history import get_returns_with_creator
from rangeledger.plans.return_ranges import (
    filter_active_returns,
    get_active_ranges,
    with_totals,
)
from rangeledger.settings import BANK_ACCOUNT_LENGTH
from rangeledger.sources.store import Replace, Store
from rangeledger.sources.tables import Tables

_SETTLED_STATUSES = {
    "committed": Status.COMMITTED,
    "cancelled": Status.CANCELLED,
    "activated": Status.ACTIVATED,
}


def refunds_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active returns by creator region and month. ``level`` is 2 for detail, 1 for subtotals, 0 for the total."""
    returns = with_totals(
        filter_active_returns(get_returns_with_creator(Tables(spark, data_dir))).where(
            "developer IS NOT TRUE"
        )
    )
    facts = returns.select(
        "region",
        *alias_columns(month=month_of("first_date")),
        "visitor_id",
        "card_count",
        "amount",
    )
    # A rollup over empty input has no grand total, so add a zero-valued row to guarantee one.
    zero_row = spark.range(1, numPartitions=1).selectExpr(
        "0L AS card_count", "0L AS amount"
    )
    totals = (
        union_by_name(facts, zero_row)
        .rollup("region", "month")
        .agg(
            *alias_columns(
                level="2 - grouping(region) - grouping(month)",
                return_count="count(visitor_id)",
                visitor_count="count(DISTINCT visitor_id)",
                card_count="sum(card_count)",
                amount="sum(amount)",
            )
        )
    )
    return totals.where("level = 0 OR return_count > 0").selectExpr(
        "level", "* EXCEPT (level)"
    )


def bank_payouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the amount owed to each bank account for in-progress returns, and write it partitioned by bank.

    Returns that cannot be paid are written to ``payout_quarantine`` with the reason.
    """
    store = Store(spark, data_dir, output_dir)
    pending = store["card_returns"].where(
        f"status = {Status.IN_PROGRESS} AND payment_type = {Payment.BANK_TRANSFER}"
    )
    banks = get_code_list(
        store["code_lists"],
        "BANK",
        bank="code",
        listed="true",
        bank_code="tag",
        bank_name="name",
    )
    account_keys = ["bank", "bank_account", "bank_code", "bank_name"]
    validated = (
        with_totals(pending)
        .withColumn("bank_account", trim_to_null("bank_account"))
        .join(banks, "bank", "left")
        .selectExpr(
            "return_id",
            *account_keys,
            "amount",
            f"""CASE WHEN listed IS NULL OR bank = {NO_BANK} THEN 'no_bank'
                     WHEN NOT length(bank_account) <=> {BANK_ACCOUNT_LENGTH} THEN 'bad_account'
                     WHEN amount <= 0 THEN 'nothing_to_pay' END AS reason""",
        )
    )
    transfers = (
        validated.where("reason IS NULL")
        .groupBy(*account_keys)
        .agg(
            *alias_columns(
                return_count="count(*)",
                first_return_id="min(return_id)",
                amount="sum(amount)",
            )
        )
    )
    store.commit(
        {
            "bank_payouts": Replace(
                transfers.hint("rebalance", "bank"), partition_by=["bank"]
            ),
            "payout_quarantine": Replace(validated.where("reason IS NOT NULL")),
        }
    )
    return store["bank_payouts"]


def refund_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amount paid for each active range with the sum of its cards' denominations.

    The desk prices a whole range by its first card, so ranges with mixed denominations can be overpaid.
    """
    tables = Tables(spark, data_dir)
    ranges = get_active_ranges(tables["card_returns"]).fillna(0, ["denomination"])
    pricing_keys = [*BOUNDS, "denomination"]
    card_values = (
        get_card_denominations(tables, ranges)
        .where("denomination >= 1")
        .selectExpr("serial", "denomination AS worth")
    )
    totals = (
        join_points(ranges.select(*pricing_keys).distinct(), card_values)
        .groupBy(*pricing_keys)
        .agg(
            *alias_columns(
                priced="count(*)",
                worth="sum(worth)",
                mispriced="count_if(worth != denomination)",
            )
        )
    )
    return (
        lookup_join(ranges, totals, pricing_keys)
        .fillna(0, ["priced", "worth", "mispriced"])
        .selectExpr(
            "return_id",
            "position",
            "size * denomination AS paid",
            "worth",
            "paid - worth AS overpaid",
            "mispriced",
            "size - priced AS unpriced",
        )
    )


def approx_refund_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile refund per status and payment type.

    Quantile sketches are merged across tasks, with a relative rank error of at most 1 / ``accuracy``.
    """
    stats = (
        with_totals(Tables(spark, data_dir)["card_returns"])
        .groupBy("status", "payment_type")
        .agg(
            *alias_columns(
                return_count="count(*)",
                quantiles=f"percentile_approx(amount, array(0.5, 0.9, 0.99), {int(accuracy)})",
                max_amount="max(amount)",
            )
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}"
        for index, name in enumerate(["p50", "p90", "p99"])
    )
    return stats.selectExpr(
        "status", "payment_type", "return_count", *quantile_exprs, "max_amount"
    )


def refund_liability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liability roll-forward for open returns, for each month with a booked change.

    A return is a liability from its first change until it is committed, cancelled or activated, and again if it is
    reopened. Backdated changes are booked on the return's latest preceding date to keep closing balances consistent.
    """
    tables = Tables(spark, data_dir)
    changes = tables["return_history"].selectExpr(
        "return_id",
        "history_id",
        "history_date",
        "status",
        "history_date AS latest",
        "(history_id, status) AS before",
    )
    changes = with_running_aggregates(
        changes,
        ["return_id"],
        ["history_id"],
        {"latest": "max", "before": "max"},
        inclusive=False,
    )
    changes_with_amounts = changes.join(
        with_totals(tables["card_returns"]).select("return_id", "amount"), "return_id"
    )

    settled_codes = f"({', '.join(map(format, _SETTLED_STATUSES.values()))})"
    was_open = f"(before.status IN {settled_codes}) IS NOT TRUE"
    movement_conditions = {
        "accepted": "before IS NULL",
        "reopened": f"before.status IN {settled_codes} AND status NOT IN {settled_codes}",
        **{
            name: f"{was_open} AND status = {status}"
            for name, status in _SETTLED_STATUSES.items()
        },
    }
    monthly = changes_with_amounts.groupBy(
        month_of("greatest(history_date, latest)").alias("month")
    )
    monthly = pin(
        monthly.agg(
            *alias_columns(
                **{
                    name: f"sum(IF({condition}, amount, 0))"
                    for name, condition in movement_conditions.items()
                }
            )
        )
    )
    net_change = f"(accepted + reopened - {' - '.join(_SETTLED_STATUSES)})"
    balances = with_running_aggregates(
        monthly.selectExpr("*", f"{net_change} AS closing"),
        (),
        ["month"],
        {"closing": "sum"},
    )
    return balances.selectExpr(
        "month", f"closing - {net_change} AS opening", *movement_conditions, "closing"
    )
