"""Amounts credited to subscribers' phones by card activations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rangeledger.checkpoints import pin
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import month_of
from rangeledger.operators.intervals import join_points
from rangeledger.operators.lookups import latest_per_key
from rangeledger.plans.activation_queue import QUEUE_TABLE, SUCCEEDED
from rangeledger.plans.people import with_subscription_matches
from rangeledger.plans.return_ranges import (
    RANGE_COLUMNS,
    filter_referenced_returns,
    get_valid_ranges,
)
from rangeledger.sources.store import Store


def activation_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``activation_credits``, the billing statement of card counts and amounts per month, phone and subscription.

    Each card is credited once, for its latest successful attempt, to the sole holder of the number when it started.
    The amount is the denomination of the first range in its return that contains it; with no match it is ``unpriced``.
    """
    store = Store(spark, data_dir, output_dir)
    successful_attempts = store[QUEUE_TABLE].where(SUCCEEDED)
    activations = successful_attempts.selectExpr(
        "card_id",
        "activation_id",
        "return_id",
        "serial",
        "msisdn",
        "start_date AS call_ts",
    )
    latest_activations = pin(
        latest_per_key(activations, ["card_id"], ["activation_id"])
    )

    ranges = get_valid_ranges(
        filter_referenced_returns(store["card_returns"], latest_activations)
    ).select(*RANGE_COLUMNS)
    matched_ranges = join_points(
        ranges,
        latest_activations.select("card_id", "return_id", "serial"),
        ["return_id"],
    )
    denominations = matched_ranges.groupBy("card_id").agg(
        *alias_columns(worth="min_by(denomination, position)")
    )
    priced = with_subscription_matches(latest_activations, store["subscriptions"]).join(
        denominations, "card_id", "left"
    )
    statement = priced.groupBy(
        month_of("call_ts").alias("month"), "msisdn", "subscription_id"
    ).agg(
        *alias_columns(
            card_count="count(*)",
            unpriced="count(*) - count(worth)",
            return_count="count(DISTINCT return_id)",
            amount="coalesce(sum(worth), 0)",
        )
    )
    return store.replace("activation_credits", statement)
