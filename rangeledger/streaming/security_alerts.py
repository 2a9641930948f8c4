"""Hourly alerts on logins whose checks include warehouse stock or fraud cards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS, with_serial
from rangeledger.functions.text import trim_to_null
from rangeledger.functions.times import hour_of
from rangeledger.operators.blocks import (
    flag_ranges_with_points,
    flag_overlapping_ranges,
)
from rangeledger.operators.lookups import lookup_join
from rangeledger.operators.ordered import build_agg_columns
from rangeledger.plans.calls import (
    get_requested_ranges,
    filter_checkable_ranges,
    deduplicate_calls,
)
from rangeledger.plans.warehouse import get_stock_ranges
from rangeledger.settings import MAX_CHECK_WIDTH
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Store, Write
from rangeledger.sources.tables import Tables
from rangeledger.streaming.runner import process_available_batches

SCREENED_TABLE = "screened_checks"
ACTIVITY_TABLE = "login_activity"
ALERTS_TABLE = "security_alerts"
_ACTIVITY_MEASURES = {
    "checks": "sum",
    "stock_hits": "sum",
    "fraud_hits": "sum",
    "first_hit_at": "min",
}


def screen_checks(checks: DataFrame, tables: Tables) -> DataFrame:
    """Flag stock and fraud hits for each checkable call, as increments to its login's hourly counts."""
    hits = flag_overlapping_ranges(
        checks, get_stock_ranges(tables), "stock", MAX_CHECK_WIDTH
    ).join(
        flag_ranges_with_points(
            checks, with_serial(tables["fraud_cards"]), "fraud", MAX_CHECK_WIDTH
        ),
        BOUNDS,
        "full",
    )
    return lookup_join(checks, hits, BOUNDS).selectExpr(
        "login",
        "hour_start",
        "1L AS checks",
        "bigint(stock IS TRUE) AS stock_hits",
        "bigint(fraud IS TRUE) AS fraud_hits",
        "IF(stock OR fraud, call_ts, NULL) AS first_hit_at",
    )


def _update_login_activity(store: Store, batch: DataFrame) -> dict[str, Write]:
    """Merge new checks into the hourly activity counts, rewriting only the affected daily shards."""
    checks = filter_checkable_ranges(get_requested_ranges(batch)).select(
        "call_id",
        "call_ts",
        *BOUNDS,
        *alias_columns(
            login=F.upper(trim_to_null("login")), hour_start=hour_of("call_ts")
        ),
    )
    shards = Shards.by_day(store, "hour_start", checks)
    new_checks = pin(
        deduplicate_calls(checks).join(
            shards.read(SCREENED_TABLE, like=checks), "call_id", "left_anti"
        )
    )
    # Keep hours without a hit too, because a late-arriving hit raises an alert that must count their checks.
    increments = screen_checks(new_checks, store)
    combined_counts = increments.unionByName(
        shards.read(ACTIVITY_TABLE, like=increments)
    )
    activity = pin(
        combined_counts.groupBy("login", "hour_start").agg(
            *build_agg_columns(_ACTIVITY_MEASURES)
        )
    )
    return {
        SCREENED_TABLE: shards.append(new_checks.select("call_id", "hour_start")),
        ACTIVITY_TABLE: shards.replace(ACTIVITY_TABLE, activity),
        ALERTS_TABLE: shards.replace(
            ALERTS_TABLE, activity.where("first_hit_at IS NOT NULL")
        ),
    }


def stream_security_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``security_alerts``, which has one row per login and hour with a stock or fraud hit."""
    store = Store(spark, data_dir, output_dir)
    process_available_batches(
        store,
        ALERTS_TABLE,
        store.stream("desk_calls", files_per_batch).where("kind = 'check'"),
        partial(_update_login_activity, store),
    )
    return store[ALERTS_TABLE]
