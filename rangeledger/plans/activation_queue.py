"""Card activation queue: worker results, progress tracking and completion."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import checkpoint_to_parquet
from rangeledger.codes import ACTIVATION_SUCCESS, UNKNOWN_USER, Status
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import timestamp_literal
from rangeledger.operators.lookups import latest_per_key, lookup_join
from rangeledger.plans.calls import CALL_ORDER, CALL_SORT_KEY, get_call_deliveries
from rangeledger.plans.history import build_change_writes, with_history_ids
from rangeledger.plans.return_ranges import with_totals
from rangeledger.settings import SECONDS_BEFORE_COMPLETION, SNAPSHOT_TIME
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Replace, Store
from rangeledger.sources.tables import Tables

QUEUE_TABLE = "activation_cards"
LATEST_RESULTS_TABLE = "card_results"
"""Tracks the last applied result per card, so that a result is never reapplied to a later attempt."""
RECOUNT_QUEUE = "recount_queue"
"""Dirty flag that a job sets to 1 when it changes the queue's results without updating the stored counts."""
RESULT_COLUMNS = ["result_code", "result_message"]
SUCCEEDED = f"result_code = '{ACTIVATION_SUCCESS}'"
RESULT_MISSING = "(result_code IS NULL AND result_message IS NULL)"
RESULT_INCOMPLETE = "(result_code IS NULL OR result_message IS NULL)"


def get_latest_results(calls: DataFrame) -> DataFrame:
    """Return the latest result call for each card."""
    results = get_call_deliveries(calls, "result").where("card_id IS NOT NULL")
    return latest_per_key(
        results.select("card_id", *CALL_ORDER, *RESULT_COLUMNS), ["card_id"], CALL_ORDER
    )


def filter_newer_results(store: Store, incoming_results: DataFrame) -> DataFrame:
    """Keep the results that are newer than their card's last applied result, if it has one."""
    if LATEST_RESULTS_TABLE not in store:
        return incoming_results
    applied_results = Shards.by_id(store, "card_id", incoming_results).read(
        LATEST_RESULTS_TABLE
    )
    joined = incoming_results.join(
        applied_results.selectExpr("card_id", f"{CALL_SORT_KEY} AS applied"),
        "card_id",
        "left",
    )
    return checkpoint_to_parquet(
        joined.where(f"applied IS NULL OR {CALL_SORT_KEY} > applied").drop("applied")
    )


def build_applied_results_write(store: Store, applied_results: DataFrame) -> Replace:
    """Build the upsert that records each card's last applied result. Expects one result per card."""
    return Shards.by_id(store, "card_id", applied_results).upsert(
        LATEST_RESULTS_TABLE, applied_results, applied_results.select("card_id")
    )


def get_unapplied_results(
    store: Store, incoming_results: DataFrame
) -> tuple[DataFrame, Replace]:
    """Return the :func:`get_latest_results` rows newer than their card's last applied result, and their upsert."""
    newer_results = filter_newer_results(store, incoming_results)
    return newer_results, build_applied_results_write(store, newer_results)


def with_results(queue: DataFrame, results: DataFrame) -> DataFrame:
    """Apply each card's result to all its queue rows, overwriting existing values even with nulls."""
    updates = {
        column: F.expr(f"IF(answer IS NULL, {column}, answer.{column})")
        for column in RESULT_COLUMNS
    }
    return _with_result_struct(queue, results).withColumns(updates).drop("answer")


def _with_result_struct(queue: DataFrame, results: DataFrame) -> DataFrame:
    return lookup_join(
        queue,
        results.select("card_id", F.struct(*RESULT_COLUMNS).alias("answer")),
        "card_id",
    )


def compute_return_progress(queue: DataFrame, returns: DataFrame) -> DataFrame:
    """Count each return's queue rows by outcome. It is ``complete`` when successes equal its nonzero card count."""
    return compute_progress_from_sizes(
        queue, with_totals(returns).select("return_id", "card_count")
    )


def compute_progress_from_sizes(queue: DataFrame, return_sizes: DataFrame) -> DataFrame:
    """Like :func:`compute_return_progress`, but with a precomputed ``card_count`` per ``return_id``."""
    counts = queue.groupBy("return_id").agg(
        *alias_columns(
            activated=f"count_if({SUCCEEDED})",
            failed=f"count(*) - count_if({SUCCEEDED} OR {RESULT_MISSING})",
            pending=f"count_if({RESULT_MISSING})",
            unflagged="count_if(committed IS NULL)",
        )
    )
    return counts.join(return_sizes, "return_id", "left").selectExpr(
        "* EXCEPT (card_count)",
        "coalesce(card_count, 0) AS total",
        "activated > 0 AND activated = total AS complete",
    )


def count_queue_results(queue: DataFrame) -> DataFrame:
    """Return the queue row count and earliest start date per return, phone number and result."""
    grouped = queue.groupBy("return_id", "msisdn", *RESULT_COLUMNS)
    return grouped.agg(
        *alias_columns(first_start="min(start_date)", card_count="count(*)")
    )


def find_completed_returns(tables: Tables, as_of: datetime | None) -> DataFrame:
    """Find completed returns that still have an uncommitted attempt.

    If ``as_of`` is given, that attempt must have started more than five seconds before or after it. Otherwise,
    a completed return qualifies if it has any uncommitted attempt or a status other than 600.
    """
    is_open = F.col("committed").isNull()
    if as_of is not None:
        margin = timedelta(seconds=SECONDS_BEFORE_COMPLETION)
        is_open &= ~F.col("start_date").between(
            timestamp_literal(as_of - margin), timestamp_literal(as_of + margin)
        )
    return_stats = (
        tables[QUEUE_TABLE]
        .groupBy("return_id")
        .agg(
            *alias_columns(
                activated=f"count_if({SUCCEEDED})",
                attempts="count(DISTINCT activation_id)",
                still_open=F.max(is_open),
            )
        )
    )
    candidates = with_totals(tables["card_returns"]).join(
        return_stats.where("activated > 0"), "return_id"
    )
    needs_closing = (
        "still_open"
        if as_of is not None
        else f"(still_open OR status != {Status.ACTIVATED})"
    )
    return candidates.where(f"activated = card_count AND {needs_closing}").selectExpr(
        "return_id", "status AS old_status", "activated", "attempts"
    )


def build_closing_changes(store: Store, completed_returns: DataFrame) -> DataFrame:
    """Build the change records that move each return to status 600 at its ``history_date``."""
    closing_cols = alias_columns(
        status=F.lit(int(Status.ACTIVATED)), user_id=F.lit(UNKNOWN_USER)
    )
    with_ids = with_history_ids(
        completed_returns,
        store.or_empty("return_history"),
        ["history_date", "return_id"],
    )
    return checkpoint_to_parquet(with_ids.select("*", *closing_cols))


def with_committed_flags(queue: DataFrame, closed_returns: DataFrame) -> DataFrame:
    """Flag all attempts of ``closed_returns`` as committed."""
    joined = queue.join(
        closed_returns.selectExpr("return_id", "1 AS closed"), "return_id", "left"
    )
    return joined.withColumn("committed", F.coalesce("closed", "committed")).drop(
        "closed"
    )


def close_returns(
    store: Store, completed_returns: DataFrame, as_of: datetime
) -> DataFrame:
    """In one commit, move completed returns to status 600, add a history row each and flag their attempts."""
    closed_returns = build_closing_changes(
        store, completed_returns.withColumn("history_date", timestamp_literal(as_of))
    )
    if not closed_returns.isEmpty():
        shards = Shards.by_id(store, "return_id", closed_returns)
        updated_queue = with_committed_flags(shards.read(QUEUE_TABLE), closed_returns)
        store.commit(
            {
                QUEUE_TABLE: shards.replace(QUEUE_TABLE, updated_queue),
                **build_change_writes(store, closed_returns),
            }
        )
    return closed_returns


def apply_activation_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge worker results into the stored queue, applying each card's latest result to all its attempts.

    A result is applied only once, so it never affects an attempt opened later. Returns the whole queue;
    ``updated`` marks the rows that match their card's latest result.
    """
    store = Store(spark, data_dir, output_dir)
    incoming_results = checkpoint_to_parquet(get_latest_results(store["desk_calls"]))
    newer_results, results_write = get_unapplied_results(store, incoming_results)
    shards = Shards.by_id(
        store,
        "return_id",
        store[QUEUE_TABLE].join(newer_results, "card_id", "left_semi"),
    )
    queue_write = shards.replace(
        QUEUE_TABLE, with_results(shards.read(QUEUE_TABLE), newer_results)
    )
    store.commit(
        {QUEUE_TABLE: queue_write, LATEST_RESULTS_TABLE: results_write},
        marks={RECOUNT_QUEUE: 1},
    )
    is_updated = F.col("answer").eqNullSafe(F.struct(*RESULT_COLUMNS)).alias("updated")
    return _with_result_struct(store[QUEUE_TABLE], incoming_results).select(
        "activation_id", "card_id", "return_id", *RESULT_COLUMNS, is_updated
    )


def complete_activations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Close every fully activated return: set status 600, add a history row and flag its attempts as committed."""
    store = Store(spark, data_dir, output_dir)
    closed_returns = close_returns(store, find_completed_returns(store, as_of), as_of)
    return closed_returns.selectExpr(
        "return_id",
        "old_status",
        "status AS new_status",
        "activated",
        "attempts",
        "history_date",
    )


def activation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details and success count of each attempt with at least one success."""
    detail_aggs = {
        name: f"min_by({name}, card_id)"
        for name in ("return_id", "msisdn", "user_id", "start_date", "committed")
    }
    attempts = Tables(spark, data_dir)[QUEUE_TABLE].groupBy("activation_id")
    return attempts.agg(
        *alias_columns(**detail_aggs, activated=f"count_if({SUCCEEDED})")
    ).where("activated > 0")


def activation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare success and card counts for each return where both are nonzero. ``excess`` means it can never complete."""
    tables = Tables(spark, data_dir)
    progress = compute_return_progress(
        tables[QUEUE_TABLE].where(SUCCEEDED), tables["card_returns"]
    ).where("total > 0")
    return progress.selectExpr(
        "return_id", "activated", "total", "complete", "activated > total AS excess"
    )


def activation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize queue results per return and phone number for operators. Pending cards are grouped under null."""
    return count_queue_results(Tables(spark, data_dir)[QUEUE_TABLE])


def stuck_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns in status 500 that pending worker results cannot complete, and report the reason.

    Reasons, in order of precedence: 'not_queued', 'too_many_successes', 'no_phone' (a required card is pending
    without a phone number), 'cards_failed' and 'cards_missing' (fewer queue rows than cards).
    """
    tables = Tables(spark, data_dir)
    outcome_conditions = {
        "activated": SUCCEEDED,
        "pending": f"{RESULT_MISSING} AND msisdn IS NOT NULL",
        "unreachable": f"{RESULT_MISSING} AND msisdn IS NULL",
        "failed": f"({SUCCEEDED} OR {RESULT_MISSING}) IS NOT TRUE",
    }
    outcome_counts = (
        tables[QUEUE_TABLE]
        .groupBy("return_id")
        .agg(
            *alias_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in outcome_conditions.items()
                }
            )
        )
    )
    activating_returns = with_totals(
        tables["card_returns"].where(f"status = {Status.ACTIVATING}")
    )
    reason = """CASE WHEN activated + pending + unreachable + failed = 0 THEN 'not_queued'
                     WHEN activated > card_count THEN 'too_many_successes'
                     WHEN activated + pending >= greatest(card_count, 1) THEN NULL
                     WHEN unreachable > 0 THEN 'no_phone'
                     WHEN failed > 0 THEN 'cards_failed' ELSE 'cards_missing' END"""
    joined = activating_returns.join(outcome_counts, "return_id", "left").fillna(
        0, list(outcome_conditions)
    )
    return joined.selectExpr(
        "return_id", f"{reason} AS reason", "card_count", *outcome_conditions
    ).where("reason IS NOT NULL")


def double_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that the queue shows as activated for more than one return or phone number."""
    successes = Tables(spark, data_dir)[QUEUE_TABLE].where(SUCCEEDED)
    card_stats = successes.groupBy("card_id").agg(
        *alias_columns(
            return_count="count(DISTINCT return_id)",
            phone_count="count(DISTINCT msisdn)",
            first_return_id="min_by(return_id, activation_id)",
            last_return_id="max_by(return_id, activation_id)",
        )
    )
    return card_stats.where("return_count > 1 OR phone_count > 1")
