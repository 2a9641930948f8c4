"""Ingest the stream of desk calls into the landing and quarantine tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import day_of, hour_of
from rangeledger.operators.ordered import build_agg_columns
from rangeledger.plans.calls import deduplicate_calls
from rangeledger.sources.store import Append, Replace, Store, Write
from rangeledger.streaming.runner import process_available_batches

LANDED_TABLE = "landed_calls"
QUARANTINE_TABLE = "call_quarantine"
HOURLY_CALLS_TABLE = "hourly_calls"

# Maps each call kind to a SQL predicate that checks that its required identifier is present.
SUBJECT_PREDICATES = {
    "logon": "trim(session_id) != ''",
    "check": "trim(session_id) != ''",
    "stage": "trim(session_id) != ''",
    "create": "trim(session_id) != ''",
    "change": "return_id IS NOT NULL",
    "activate": "return_id IS NOT NULL",
    "result": "card_id IS NOT NULL",
    "find": "msisdn IS NOT NULL OR visitor_id IS NOT NULL",
}


def with_quarantine_reason(calls: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` column: 'unknown_kind', 'no_subject', or null for valid calls."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN IF({predicate}, NULL, 'no_subject')"
        for kind, predicate in SUBJECT_PREDICATES.items()
    )
    return calls.withColumns(
        {
            "reason": F.expr(f"CASE kind {when_clauses} ELSE 'unknown_kind' END"),
            "kind": F.expr("nullif(kind, '')"),
        }
    )


def land(store: Store, batch: DataFrame) -> dict[str, Write]:
    """Build writes that land or quarantine a micro-batch's new calls and add them to the hourly counts."""
    new_calls = pin(
        with_quarantine_reason(deduplicate_calls(batch)).withColumn(
            "day", day_of("call_ts")
        )
    )
    if LANDED_TABLE in store:
        # A redelivered call keeps its timestamp, so deduplication only needs to scan this batch's date range.
        first_day, last_day = new_calls.agg(F.min("day"), F.max("day")).first()
        for name in (LANDED_TABLE, QUARANTINE_TABLE):
            new_calls = new_calls.join(
                store[name].where(F.col("day").between(first_day, last_day)),
                "call_id",
                "left_anti",
            )
        new_calls = pin(new_calls)
    increments = new_calls.select(
        "kind",
        *alias_columns(
            hour_start=hour_of("call_ts"),
            landed="bigint(reason IS NULL)",
            quarantined="bigint(reason IS NOT NULL)",
            last_call_id="call_id",
        ),
    )
    hourly_groups = store.extended(HOURLY_CALLS_TABLE, increments).groupBy(
        "kind", "hour_start"
    )
    return {
        LANDED_TABLE: Append(
            new_calls.where("reason IS NULL")
            .drop("reason")
            .hint("rebalance", "kind", "day"),
            ["kind", "day"],
        ),
        QUARANTINE_TABLE: Append(new_calls.where("reason IS NOT NULL")),
        HOURLY_CALLS_TABLE: Replace(
            hourly_groups.agg(
                *build_agg_columns(
                    {"landed": "sum", "quarantined": "sum", "last_call_id": "max"}
                )
            )
        ),
    }


def stream_call_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each call once to ``landed_calls``, partitioned by kind and day, or to ``call_quarantine`` if malformed.

    Returns the counts per kind and hour.
    """
    store = Store(spark, data_dir, output_dir)
    process_available_batches(
        store,
        "call_intake",
        store.stream("desk_calls", files_per_batch),
        partial(land, store),
    )
    return store[HOURLY_CALLS_TABLE]
