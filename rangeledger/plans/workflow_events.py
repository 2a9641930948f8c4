"""Derive the workflow's audit log events without modifying any other table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rangeledger.concurrency import side_by_side
from rangeledger.plans.audit import (
    AUDIT_LOG,
    audit_write,
    conflict_events,
    settlement_events,
    stage_events,
)
from rangeledger.plans.calls import get_distinct_calls
from rangeledger.plans.ledger import refused_offers
from rangeledger.plans.sessions import judge_stagings
from rangeledger.plans.workflow import judge_changes, tried_ranges
from rangeledger.settings import SNAPSHOT_TIME
from rangeledger.sources.store import Store


def append_workflow_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Append write-offs, restores, ledger conflicts and rejected stage calls to ``audit_log`` unless already logged.

    A change call that reaches card processing emits one event per range, on success or failure, and is evaluated
    independently against the tables. Returns all such events. ``item`` is the range position, the rejected card or 0.
    """
    store = Store(spark, data_dir, output_dir)
    calls = store["desk_calls"]
    attempted_ranges, rejected_offers, staging_results = side_by_side(
        spark,
        lambda: tried_ranges(
            *judge_changes(get_distinct_calls(calls, "change"), store, as_of=as_of)
        ),
        lambda: refused_offers(store),
        lambda: judge_stagings(calls),
    )
    events = [
        settlement_events(attempted_ranges, store),
        conflict_events(rejected_offers, store),
        stage_events(staging_results, store),
    ]
    store.commit({AUDIT_LOG: audit_write(*events)})
    logged_events = store[AUDIT_LOG].where("kind IN ('settlement', 'ledger', 'stage')")
    return logged_events.selectExpr(
        "IF(kind = 'settlement', 'change', kind) AS source",
        "coalesce(history_id, call_id) AS source_id",
        *(
            "item",
            "logged_at",
            "user_id",
            "action",
            "code",
            "total",
            "already",
            "reached",
            "note",
        ),
    )
