"""Maintain live carts from the stream of logons and checks.

Spark's state store holds calls keyed by session, so each micro-batch receives the full history of only the affected
sessions. There is no watermark or timeout, because a late or second logon can validate, invalidate or revalidate any
check. Carts are partitioned by expiry hour, so a batch rewrites only the partitions for its own logons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from rangeledger.checkpoints import checkpoint_to_parquet
from rangeledger.codes import OK
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.plans.calls import get_call_deliveries, get_distinct_calls
from rangeledger.plans.eligibility import card_words, judge_checks
from rangeledger.plans.sessions import (
    CART_COLUMNS,
    SESSION_EVENT,
    outermost,
    with_logon_counts,
)
from rangeledger.settings import SESSION_DAYS
from rangeledger.sources.by_serial import has_current_register
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Replace, Store, Write
from rangeledger.streaming.runner import process_available_batches

CARTS_TABLE = "live_carts"
OVERFLOW_CALLS_TABLE = "crowded_session_calls"
MAX_CALLS_IN_STATE = 1000
"""Maximum calls held in state per session. Larger sessions are flagged ``crowded`` and spill to the overflow table."""

_CLOCK_NAME = "cart_clock"
_SESSION_TTL_MICROS = SESSION_DAYS * MICROS_PER_DAY
_CALL_SCHEMA = "call_id bigint, time bigint, kind string, login string, icc_min string, icc_max string"


def build_carts(checks: DataFrame, logons: DataFrame) -> DataFrame:
    """Build cart rows from passed checks and logons, each with its session's ``expires_at``."""
    valid_checks = with_logon_counts(checks, logons).where("recent_logons = 1")
    expiry_expr = f"timestamp_micros(unix_micros(max(call_ts)) + {_SESSION_TTL_MICROS})"
    return lookup_join(
        outermost(valid_checks.select(*CART_COLUMNS)),
        logons.groupBy("session_id").agg(*alias_columns(expires_at=expiry_expr)),
        "session_id",
    )


def with_session_history(
    calls: DataFrame, state_calls: int = MAX_CALLS_IN_STATE
) -> DataFrame:
    """Emit the full call history of each session that receives a new call, with one JSON ``call`` per row.

    Overflowed (``crowded``) sessions emit only calls not yet spilled. Calls without a session pass through.
    """
    call_json_expr = "to_json(struct(call_id, unix_micros(call_ts) AS time, kind, login, icc_min, icc_max)) AS call"
    serialized_calls = get_call_deliveries(calls, "logon", "check").selectExpr(
        "session_id", call_json_expr
    )
    sessions = serialized_calls.where("session_id IS NOT NULL").groupBy("session_id")
    output_schema = "session_id string, call string, crowded boolean"
    state_schema = "calls array<string>, crowded boolean"
    history = sessions.applyInPandasWithState(
        _make_session_state_fn(state_calls),
        output_schema,
        state_schema,
        "update",
        "NoTimeout",
    )
    return history.unionByName(
        serialized_calls.where("session_id IS NULL").withColumn("crowded", F.lit(False))
    )


def _make_session_state_fn(
    state_calls: int,
) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Build a self-contained state update function, so that executors do not need this package installed."""

    def update_session_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        calls, has_overflowed = state.get if state.exists else ([], False)
        for batch in batches:
            calls = sorted({*calls, *batch["call"]})
            if has_overflowed := has_overflowed or len(calls) > state_calls:
                yield pd.DataFrame(
                    {"session_id": key[0], "call": calls, "crowded": True}
                )
                calls = []
        state.update((calls, has_overflowed))
        if calls:
            yield pd.DataFrame({"session_id": key[0], "call": calls, "crowded": False})

    return update_session_state


def _load_session_calls(
    store: Store, batch: DataFrame
) -> tuple[DataFrame, dict[str, Write]]:
    """Return all calls for the batch's sessions, and the write that appends any new overflow calls."""
    parsed_calls = batch.withColumn("call", F.from_json("call", _CALL_SCHEMA)).select(
        "session_id", "crowded", "call.*"
    )
    calls = checkpoint_to_parquet(
        parsed_calls.withColumn("call_ts", F.timestamp_micros("time"))
    )
    overflow_calls = calls.where("crowded")
    shards = Shards.by_hash(store, "session_id", overflow_calls)
    if not shards.touched:
        return calls, {}
    stored_calls = shards.read(OVERFLOW_CALLS_TABLE, like=calls)
    previous_calls = lookup_join(
        stored_calls,
        overflow_calls.select("session_id").distinct(),
        "session_id",
        "left_semi",
    )
    return union_by_name(calls, previous_calls), {
        OVERFLOW_CALLS_TABLE: shards.append(overflow_calls)
    }


def _refresh_carts(
    store: Store, words: DataFrame | None, batch: DataFrame
) -> dict[str, Write]:
    """Rebuild the carts of the sessions in the batch, and drop carts that have expired since the previous batch."""
    calls, overflow_writes = _load_session_calls(store, batch)
    event_clock = store.extended(
        _CLOCK_NAME, calls.selectExpr("time", "bigint(NULL) AS before")
    )
    event_clock = checkpoint_to_parquet(
        event_clock.agg(*alias_columns(time="max(time)", before="max(before)"))
    )
    is_live = F.unix_micros("expires_at") >= event_clock.select("time").scalar()
    logons = checkpoint_to_parquet(
        get_distinct_calls(calls, "logon").select(*SESSION_EVENT, "time")
    )
    passed_checks = checkpoint_to_parquet(
        judge_checks(calls, store, words=words)
        .where(f"code = {OK}")
        .select(*CART_COLUMNS)
    )

    # A stored cart is in the expiry-hour shard of one of its logons, at most one TTL after the previous event time.
    elapsed_hours_expr = f"sequence(before, least(time, before + {_SESSION_TTL_MICROS}), {MICROS_PER_HOUR})"
    elapsed_hours = event_clock.where("time > before").selectExpr(
        f"explode({elapsed_hours_expr} || array(time)) AS time"
    )
    expiry_times = union_by_name(
        logons.selectExpr(f"time + {_SESSION_TTL_MICROS} AS time"), elapsed_hours
    )
    expiry_hour = F.expr(f"unix_micros(expires_at) div {MICROS_PER_HOUR}")
    shards = Shards(
        store,
        expiry_hour,
        expiry_times.selectExpr("timestamp_micros(time) AS expires_at"),
    )
    carts = build_carts(passed_checks, logons)
    unchanged_carts = lookup_join(
        shards.read(CARTS_TABLE, like=carts),
        calls.select("session_id").distinct(),
        "session_id",
        "left_anti",
    )
    return {
        **overflow_writes,
        CARTS_TABLE: shards.replace(
            CARTS_TABLE, union_by_name(carts, unchanged_carts).where(is_live)
        ),
        _CLOCK_NAME: Replace(event_clock.selectExpr("time", "time AS before")),
    }


def stream_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_calls: int = MAX_CALLS_IN_STATE,
) -> DataFrame:
    """Update ``live_carts`` and return the totals for each cart.

    A cart expires seven days after its session's latest logon, measured against the latest event time seen. If the
    serial register is current, each batch reads only the cards it checks; otherwise all cards are aggregated once per run.
    """
    store = Store(spark, data_dir, output_dir)
    calls = with_session_history(
        store.stream("desk_calls", files_per_batch), state_calls
    )
    words = None if has_current_register(store) else card_words(store)
    process_available_batches(
        store, CARTS_TABLE, calls, partial(_refresh_carts, store, words), "update"
    )
    return (
        store[CARTS_TABLE]
        .groupBy("session_id", "expires_at")
        .agg(
            *alias_columns(
                range_count="count(*)",
                card_count="sum(card_count)",
                amount="sum(amount)",
            )
        )
    )
