"""Serve poll requests from card activation workers.

Polls and results arrive out of order in two streams. Each run first ingests all available data into two staging
tables, then processes them in event-time order, with one commit per :mod:`~rangeledger.plans.poll_sweep` window.
Card assignment is therefore independent of how events are split into files or micro-batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin, checkpoint_to_parquet, scratch_scope
from rangeledger.concurrency import side_by_side
from rangeledger.operators.lookups import latest_per_key, union_by_name
from rangeledger.operators.ordered import with_row_number
from rangeledger.plans import poll_sweep
from rangeledger.plans.activation_queue import (
    RESULT_COLUMNS,
    LATEST_RESULTS_TABLE,
    QUEUE_TABLE,
    RESULT_MISSING,
    build_closing_changes,
    filter_newer_results,
    build_applied_results_write,
    with_committed_flags,
    with_results,
)
from rangeledger.plans.calls import CALL_ORDER
from rangeledger.plans.cards import with_pins
from rangeledger.plans.history import build_change_writes
from rangeledger.plans.leases import (
    LEASE,
    QUEUE_KEY,
    allowed_batch,
    last_selection,
    selection_record,
    with_leases,
)
from rangeledger.plans.poll_sweep import MAX_POLL_TIMES, PollSchedule
from rangeledger.settings import LEASE_BATCH_SIZE
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Append, Replace, Store, Write
from rangeledger.sources.tables import empty_table
from rangeledger.streaming.activation_results import (
    PROGRESS_TABLE,
    refresh_queue_counts,
    lookup_return_ids,
    build_queue_writes,
    build_result_writes,
)
from rangeledger.streaming.runner import process_available_batches

EVENTS_TABLE = "worker_events"
ANSWERED_POLLS_TABLE = "answered_polls"

_PENDING_POLLS_TABLE = "waiting_polls"
_PENDING_RESULTS_TABLE = "waiting_results"
_CLOSED_RETURNS_TABLE = "returns_closed_by_polls"
_CLOCK_NAME = "poll_clock"
_POLL_SCHEMA = {"poll_id": "bigint", "poll_ts": "timestamp", "worker_id": "bigint"}
_LEASE_SCHEMA = dict.fromkeys(["return_id", *QUEUE_KEY, "serial", "msisdn"], "bigint")
_EVENT_SCHEMA = {"event": "string", **_POLL_SCHEMA, **_LEASE_SCHEMA, "pin": "string"}


def serve_activation_workers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = LEASE_BATCH_SIZE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process new ``worker_polls`` and results in event-time order, applying results first on ties.

    Each poll closes the returns completed by that time; a return is closed at most once. It then takes a 30-second
    lease on up to ``batch_size`` (capped at 100) eligible cards from the oldest attempt that has any. A card is
    eligible only if it has a phone number and no active lease in any attempt. A late poll, older than one answered
    in a previous run, is served at the latest answered poll time, and no lease is revoked. Once a poll appears in
    ``answered_polls``, its worker can read the leased cards, with phone number and PIN, from ``worker_events``.
    Returns all events to date: one 'lease' per card and one 'close' per return.
    """
    store = Store(spark, data_dir, output_dir)
    refresh_queue_counts(store)
    results = store.stream("desk_calls", files_per_batch).where(
        "kind = 'result' AND card_id IS NOT NULL"
    )
    results = results.select("card_id", *CALL_ORDER, *RESULT_COLUMNS)
    # Ingest results after polls, so every result that arrived before an ingested poll is included.
    process_available_batches(
        store,
        _PENDING_POLLS_TABLE,
        store.stream("worker_polls", files_per_batch),
        partial(_enqueue_new_polls, store),
    )
    process_available_batches(
        store,
        _PENDING_RESULTS_TABLE,
        results,
        lambda batch: {_PENDING_RESULTS_TABLE: Append(batch)},
    )

    while schedule := _get_next_poll_schedule(store):
        with scratch_scope():
            store.commit(
                _build_poll_writes(store, schedule, allowed_batch(batch_size)),
                marks={_CLOCK_NAME: schedule.times[-1]},
            )
    if not (remaining_results := store[_PENDING_RESULTS_TABLE]).isEmpty():
        result_writes = build_result_writes(
            store, latest_per_key(remaining_results, ["card_id"], CALL_ORDER)
        )
        store.commit(
            {
                **result_writes,
                _PENDING_RESULTS_TABLE: Replace(remaining_results.limit(0)),
            }
        )
    return (
        store[EVENTS_TABLE].select(*_EVENT_SCHEMA)
        if EVENTS_TABLE in store
        else empty_table(spark, _EVENT_SCHEMA)
    )


def _enqueue_new_polls(store: Store, batch: DataFrame) -> dict[str, Write]:
    """Build an append of new polls, deduplicated against pending polls and answered polls in the same day shards."""
    known_polls = store.extended(
        _PENDING_POLLS_TABLE,
        Shards.by_day(store, "poll_ts", batch).read(ANSWERED_POLLS_TABLE, like=batch),
    )
    return {
        _PENDING_POLLS_TABLE: Append(
            batch.dropDuplicates(["poll_id"]).join(known_polls, "poll_id", "left_anti")
        )
    }


def _read_pending_polls(store: Store) -> DataFrame:
    """Return pending polls with a ``time`` column holding their effective serving time in microseconds."""
    return store[_PENDING_POLLS_TABLE].withColumn(
        "time", F.greatest(F.unix_micros("poll_ts"), F.lit(store.mark(_CLOCK_NAME)))
    )


def _get_next_poll_schedule(store: Store) -> PollSchedule | None:
    counts = (
        _read_pending_polls(store)
        .groupBy("time")
        .count()
        .orderBy("time")
        .take(MAX_POLL_TIMES)
    )
    return PollSchedule(*zip(*counts)) if counts else None


def _build_poll_writes(
    store: Store, schedule: PollSchedule, batch_size: int
) -> dict[str, Write]:
    """Build the writes that serve the scheduled polls and apply results up to the last poll time."""
    pending_polls = _read_pending_polls(store)
    is_served = F.col("time") <= schedule.times[-1]
    is_applied = F.unix_micros("call_ts") <= schedule.times[-1]
    results = filter_newer_results(
        store, store[_PENDING_RESULTS_TABLE].where(is_applied)
    )
    shards = _find_affected_shards(store, results)
    queue = shards.read(QUEUE_TABLE)
    progress = shards.read(PROGRESS_TABLE)
    timeline = pin(poll_sweep.build_queue_timeline(queue, results, schedule))
    open_returns = progress.where("unflagged > 0").select("return_id", "total")
    open_returns = open_returns.join(
        shards.read(_CLOSED_RETURNS_TABLE, like=open_returns), "return_id", "left_anti"
    )

    selection_id = last_selection(store) + schedule.polls_before() + F.col("ticket")
    lease_columns = {"last_selected": schedule.time(), "selection_id": selection_id}
    ranked_polls, leases, closed_returns = side_by_side(
        store.spark,
        lambda: with_row_number(
            pending_polls.where(is_served), ["poll_ts", "poll_id"], "ticket", ["time"]
        ),
        lambda: checkpoint_to_parquet(
            poll_sweep.assign_leases(timeline, schedule, batch_size).withColumns(
                lease_columns
            )
        ),
        lambda: checkpoint_to_parquet(
            poll_sweep.find_closing_moments(timeline, open_returns, schedule)
        ),
    )
    events = union_by_name(
        with_pins(leases, store).withColumn("event", F.lit("lease")),
        closed_returns.withColumns({"event": F.lit("close"), "ticket": F.lit(1)}),
    )
    events = events.withColumn("time", F.unix_micros(schedule.time())).join(
        ranked_polls, ["time", "ticket"]
    )

    latest_results = latest_per_key(results, ["card_id"], CALL_ORDER)
    latest_leases = latest_per_key(leases.select(*QUEUE_KEY, *LEASE), QUEUE_KEY, LEASE)
    writes = {
        **build_queue_writes(
            shards,
            with_committed_flags(
                with_leases(with_results(queue, latest_results), latest_leases),
                closed_returns,
            ),
        ),
        **selection_record(leases),
        LATEST_RESULTS_TABLE: build_applied_results_write(store, latest_results),
        EVENTS_TABLE: Append(events.select(*_EVENT_SCHEMA, *LEASE)),
        ANSWERED_POLLS_TABLE: Shards.by_day(store, "poll_ts", ranked_polls).append(
            ranked_polls.select(*_POLL_SCHEMA)
        ),
        _PENDING_POLLS_TABLE: Replace(pending_polls.where(~is_served).drop("time")),
        _PENDING_RESULTS_TABLE: Replace(
            store[_PENDING_RESULTS_TABLE].where(~is_applied)
        ),
    }
    if closed_returns.isEmpty():
        return writes
    changes = build_closing_changes(
        store, closed_returns.withColumn("history_date", schedule.time())
    )
    return {
        **writes,
        **build_change_writes(store, changes),
        _CLOSED_RETURNS_TABLE: shards.append(closed_returns.select("return_id")),
    }


def _find_affected_shards(store: Store, results: DataFrame) -> Shards:
    """Find the queue shards containing a closable return, or any row for a card that is pending or in ``results``."""
    progress = store[PROGRESS_TABLE]
    pending_cards = (
        Shards.by_id(store, "return_id", progress.where("pending > 0"))
        .read(QUEUE_TABLE)
        .where(RESULT_MISSING)
    )
    card_ids = checkpoint_to_parquet(
        union_by_name(pending_cards, results).select("card_id").distinct()
    )
    completed_returns = progress.where(
        "unflagged > 0 AND activated >= greatest(total, 1)"
    )
    return Shards.by_id(
        store,
        "return_id",
        union_by_name(completed_returns, lookup_return_ids(store, card_ids)),
    )
