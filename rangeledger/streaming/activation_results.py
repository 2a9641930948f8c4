"""Apply activation results from workers as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rangeledger.checkpoints import pin, checkpoint_to_parquet
from rangeledger.plans.activation_queue import (
    LATEST_RESULTS_TABLE,
    QUEUE_TABLE,
    RECOUNT_QUEUE,
    count_queue_results,
    close_returns,
    find_completed_returns,
    get_latest_results,
    compute_progress_from_sizes,
    compute_return_progress,
    get_unapplied_results,
    with_results,
)
from rangeledger.settings import SNAPSHOT_TIME
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Store, Write
from rangeledger.sources.tables import SHARD_COLUMN
from rangeledger.streaming.runner import process_available_batches

PROGRESS_TABLE = "activation_progress"
MONITOR_TABLE = "activation_monitor"
_RETURNS_BY_CARD_TABLE = "queued_returns_by_card"


def refresh_queue_counts(store: Store) -> None:
    """Recompute all queue counts and rebuild the card index, unless the stored counts are up to date."""
    if store.mark(RECOUNT_QUEUE) == 0 and store.partition_columns(PROGRESS_TABLE) == [
        SHARD_COLUMN
    ]:
        return
    queue = store[QUEUE_TABLE]
    tables = {
        QUEUE_TABLE: queue,
        PROGRESS_TABLE: compute_return_progress(queue, store["card_returns"]),
        MONITOR_TABLE: count_queue_results(queue),
    }
    writes = {
        name: Shards.by_id(store, "return_id", df).replace_all(df)
        for name, df in tables.items()
    }
    index_write = Shards.by_id(store, "card_id", queue).replace_all(
        queue.select("card_id", "return_id")
    )
    store.commit(
        {**writes, _RETURNS_BY_CARD_TABLE: index_write}, marks={RECOUNT_QUEUE: 0}
    )


def lookup_return_ids(store: Store, cards: DataFrame) -> DataFrame:
    """Look up each queued ``return_id`` for the given distinct cards, using the card index to avoid a queue scan."""
    return (
        Shards.by_id(store, "card_id", cards)
        .read(_RETURNS_BY_CARD_TABLE)
        .join(cards, "card_id", "left_semi")
    )


def build_queue_writes(shards: Shards, queue: DataFrame) -> dict[str, Write]:
    """Build writes that replace the given queue shards and their counts. The counts must already exist."""
    queue = pin(queue)
    return_sizes = shards.read(PROGRESS_TABLE).selectExpr(
        "return_id", "total AS card_count"
    )
    tables = {
        QUEUE_TABLE: queue,
        PROGRESS_TABLE: compute_progress_from_sizes(queue, return_sizes),
        MONITOR_TABLE: count_queue_results(queue),
    }
    return {name: shards.replace(name, df) for name, df in tables.items()}


def build_result_writes(store: Store, latest_results: DataFrame) -> dict[str, Write]:
    """Build writes that apply any new results and recompute the counts of the shards containing their cards."""
    new_results, results_write = get_unapplied_results(
        store, checkpoint_to_parquet(latest_results)
    )
    shards = Shards.by_id(store, "return_id", lookup_return_ids(store, new_results))
    return {
        LATEST_RESULTS_TABLE: results_write,
        **build_queue_writes(
            shards, with_results(shards.read(QUEUE_TABLE), new_results)
        ),
    }


def stream_activation_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Update the queue, ``activation_progress`` and ``activation_monitor``, and return the progress table.

    A later result can override a success, so returns are only closed once the stream has caught up.
    """
    store = Store(spark, data_dir, output_dir)
    refresh_queue_counts(store)
    results = store.stream("desk_calls", files_per_batch).where("kind = 'result'")
    process_available_batches(
        store,
        "activation_results",
        results,
        lambda batch: build_result_writes(store, get_latest_results(batch)),
    )
    close_returns(store, find_completed_returns(store, as_of=None), as_of)
    return store[PROGRESS_TABLE].drop("unflagged")
