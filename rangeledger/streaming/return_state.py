"""Maintain the current state of each return from the return history stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rangeledger.checkpoints import pin
from rangeledger.functions.columns import alias_columns
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Store, Write
from rangeledger.streaming.runner import process_available_batches

STATE_TABLE = "return_state"
_LATEST_VALUE_COLUMNS = [
    "status",
    "bank",
    "bank_account",
    "person_account",
    "payment_type",
]


def compute_current_states(history: DataFrame) -> DataFrame:
    """Compute each return's latest values, creation details and change count from batch or streaming input."""
    return history.groupBy("return_id").agg(
        *alias_columns(
            **{
                column: f"max_by({column}, history_id)"
                for column in _LATEST_VALUE_COLUMNS
            },
            last_history_id="max(history_id)",
            changed_at="max_by(history_date, history_id)",
            created_at="min_by(history_date, history_id)",
            created_by="min_by(user_id, history_id)",
            change_count="count(*)",
        )
    )


def _upsert(store: Store, batch: DataFrame) -> dict[str, Write]:
    updates = pin(batch)
    return {
        STATE_TABLE: Shards.by_id(store, "return_id", updates).upsert(
            STATE_TABLE, updates, updates.select("return_id")
        )
    }


def stream_return_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``return_state``. Changes are ordered by ``history_id``, so arrival order does not matter.

    A streaming aggregation emits the returns that each micro-batch changed, and those are upserted.
    """
    store = Store(spark, data_dir, output_dir)
    states = compute_current_states(store.stream("return_history", files_per_batch))
    process_available_batches(
        store, STATE_TABLE, states, partial(_upsert, store), output_mode="update"
    )
    return store[STATE_TABLE]
