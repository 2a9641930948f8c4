"""Write a stream to a store with exactly-once semantics for each micro-batch.

Calls can arrive days late and must still be processed, so watermarks cannot be used. Jobs therefore keep their
state either in stored tables, into which each micro-batch is merged, or in Spark's state store without a timeout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from rangeledger.checkpoints import scratch_scope
from rangeledger.sources.store import Store, Write
from rangeledger.sources.tables import empty_table

BatchStep = Callable[[DataFrame], Mapping[str, Write]]


def process_available_batches(
    store: Store,
    name: str,
    stream: DataFrame,
    build_writes: BatchStep,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with ``build_writes``, committing once per micro-batch.

    The batch id is committed with the tables, so an already committed batch is skipped if Spark replays it on restart.
    """
    checkpoint_path = store.folder / f"_streams/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.mark(checkpoint_path)
        if last_committed_id is not None and batch_id <= last_committed_id:
            # Stateful operators must still process the whole batch to save their state.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                store.commit(build_writes(batch), marks={checkpoint_path: batch_id})

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
    if store.mark(checkpoint_path) is None:
        # No data has arrived yet. Commit an empty batch so that the output tables exist for readers.
        commit_batch(empty_table(store.spark, dict(stream.dtypes)), -1)
