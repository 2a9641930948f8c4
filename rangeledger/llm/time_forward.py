"""Subtree aggregation using time-forward processing (Chiang et al., "External-memory graph algorithms", 1995).

Spark externally sorts the nodes of each tree shard, deepest level first. A task visits them in that order, and
each node sends its totals to its parent through a priority queue with the same ordering. The children's totals
are therefore at the head of the queue when a node is visited, so no random access is needed.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, closing

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeledger.checkpoints import get_checkpoint_dir

QUEUE_CAPACITY = 1 << 18
TOTALS = ("n_children", "n_leaves", "weight")

_BLOCK_ENTRIES = 1024

Entry = tuple[int, ...]


class SpillingQueue:
    """A min-priority queue of equal-length tuples of 64-bit integers.

    Once ``capacity`` entries are in memory, they spill as a sorted run to a new file in ``spill_dir``, a path or URI
    that Arrow can open. Runs are merged as they are read, one block at a time. Closing the queue deletes the files.
    """

    def __init__(self, spill_dir: str, capacity: int = QUEUE_CAPACITY):
        self.spills = 0
        self._folder = spill_dir.replace("s3a://", "s3://", 1)
        self._capacity = capacity
        self._fresh: list[Entry] = []
        self._run_heads: list[tuple[Entry, int, Iterator[Entry]]] = []
        self._cleanup = ExitStack()

    def push(self, entry: Entry) -> None:
        """Add an entry."""
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) >= self._capacity:
            self._spill()

    def pop_below(self, bound: Entry) -> Iterator[Entry]:
        """Pop and yield all entries less than ``bound`` in ascending order."""
        while True:
            if self._run_heads and (
                not self._fresh or self._run_heads[0][0] < self._fresh[0]
            ):
                if self._run_heads[0][0] >= bound:
                    return
                entry, run_id, run = heapq.heappop(self._run_heads)
                self._advance(run_id, run)
                yield entry
            elif self._fresh and self._fresh[0] < bound:
                yield heapq.heappop(self._fresh)
            else:
                return

    def close(self) -> None:
        """Delete this queue's spill files."""
        self._cleanup.close()

    def _spill(self) -> None:
        filesystem, spill_dir = FileSystem.from_uri(self._folder)
        path = f"{spill_dir}/queue-{uuid.uuid4().hex}"
        entries = np.array(sorted(self._fresh), np.int64)
        with filesystem.open_output_stream(path) as file:
            self._cleanup.callback(filesystem.delete_file, path)
            file.write(entries.tobytes())
        self._fresh = []
        self.spills += 1
        self._advance(
            self.spills,
            self._cleanup.enter_context(
                closing(_read_run(filesystem, path, entries.shape[1]))
            ),
        )

    def _advance(self, run_id: int, run: Iterator[Entry]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._run_heads, (head, run_id, run))


def _read_run(filesystem: FileSystem, path: str, width: int) -> Iterator[Entry]:
    with filesystem.open_input_file(path) as file:
        while block := file.read(8 * width * _BLOCK_ENTRIES):
            yield from map(
                tuple, np.frombuffer(block, np.int64).reshape(-1, width).tolist()
            )


def subtree_totals(nodes: DataFrame, queue_capacity: int = QUEUE_CAPACITY) -> DataFrame:
    """Roll up ``TOTALS`` into each node from its descendants in the same shard.

    ``node``, ``parent`` and ``shard`` are integer structs whose first field is the depth. A shard is a connected part
    of a tree, identified by its root. Input totals hold a node's own values plus contributions from other shards. A
    node with no children counts as one leaf. Other columns are preserved. Queues spill to the shared checkpoint directory.
    """
    spill_dir = get_checkpoint_dir(nodes.sparkSession)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(SpillingQueue(spill_dir, queue_capacity)) as queue:
            for batch in batches:
                for name, values in zip(TOTALS, _accumulate_totals(batch, queue).T):
                    batch = batch.set_column(
                        batch.schema.get_field_index(name),
                        batch.field(name),
                        pa.array(values),
                    )
                yield batch

    sorted_nodes = nodes.repartition("shard").sortWithinPartitions(
        "shard", F.desc("node")
    )
    return sorted_nodes.mapInArrow(aggregate_partition, nodes.schema)


def _accumulate_totals(batch: pa.RecordBatch, queue: SpillingQueue) -> np.ndarray:
    """Compute totals for the next batch of nodes. Queue messages are ``(*parent_key, 0, n_leaves, weight)``."""
    totals = []
    input_totals = zip(*(batch[name].to_numpy().tolist() for name in TOTALS))
    for node_key, parent_key, root_key, node_totals in zip(
        _visit_order_keys(batch["node"]),
        _visit_order_keys(batch["parent"]),
        _visit_order_keys(batch["shard"]),
        input_totals,
    ):
        n_children, n_leaves, weight = node_totals
        for message in queue.pop_below((*node_key, 1)):
            n_children = n_children + 1
            n_leaves = n_leaves + message[-2]
            weight = weight + message[-1]
        n_leaves = max(n_leaves, 1)
        if node_key != root_key:
            queue.push((*parent_key, 0, n_leaves, weight))
        totals.append((n_children, n_leaves, weight))
    return np.array(totals, np.int64).reshape(-1, len(TOTALS))


def _visit_order_keys(nodes: pa.StructArray) -> list[list[int]]:
    """Return the bitwise complement of each node's fields, so ascending key order matches descending node order."""
    return (
        ~np.column_stack([field.fill_null(0).to_numpy() for field in nodes.flatten()])
    ).tolist()
