"""Atomic multi-table commits, which keep tables consistent if a job is interrupted at any point.

Spark writes each table to its own directory, ``<table>/commit=<id>``. A small JSON manifest, written
last, lists the current directories of all tables. Until it exists, readers see the previous snapshot.
Files are never overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rangeledger.checkpoints import new_checkpoint_path
from rangeledger.concurrency import side_by_side
from rangeledger.sources.buckets import write_buckets
from rangeledger.sources.files import COMPACT_PARQUET_OPTIONS
from rangeledger.sources.schemas import SCHEMAS, build_cast_exprs
from rangeledger.sources.tables import (
    COMMITS_DIR,
    SHARD_COLUMN,
    VERSION_ENDS,
    Tables,
    filter_partitions,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Write:
    """A pending table write, partitioned by the ``partition_by`` columns.

    Once a sharded table is written with ``buckets``, later writes preserve the bucketing. Bucketed and ``compact``
    writes use size-optimized Parquet options.
    """

    rows: DataFrame
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    buckets: int | None = None
    compact: bool = False


@dataclass(frozen=True)
class Append(Write):
    """Append rows to a table without rewriting its existing files."""


@dataclass(frozen=True)
class Replace(Write):
    """Replace a table, or just the partitions whose first partition column has a value in ``only``."""

    only: Collection[object] | None = None


class Store(Tables):
    """The tables in ``data_dir``, overlaid with the changes that jobs have committed to ``output_dir``.

    ``output_dir`` defaults to a new directory under the session's shared directory. Reuse the same
    directory to resume a job, or to let one job build on another.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir or new_checkpoint_path(spark))
        source = Tables(spark, data_dir)
        if source.folder.path != self.folder.path:
            self._upstream = source
        elif self._upstream is None:
            raise ValueError("output_dir must differ from a folder of input files")

    def unseen(self, calls: DataFrame, *table_names: str) -> DataFrame:
        """Return the calls whose ``call_id`` is not in any of the given tables. Missing tables are ignored."""
        for name in filter(self.__contains__, table_names):
            calls = calls.join(self[name].select("call_id"), "call_id", "left_anti")
        return calls

    def extended(self, name: str, df: DataFrame) -> DataFrame:
        """Return the union of a table and ``df``, or just ``df`` if the table does not exist."""
        return self[name].unionByName(df) if name in self else df

    def new_part(self, name: str) -> str:
        """Return a unique path, relative to the store, for the next version of a table or model."""
        return f"{name}/commit={self._commit['number'] + 1:08d}-{uuid.uuid4().hex[:12]}"

    def commit(
        self, writes: Mapping[str, Write], marks: Mapping[str, object] | None = None
    ) -> None:
        """Write the tables concurrently, then atomically publish them together with the progress markers."""
        table_metadata = side_by_side(
            self.spark,
            *(partial(self._write, name, write) for name, write in writes.items()),
        )
        commit = {
            "number": self._commit["number"] + 1,
            "input": self._upstream.folder.path,
            "tables": {**self._commit["tables"], **dict(zip(writes, table_metadata))},
            "marks": {**self._commit["marks"], **(marks or {})},
        }
        self.folder.publish_text(
            f"{COMMITS_DIR}/{commit['number']:012d}.json", json.dumps(commit, indent=1)
        )
        logger.info(
            "Commit %d in %s wrote %s",
            commit["number"],
            self.folder.path,
            ", ".join(writes),
        )
        self._commit = commit
        self._frames = {
            name: df for name, df in self._frames.items() if name not in writes
        }

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and read it back."""
        self.commit({name: Replace(df)})
        return self[name]

    def compact(self, name: str) -> None:
        """Compact a table fragmented by repeated appends into a single version."""
        df = (
            self._ended(name, self._read(name))
            if self.partition_columns(name)
            else self[name]
        )
        writes = {name: Replace(df, self.partition_columns(name))}
        if name == "card_history" and VERSION_ENDS in self:
            writes[VERSION_ENDS] = Replace(
                self._read(VERSION_ENDS).limit(0), self.partition_columns(VERSION_ENDS)
            )
        self.commit(writes)

    def stale_folders(self) -> list[str]:
        """List the version directories that the latest commit no longer references, for retention cleanup."""
        stale_paths = []
        for name, metadata in self._commit["tables"].items():
            active_versions = {part.split("/")[1] for part in metadata["parts"]}
            stale_paths += [
                self.folder / f"{name}/{child}"
                for child in self.folder.children(name)
                if child not in active_versions
            ]
        return stale_paths

    def _write(self, name: str, write: Write) -> dict:
        df = write.rows
        if name in SCHEMAS:
            df = df.selectExpr(
                *build_cast_exprs(name),
                *(key for key in write.partition_by if key not in SCHEMAS[name]),
            )
        version_dir = self.new_part(name)
        num_buckets = (
            (write.buckets or self.bucket_count(name))
            if SHARD_COLUMN in write.partition_by
            else None
        )
        if num_buckets:
            write_buckets(df, SHARD_COLUMN, num_buckets, self.folder / version_dir)
        else:
            options = COMPACT_PARQUET_OPTIONS if write.compact else {}
            df.write.format(write.format).partitionBy(*write.partition_by).save(
                self.folder / version_dir, **options
            )
        parts = [version_dir]
        if write.partition_by:
            parts = [
                f"{version_dir}/{child}"
                for child in self.folder.children(version_dir)
                if "=" in child
            ]

        previous_metadata = self._commit["tables"].get(name) or {
            "parts": [],
            "extends_input": name in self._upstream,
        }
        return {
            "format": write.format,
            "columns": dict(df.dtypes),
            "partition_by": list(write.partition_by),
            "buckets": num_buckets,
            "parts": _get_retained_partitions(previous_metadata["parts"], write)
            + parts,
            "extends_input": isinstance(write, Append)
            and previous_metadata["extends_input"],
        }


def _get_retained_partitions(parts: list[str], write: Write) -> list[str]:
    if isinstance(write, Append):
        return parts
    if write.only is None:
        return []
    replaced = set(filter_partitions(parts, write.partition_by[0], write.only))
    return [part for part in parts if part not in replaced]
