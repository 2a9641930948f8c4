"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from rangeledger.sources.files import COMPACT_PARQUET_OPTIONS, Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rangeledger-")
        Folder(spark, checkpoint_dir).discard_on_exit()
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rangeledger-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps avoid recomputation and see consistent data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Checkpoint like :func:`pin`, but to Parquet, which gives Spark accurate size statistics for join planning.

    Use this before joining a batch to a much larger table. A batch below the broadcast threshold
    is broadcast, which avoids shuffling that table; a larger batch uses a sort-merge join.
    ``compact`` files understate the data size, so use them only for large tables that are just scanned.
    """
    return _write_scratch(rows, **(COMPACT_PARQUET_OPTIONS if compact else {}))[1]


@contextmanager
def pin_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a large table like :func:`checkpoint_to_parquet`, and delete it when the ``with`` block exits."""
    folder, checkpointed_df = _write_scratch(rows)
    try:
        yield checkpointed_df
    finally:
        folder.discard()


@contextmanager
def scratch_scope() -> Iterator[Callable]:
    """On exit, delete every table that :func:`checkpoint_to_parquet` wrote inside the block.

    Without a scope, these tables last until the application exits. Yields a callable,
    ``run_in_outer_scope(func, *args)``, for calls whose tables must outlive the block.
    """
    run_in_outer_scope = copy_context().run
    scratch_folders = []
    token = _SCRATCH_SCOPE.set(scratch_folders)
    try:
        yield run_in_outer_scope
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in scratch_folders:
            folder.discard()


def _write_scratch(rows: DataFrame, **options: str) -> tuple[Folder, DataFrame]:
    folder = Folder(rows.sparkSession, new_checkpoint_path(rows.sparkSession))
    rows.write.options(**options).parquet(folder.path)
    folder.discard_on_exit()
    if (scratch_folders := _SCRATCH_SCOPE.get()) is not None:
        scratch_folders.append(folder)
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
