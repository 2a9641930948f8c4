"""Run independent Spark actions concurrently to make use of idle executors."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently in the caller's job group and scratch scope, and return their results in order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
