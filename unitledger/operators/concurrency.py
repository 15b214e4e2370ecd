"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent sequences of Spark actions concurrently to improve cluster utilization.

    Waits for all tasks to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), task)
            for task in tasks
        ]
    return [future.result() for future in futures]
