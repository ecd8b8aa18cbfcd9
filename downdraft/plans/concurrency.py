"""Run independent fits concurrently, interleaving their short Spark jobs to reduce cluster idle time."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

MAX_THREADS = 16


def run_concurrently(
    spark: SparkSession, funcs: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run the functions in threads that inherit the caller's job group and scratch scope. Return results by key."""
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = {
            key: pool.submit(copy_context().run, with_job_group(func))
            for key, func in funcs.items()
        }
        return {key: future.result() for key, future in futures.items()}
