"""Utilities for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    *,
    max_workers: int = 10,
) -> list[Result]:
    """Run actions in a thread pool and return their results in input order.

    Fitting a model runs many short jobs and leaves the cluster idle between them, so concurrent
    fits improve utilization. All actions inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class CacheBudget:
    """Tracks the bytes that concurrent actions expect to cache on the executors."""

    def __init__(self) -> None:
        self._held = 0
        self._freed = Condition()

    @contextmanager
    def room_for(self, n_bytes: int, limit: int) -> Iterator[None]:
        """Reserve ``n_bytes``, blocking until the total fits ``limit`` or nothing is reserved."""
        with self._freed:
            self._freed.wait_for(
                lambda: not self._held or self._held + n_bytes <= limit
            )
            self._held += n_bytes
        try:
            yield
        finally:
            with self._freed:
                self._held -= n_bytes
                self._freed.notify_all()
