"""Run independent Spark actions concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8


class BackgroundActions:
    """Context manager that runs actions in a thread pool and raises the first failure on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
        self._started: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown()
        self.raise_failure()

    def start(self, action: Callable, *args: object) -> Future:
        """Submit ``action`` with its own copy of the caller's job group and scheduler pool."""
        thread_target = inheritable_thread_target(self._spark)(action)
        self._started.append(self._pool.submit(thread_target, *args))
        return self._started[-1]

    def raise_failure(self, wait: bool = False) -> None:
        """Raise the first failure among completed actions. With ``wait``, block on pending ones."""
        for future in self._started:
            if wait or future.done():
                future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return results in order. Failures raise after all finish."""
    with BackgroundActions(spark) as background:
        futures = [background.start(action) for action in actions]
    return [future.result() for future in futures]
