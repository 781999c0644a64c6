"""Submit independent Spark jobs concurrently, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose calls inherit the caller's job group, tags and scratch scope."""

    def __init__(self, spark: SparkSession, count: int):
        super().__init__(max(count, 1))
        self._spark = spark

    def submit(self, fn: Callable[..., Result], /, *args, **kwargs) -> Future[Result]:
        # Wrap on every call, as each wrapper holds one copy of the local properties. Threads sharing
        # a copy would overwrite each other's SQL execution id.
        wrapped_fn = inheritable_thread_target(self._spark)(fn)
        return super().submit(copy_context().run, wrapped_fn, *args, **kwargs)


def map_concurrently(
    spark: SparkSession, fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `fn` to a small number of items, one thread each, and return results in input order.

    Exceptions are raised only after all calls have finished, so no writes are still in progress
    when the caller handles the failure.
    """
    items = list(items)
    with SparkThreadPool(spark, len(items)) as pool:
        futures = [pool.submit(fn, item) for item in items]
    return [future.result() for future in futures]
