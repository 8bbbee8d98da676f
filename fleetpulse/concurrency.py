"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling the caller cancels them too. All
    actions run to completion before the first exception is raised.
    """
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(wrapped_actions), 1)) as pool:
        futures = [pool.submit(action) for action in wrapped_actions]
    return [future.result() for future in futures]
