"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently, so that each can use the cores that the others leave idle.

    Actions inherit the caller's job group and tags. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
