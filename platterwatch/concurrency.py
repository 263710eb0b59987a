"""Run independent Spark jobs concurrently to make use of idle executor cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the steps in a thread pool and return their results in input order.

    Exceptions propagate only after all steps have finished. Each step inherits the caller's job
    group and `transient_scratch` context.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
        return [future.result() for future in futures]
