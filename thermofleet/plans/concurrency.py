"""Concurrent execution of a job's independent steps, so that small steps don't leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results in order.

    If a step fails, its exception is raised only after all steps have finished.
    """
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, inheritable(step)) for step in steps]
    return [future.result() for future in futures]
