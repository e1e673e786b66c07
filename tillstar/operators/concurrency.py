"""Helpers for running independent Spark jobs concurrently, so small jobs don't leave cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from threading import Thread
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(func, *args)`. On exit, wait for all tasks and re-raise the first failure."""
    futures = []

    def submit(func: Callable, *args: Any) -> Future:
        thread_target = inheritable_thread_target(spark)(func)
        futures.append(pool.submit(copy_context().run, thread_target, *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run all functions to completion, then return their results or raise the first failure."""
    with background(spark) as submit:
        futures = [submit(func) for func in funcs]
    return [future.result() for future in futures]


def within(timeout_seconds: float, func: Callable[[], Any]) -> Any:
    """Return the result of `func`, or raise `TimeoutError` after `timeout_seconds`.

    Runs in a daemon thread, so a hung call does not block process exit.
    """
    future = Future()

    def run() -> None:
        try:
            future.set_result(func())
        except Exception as error:
            future.set_exception(error)

    Thread(target=run, daemon=True).start()
    if not wait([future], timeout_seconds).done:
        raise TimeoutError(f"no answer within {timeout_seconds} s")
    return future.result()
