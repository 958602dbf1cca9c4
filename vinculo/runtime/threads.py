"""Run independent Spark actions concurrently, so that a small one doesn't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import InheritableThread
from pyspark.sql import SparkSession


@contextmanager
def alongside(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run ``actions`` in background threads, join them on exit, and re-raise their first error.

    The threads inherit the caller's job group and scratch scope.
    """
    errors = []

    def run_action(action: Callable[[], object]) -> None:
        try:
            action()
        except Exception as error:
            errors.append(error)

    with ExitStack() as stack:
        for action in actions:
            thread = InheritableThread(
                copy_context().run, args=(run_action, action), session=spark
            )
            thread.start()
            stack.callback(thread.join)
        yield
    if errors:
        raise errors[0]
