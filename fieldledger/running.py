"""Helpers for running Spark actions concurrently and retrying transient failures."""

import logging
import re
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

# Matches Spark's error message for a job that was killed or whose session was stopped.
_JOB_CANCELLED_PATTERN = re.compile(r"Job \d+ cancelled")


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: up to ``attempts`` tries, with a delay that starts at ``wait`` seconds and doubles."""

    attempts: int = 5
    wait: float = 2.0

    def run(self, action: Callable[[], T]) -> T:
        """Return the result of ``action``, or raise its last exception once all attempts are exhausted.

        Only I/O and Spark job failures are retried. Analysis errors and cancellations are raised immediately.
        """
        for attempt in range(1, self.attempts):
            try:
                return action()
            except (OSError, Py4JJavaError, PySparkException) as exc:
                if isinstance(exc, AnalysisException) or _JOB_CANCELLED_PATTERN.search(
                    str(exc)
                ):
                    raise
                delay = self.wait * 2 ** (attempt - 1)
                log.warning(
                    "attempt %d failed, next in %.0f s: %.300s", attempt, delay, exc
                )
                time.sleep(delay)
        return action()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
