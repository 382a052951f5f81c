"""Lifecycle management for streaming jobs."""

import time
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries managed as a unit. Exiting a ``with`` block stops them all."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]
    """Reads the job's output so far. Can also be called after the job has stopped."""

    def catch_up(self) -> None:
        """Block until all available input files are processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> Self:
        """Block until all queries terminate. The first failure stops the rest and is raised."""
        with self:
            running = list(self.queries)
            while running:
                # Sleep in Python rather than block in the JVM, so that Ctrl-C interrupts cleanly.
                time.sleep(_POLL_SECONDS)
                for terminated_query in [
                    query for query in running if not query.isActive
                ]:
                    terminated_query.awaitTermination()
                    running.remove(terminated_query)
        return self

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is reprocessed when the job restarts."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def start_job_group(starters: Iterable[Callable[[], StreamJob]]) -> StreamJob:
    """Start several jobs and combine them into one job that returns the union of their results.

    If a job fails to start, the jobs already started are stopped.
    """
    with ExitStack() as stack:
        jobs = [stack.enter_context(start_job()) for start_job in starters]
        stack.pop_all()
    return StreamJob(
        [query for job in jobs for query in job.queries],
        lambda: reduce(DataFrame.unionByName, (job.result() for job in jobs)),
    )
