"""Running, stopping and draining streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def committed_batches(query: StreamingQuery, first: int = 0) -> int:
    """Micro-batches finished since batch number ``first``."""
    progress = query.lastProgress
    return progress["batchId"] + 1 - first if progress else 0


def _check_time(deadline: float | None, waited_for: str) -> None:
    if deadline is not None and time.monotonic() > deadline:
        raise TimeoutError(f"the stream still runs; waited for {waited_for}")


def stop_gracefully(query: StreamingQuery, poll_s: float = 0.2, timeout_s: float | None = None) -> None:
    """Stop after the running micro-batch is written, so an interrupt loses nothing.

    Progress of the finished batches is in the checkpoint; a restart resumes
    from the first batch not committed. With a time limit, a batch that takes
    longer raises ``TimeoutError`` and goes on.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while query.isActive and query.status.get("isTriggerActive"):
        _check_time(deadline, "its running micro-batch")
        time.sleep(poll_s)
    query.stop()


def run_batches(query: StreamingQuery, batches: int, poll_s: float = 0.2, timeout_s: float | None = None) -> None:
    """Let ``query`` finish ``batches`` micro-batches (or end), then stop it gracefully."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while query.isActive and not query.recentProgress:
        _check_time(deadline, "its first micro-batch")
        time.sleep(poll_s)
    first = query.recentProgress[0]["batchId"] if query.recentProgress else 0
    while query.isActive and committed_batches(query, first) < batches:
        _check_time(deadline, f"{batches} micro-batches")
        time.sleep(poll_s)
    stop_gracefully(query, poll_s, timeout_s)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until a query started with an ``availableNow`` trigger has processed everything.

    Raises the query's own error, or ``TimeoutError`` if a time limit is given and passes first.
    """
    ended = query.awaitTermination() if timeout_s is None else query.awaitTermination(timeout_s)
    if ended is False:
        raise TimeoutError("the stream still runs, so its output is not complete")
    if query.exception() is not None:
        raise query.exception()
