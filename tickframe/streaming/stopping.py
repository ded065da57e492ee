"""Stopping streams between micro-batches.

A stop request, from a signal or from code, lets the micro-batch that is
running finish and commit. The next one ends its stream before it does
anything, and an idle stream is stopped at once.
"""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_requested = threading.Event()


class StopRequested(Exception):
    """Ends a stream in place of the micro-batch that would run next."""


def request_stop() -> None:
    _requested.set()


def allow_streams() -> None:
    """Take back a stop request, so that streams can be started again."""
    _requested.clear()


@contextmanager
def _signals_request_stop() -> Iterator[None]:
    """Treat SIGTERM and SIGINT as stop requests meanwhile, if this is the main thread, which alone may handle signals."""
    if threading.current_thread() is not threading.main_thread():
        yield
        return
    before = {number: signal.signal(number, lambda *_: request_stop()) for number in (signal.SIGTERM, signal.SIGINT)}
    try:
        yield
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)


def stoppable(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that ends its stream once a stop is requested."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _requested.is_set():
            raise StopRequested(f"stopped before micro-batch {batch_id}")
        handler(batch, batch_id)

    return handle


def wait_for(*queries: StreamingQuery) -> None:
    """Wait until all streams have ended or a stop request has ended them; if one fails, stop the others and raise its error.

    SIGTERM and SIGINT count as stop requests meanwhile.
    """
    with _signals_request_stop():
        while running := [q for q in queries if q.isActive]:
            failed = any(not q.isActive and q.exception() is not None for q in queries)
            for query in running:
                if failed or _requested.is_set() and not query.status["isTriggerActive"]:
                    query.stop()
            running[0].awaitTermination(1)
    for query in queries:
        if query.exception() is not None and not _requested.is_set():
            raise query.exception()
