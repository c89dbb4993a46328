"""An expiring lease that prevents concurrent runs of a job without leaving a stale lock after a crash."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from tagrip.sources.journal import RecordExistsError, Journal

LEASE_DURATION = timedelta(minutes=1)


class LeaseHeldError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def lease(
    spark: SparkSession, folder: str, term: timedelta = LEASE_DURATION
) -> Iterator[None]:
    """Hold the lease in ``folder`` for the duration of the ``with`` block, or raise LeaseHeldError.

    A background thread renews the lease. If the process dies, the lease expires after ``term``.
    """
    commit_log = Journal(spark, folder)
    ttl_seconds = term.total_seconds()
    previous_lease_id = commit_log.latest()
    if (
        previous_lease_id
        and time.time() - commit_log.stamped_at(previous_lease_id) < ttl_seconds
    ):
        raise LeaseHeldError(
            f"{folder} is held by {commit_log.read(previous_lease_id)['holder']}"
        )
    lease_id = previous_lease_id + 1
    try:
        commit_log.add(lease_id, {"holder": spark.sparkContext.applicationId})
    except RecordExistsError as error:
        raise LeaseHeldError(f"{folder} has just been taken by another run") from error

    stop_event = threading.Event()

    def renew() -> None:
        while not stop_event.wait(ttl_seconds / 4):
            commit_log.stamp(lease_id, time.time())

    renewal_thread = threading.Thread(target=renew, name="lease-renewal", daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        commit_log.stamp(lease_id, 0)
