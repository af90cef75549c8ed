"""Locking for applications that write to the same table."""

import random
import threading
import time

from cartwheel.sources.files import Location, OwnedPath

LEASE_SECONDS_CONF = "spark.cartwheel.lockLeaseSeconds"
_DEFAULT_LEASE_SECONDS = 60
_MAX_BACKOFF_SECONDS = 2.0


class WriterLock:
    """Lease-based mutual exclusion using lock files. Requires strongly consistent listings.

    A writer creates its lock file and then lists the directory. It acquires the lock if there is no
    other unexpired lock file; otherwise it deletes its own and retries with backoff. The holder
    keeps renewing its lease, and a crashed writer's lease expires after
    ``spark.cartwheel.lockLeaseSeconds``.
    """

    def __init__(self, table: Location):
        self._folder = table / "_locks"
        self._lease = float(
            table.spark.conf.get(LEASE_SECONDS_CONF, str(_DEFAULT_LEASE_SECONDS))
        )
        self._claim = OwnedPath(self._folder)
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)
        self._renewed_at = 0.0

    def __enter__(self) -> "WriterLock":
        backoff_seconds = 0.05
        while not self._try_claim():
            time.sleep(random.uniform(0, backoff_seconds))
            backoff_seconds = min(2 * backoff_seconds, _MAX_BACKOFF_SECONDS)
        self._renewer.start()
        return self

    def __exit__(self, *_) -> None:
        self._released.set()
        self._renewer.join()
        self._claim.remove()

    def confirm(self) -> None:
        """Raise if the lease may have expired. Call this just before publishing."""
        if self._has_lapsed():
            raise TimeoutError(f"the lock in {self._folder.path} was lost")

    def _has_lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at >= self._lease

    def _write_claim(self) -> None:
        started_at = time.monotonic()
        self._claim.location.write_bytes()
        self._renewed_at = started_at

    def _try_claim(self) -> bool:
        self._write_claim()
        lock_mtimes = self._folder.file_times()
        now = lock_mtimes.pop(self._claim.location.name)
        if all(now - mtime > self._lease for mtime in lock_mtimes.values()):
            return True
        self._claim.remove()
        return False

    def _renew(self) -> None:
        while not self._released.wait(self._lease / 4) and not self._has_lapsed():
            self._write_claim()
