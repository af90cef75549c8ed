"""Ingest CSV exports as they arrive in a landing directory."""

import logging
import threading
import time
import uuid
from dataclasses import dataclass
from fnmatch import fnmatchcase

from cartwheel.plans.batch import load_csv
from cartwheel.plans.loader import LoadReport
from cartwheel.sources.files import Location, CleanupPolicy, escape_glob
from cartwheel.sources.star import Star

log = logging.getLogger(__name__)

CLAIMED, FAILED = "_claimed", "_failed"


@dataclass(frozen=True)
class FileLoadResult:
    """The outcome of loading one file, including its final path."""

    path: str | None
    report: LoadReport | None = None
    error: Exception | None = None


class LandingFolder:
    """A folder into which exports are dropped, often under the same name again and again.

    Spark's file source remembers paths and would skip every file after the first. So an arrival is
    first moved to ``_claimed`` under a unique name, which frees the watched name and serves as the
    load id. A loaded file is then retired, and a failed one goes to ``_failed``. What a stopped
    watcher left in ``_claimed`` is finished by the next one without being loaded twice, and moving
    a failed file back there retries it. Run one watcher per folder.
    """

    def __init__(
        self,
        folder: str,
        file_pattern: str,
        star: Star,
        cleanup_policy: CleanupPolicy,
        settle_seconds: float = 3.0,
        **options: bool | int | None,
    ):
        """Configure a watcher for ``file_pattern``, which is a file name or a glob.

        Files modified in the last ``settle_seconds`` are deferred to a later poll. ``options`` are
        passed to ``load_csv``.
        """
        self._folder = Location(star.spark, folder)
        self._watched_name = file_pattern
        self._star = star
        self._retire = cleanup_policy
        self._settle_seconds = settle_seconds
        self._options = options

    def poll(self) -> list[FileLoadResult]:
        """Load the available files, oldest first. A failed file does not block the others."""
        self._claim_arrivals()
        claimed_dir = self._folder / CLAIMED
        return [
            self._load(claimed_dir / name) for name in sorted(claimed_dir.file_times())
        ]

    def watch(self, stop_event: threading.Event, interval_seconds: float = 1.0) -> None:
        """Poll until ``stop_event`` is set."""
        self.poll()
        while not stop_event.wait(interval_seconds):
            self.poll()

    def _claim_arrivals(self) -> None:
        files = sorted(
            (mtime, name) for name, mtime in self._folder.file_times().items()
        )
        for mtime, name in files:
            is_settled = (
                not self._settle_seconds or time.time() - mtime >= self._settle_seconds
            )
            if is_settled and fnmatchcase(name, self._watched_name):
                unique_name = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}-{name}"
                (self._folder / name).move_to(self._folder / CLAIMED / unique_name)

    def _load(self, file: Location) -> FileLoadResult:
        try:
            report = load_csv(
                escape_glob(file.path), self._star, file.name, **self._options
            )
        except Exception as error:
            failed_file = self._folder / FAILED / file.name
            file.move_to(failed_file)
            log.error("Could not load %s: %s", failed_file.path, error)
            return FileLoadResult(failed_file.path, error=error)
        return FileLoadResult(self._retire(file), report)
