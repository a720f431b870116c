"""Single-writer locking for a folder, coordinated only through the file system.

Leases are numbered folders under ``_leases``, and the highest number is the current lease. A run
claims the next number with a rename, which only one concurrent run can win. The holder renews the
lease with a heartbeat; if it dies, the lease expires after its term and the next run takes over.
Lease age is measured with the storage's clock, so clock skew between machines does not matter.

A stalled run may resume after its lease was taken over. Writes through a guarded folder are
therefore fenced: each first checks that no newer lease exists.
"""

from __future__ import annotations

import logging
import socket
import threading
import uuid
from contextlib import suppress
from datetime import timedelta

from bintally.errors import StateLockedError
from bintally.workspace.locations import Location

log = logging.getLogger(__name__)

LEASES_DIR = "_leases"

_HOLDER = "holder"
_RENEWED = "renewed"
_RELEASED = "released"
_RENEWALS_PER_TERM = 5


class Lease:
    """An exclusive write lease on a folder. As a context manager, it returns the guarded folder.

    Args:
        term: Time from the last renewal until the lease expires, and therefore how long a crashed
            run blocks the folder. It should exceed the longest expected pause of a live driver.
    """

    def __init__(
        self, folder: Location, term: timedelta = timedelta(minutes=5)
    ) -> None:
        self._folder, self._term = folder, term
        self._leases = Location(folder.spark, folder.path) / LEASES_DIR
        self._number = 0
        self._ended = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> Location:
        return self.acquire()

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    @property
    def heartbeat(self) -> Location:
        """The file whose modification time records the last renewal."""
        return self._numbered(self._number) / _RENEWED

    def acquire(self) -> Location:
        """Acquire the lease and return the folder with all writes to it guarded.

        Raises:
            StateLockedError: Another run holds the lease or has just won the race to acquire it.
        """
        token = uuid.uuid4().hex
        app_id = self._folder.spark.sparkContext.applicationId
        claim = self._leases / f"claim-{token}"
        holder_name = f"{app_id} on {socket.gethostname()}"
        term_seconds = self._term.total_seconds()
        try:
            (claim / _HOLDER).write_json(
                {"token": token, "name": holder_name, "term_seconds": term_seconds}
            )
            (claim / _RENEWED).write_bytes(b"\n")
            last_number = max(map(int, self._leases.names("[0-9]*")), default=0)
            if last_number:
                self._require_ended(self._numbered(last_number), claim / _RENEWED)
            next_lease = self._numbered(last_number + 1)
            with suppress(FileExistsError):
                claim.move_to(next_lease)
            # A rename that loses the race moves into the winner's folder instead of failing.
            if (winner := (next_lease / _HOLDER).read_json())["token"] != token:
                raise StateLockedError(f"{self._folder} is held by {winner['name']}")
        finally:
            claim.file_system.delete(claim.hadoop_path, True)
        self._number = last_number + 1
        self._renewer.start()
        return self._folder.guarded(self._confirm)

    def release(self) -> None:
        """Release the lease so that the next run can acquire it immediately."""
        self.abandon()
        (self._numbered(self._number) / _RELEASED).write_bytes(b"")

    def abandon(self) -> None:
        """Stop renewing the lease and let it expire, as it would after a crash."""
        self._ended.set()
        self._renewer.join()

    def _numbered(self, number: int) -> Location:
        return self._leases / f"{number:010d}"

    def _require_ended(self, lease: Location, clock_file: Location) -> None:
        if (lease / _RELEASED).exists():
            return
        holder = (lease / _HOLDER).read_json()
        heartbeat_age = clock_file.modified_at() - (lease / _RENEWED).modified_at()
        if heartbeat_age.total_seconds() <= holder["term_seconds"]:
            raise StateLockedError(f"{self._folder} is held by {holder['name']}")
        log.warning(
            "taking over %s from %s, silent for %s",
            self._folder,
            holder["name"],
            heartbeat_age,
        )

    def _confirm(self) -> None:
        if self._numbered(self._number + 1).exists():
            raise StateLockedError(f"{self._folder} was taken over by another run")

    def _keep_renewing(self) -> None:
        while not self._ended.wait(self._term.total_seconds() / _RENEWALS_PER_TERM):
            try:
                self.heartbeat.write_bytes(b"\n")
            except Exception:
                log.warning(
                    "could not renew the lease on %s", self._folder, exc_info=True
                )
