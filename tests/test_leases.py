from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from threading import Barrier

import pytest

from bintally.errors import StateLockedError
from bintally.workspace.leases import Lease
from bintally.workspace.locations import Location
from bintally.workspace.tables import KeyedTable, write_table
from tests.support import to_multiset


def expire_lease(lease: Lease) -> None:
    lease.abandon()
    os.utime(lease.heartbeat.path, (0, time.time() - 3600))


def test_lease_is_exclusive_and_released_on_failure(folder):
    with pytest.raises(OSError, match="disk full"), Lease(folder):
        with pytest.raises(StateLockedError, match="is held by local-"):
            Lease(folder, term=timedelta(0)).acquire()
        raise OSError("disk full")
    with Lease(folder) as leased_folder:
        leased_folder.mark_finished()
    assert (folder / "_leases").names() == ["0000000001", "0000000002"]


def test_heartbeat_renews_active_lease(folder):
    lease = Lease(folder, term=timedelta(seconds=3))
    with lease:
        heartbeat = Path(lease.heartbeat.path)
        deadline = time.time() + 30
        os.utime(heartbeat, (0, 0))
        while heartbeat.stat().st_mtime == 0 and time.time() < deadline:
            time.sleep(0.05)
        with pytest.raises(StateLockedError):
            Lease(folder).acquire()


def test_expired_lease_takeover_fences_previous_holder(spark, folder, caplog):
    stale_lease = Lease(folder)
    stale_folder = stale_lease.acquire()
    KeyedTable(stale_folder / "ids", "id long", ["id"]).replace(spark.range(1))
    expire_lease(stale_lease)
    with Lease(folder) as leased_folder:
        assert "taking over" in caplog.text
        with pytest.raises(StateLockedError, match="taken over"):
            KeyedTable(stale_folder / "ids", "id long", ["id"]).upsert(spark.range(5))
        with pytest.raises(StateLockedError, match="taken over"):
            write_table(spark.range(5), stale_folder, "report")
        stale_lease.release()
        with pytest.raises(StateLockedError, match="is held"):
            Lease(folder).acquire()
        assert to_multiset(
            KeyedTable(leased_folder / "ids", "id long", ["id"]).read()
        ) == to_multiset([(0,)])
        assert not leased_folder.output("report").exists()


def test_exactly_one_concurrent_acquire_succeeds(folder, monkeypatch):
    leases = [Lease(folder) for _ in range(6)]
    barrier = Barrier(6, timeout=60)

    def exists_with_barrier(location, original_exists=Location.exists):
        found = original_exists(location)
        if location.path.endswith("0000000001"):
            barrier.wait()
        return found

    monkeypatch.setattr(Location, "exists", exists_with_barrier)
    with ThreadPoolExecutor(len(leases)) as pool:
        errors = [
            future.exception()
            for future in [pool.submit(lease.acquire) for lease in leases]
        ]
    leases[errors.index(None)].release()
    assert sum(isinstance(error, StateLockedError) for error in errors) == 5
