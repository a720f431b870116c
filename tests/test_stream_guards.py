"""Check that streaming jobs enforce a single writer per folder and consistent settings across runs."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bintally.errors import SettingsMismatchError, StateLockedError
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.streaming.bins import CycleStatusJob, LastActivityJob
from bintally.streaming.job import read_feed_stream
from bintally.streaming.movements import HourlyMovementsJob
from bintally.workspace.leases import Lease
from tests.support import to_multiset


@pytest.fixture
def inbox(spark, tmp_path):
    def create_stream(feed: str = "inventory_txns"):
        (tmp_path / feed).mkdir(exist_ok=True)
        return read_feed_stream(spark, feed, str(tmp_path / feed))

    yield create_stream
    for query in spark.streams.active:
        query.stop()


def create_hourly_job(folder, interval=None) -> HourlyMovementsJob:
    return HourlyMovementsJob(folder / "job", DEFAULT_CONFIG, interval)


def test_concurrent_job_is_rejected_until_first_job_stops(folder, inbox):
    job = create_hourly_job(folder, "1 second")
    active_query = job.start(inbox())
    for competing_job in (job, create_hourly_job(folder)):
        with pytest.raises(StateLockedError, match="is held by"):
            competing_job.start(inbox())
    assert not active_query.awaitTermination(1)
    active_query.stop()
    create_hourly_job(folder).start(inbox()).awaitTermination()


def test_job_releases_lease_without_await_termination(folder, inbox):
    create_hourly_job(folder).start(inbox())
    release_marker = folder / "job/_leases/0000000001/released"
    deadline = time.time() + 60
    while not release_marker.exists() and time.time() < deadline:
        time.sleep(0.05)
    with Lease(folder / "job") as lease:
        lease.guard()


def test_batch_is_reprocessed_by_successor_after_lease_takeover(
    folder, inbox, awkward_data
):
    def apply_after_lease_takeover(batch_df):
        os.utime(Path(folder.path, "job/_leases/0000000001/renewed"), (0, 0))
        with Lease(folder / "job"):
            HourlyMovementsJob.apply(stalled_job, batch_df)

    stream_df = inbox()
    stalled_job = create_hourly_job(folder)
    successor_job = create_hourly_job(folder)
    txns_table = pq.read_table(f"{awkward_data}/inventory_txns.parquet")
    pq.write_table(txns_table, f"{folder}/inventory_txns/all.parquet")
    stalled_job.apply = apply_after_lease_takeover
    with pytest.raises(StreamingQueryException, match="taken over"):
        stalled_job.start(stream_df).awaitTermination()
    assert stalled_job.hours.read().isEmpty()

    reference_job = create_hourly_job(folder / "elsewhere")
    for job in (successor_job, reference_job):
        job.start(inbox()).awaitTermination()
    assert (
        to_multiset(successor_job.hours.read())
        == to_multiset(reference_job.hours.read())
        != to_multiset([])
    )


@pytest.mark.parametrize(
    ("kind", "feeds", "change"),
    [
        (LastActivityJob, ["inventory_txns", "container_txns"], {"site": "ASRS-2"}),
        (
            CycleStatusJob,
            ["audit_lines"],
            {"start": DEFAULT_CONFIG.start + timedelta(days=1)},
        ),
    ],
)
def test_settings_mismatch_raises_and_leaves_folder_unlocked(
    spark, folder, inbox, awkward_data, kind, feeds, change
):
    def run_job(**overrides) -> None:
        warehouse = Warehouse.open(
            spark, awkward_data, replace(DEFAULT_CONFIG, **overrides)
        )
        kind(folder / "job", warehouse).start(*map(inbox, feeds)).awaitTermination()

    run_job()
    with pytest.raises(
        SettingsMismatchError, match=f"was filled with {next(iter(change))}"
    ):
        run_job(**change)
    run_job(bin_count=50)
