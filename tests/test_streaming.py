"""Check that streaming jobs produce correct tables regardless of row order and after a crash.

The edge-case feeds are split randomly into two batches, so duplicates and late rows span both.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bintally.plans import warehouse_sql
from bintally.plans.loads_sql import FETCH_VALIDATION_SQL
from bintally.plans.tasks_sql import GROUP_QUEUE_SQL
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.streaming.bins import CycleStatusJob, LastActivityJob, NextBinsJob
from bintally.streaming.fetches import PageAssemblyJob
from bintally.streaming.interference import CountInterferenceJob
from bintally.streaming.job import read_feed_stream
from bintally.streaming.movements import (
    BinVisitsJob,
    HourlyMovementsJob,
    MovementIngestionJob,
)
from bintally.vocabulary import MOVEMENT_TYPES
from bintally.workspace.locations import Location
from bintally.workspace.tables import DatePartitionedLog, KeyedTable
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_feed,
    run_sql,
    create_df,
    utc,
    write_feeds,
)

DAY = timedelta(hours=24)


@pytest.fixture
def warehouse(spark, awkward_data):
    return Warehouse.open(spark, awkward_data)


@pytest.fixture
def query(awkward_data):
    return lambda sql: run_sql(awkward_data, sql).to_pylist()


@pytest.fixture
def run_with_a_crash(spark, awkward_data, tmp_path, monkeypatch):
    """Run a job over two batches, failing the second after its first write and then retrying it."""

    def fail_after_write(write_fn):
        def write_then_fail(table, df):
            write_fn(table, df)
            raise OSError("power cut")

        return write_then_fail

    def run_job(job, *feeds: str) -> None:
        def write_batch(batch_no: int) -> None:
            for feed in feeds:
                rows = pq.read_table(f"{awkward_data}/{feed}.parquet")
                (tmp_path / "inbox" / feed).mkdir(parents=True, exist_ok=True)
                batch = rows.take(list(range(batch_no, len(rows), 2)))
                pq.write_table(batch, tmp_path / "inbox" / feed / f"{batch_no}.parquet")

        def process_available() -> None:
            streams = [
                read_feed_stream(spark, feed, str(tmp_path / "inbox" / feed))
                for feed in feeds
            ]
            job.start(*streams).awaitTermination()

        write_batch(0)
        process_available()
        write_batch(1)
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", fail_after_write(KeyedTable.upsert))
            patch.setattr(
                DatePartitionedLog,
                "append",
                fail_after_write(DatePartitionedLog.append),
            )
            with pytest.raises(StreamingQueryException, match="power cut"):
                process_available()
        process_available()

    return run_job


def local_date(ts):
    return ts and DEFAULT_CONFIG.local(ts).date()


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sum_quantity(rows):
    return sum(row["quantity"] or 0 for row in rows)


def test_last_activity(folder, warehouse, awkward_data, run_with_a_crash):
    job = LastActivityJob(folder, warehouse)
    run_with_a_crash(job, "inventory_txns", "container_txns")
    active_bins_sql = (
        f"FROM ({warehouse_sql.BIN_ACTIVITY_SQL}) WHERE last_activity_date IS NOT NULL"
    )
    assert_matches_sql(job.read(), awkward_data, active_bins_sql)


def test_cycle_status(folder, warehouse, query, run_with_a_crash):
    job = CycleStatusJob(folder, warehouse)
    run_with_a_crash(job, "audit_lines")
    ordered_counts = query(f"{warehouse_sql.NUMBERED_COUNTS_SQL} ORDER BY cycle_no")
    expected = []
    for bin_name, counts in group_rows(
        ordered_counts, lambda count: count["bin"]
    ).items():
        cycles = [(local_date(c["count_ts"]), c["audit_name"]) for c in counts] + [
            (None, None)
        ]
        expected.append((bin_name, len(counts), *cycles[0], *cycles[1]))
    assert to_multiset(job.read()) == to_multiset(expected)


def test_next_bins(spark, folder, awkward_data, run_with_a_crash):
    config = replace(DEFAULT_CONFIG, bin_count=3)
    job = NextBinsJob(folder, Warehouse.open(spark, awkward_data, config))
    run_with_a_crash(job, "inventory_txns", "container_txns", "audit_lines")
    assert job.read().count() == 3
    assert_matches_sql(
        job.read(), awkward_data, f"{GROUP_QUEUE_SQL} AND priority_rank <= 3"
    )


def test_movement_ingestion(folder, query, run_with_a_crash):
    def classify_outcome(row) -> str:
        if row["txn_type"] not in MOVEMENT_TYPES:
            return "other_type"
        if row["ts"] is None:
            return "no_time"
        return (
            "no_bin" if row["src_bin"] is None and row["dst_bin"] is None else "landed"
        )

    job = MovementIngestionJob(folder, DEFAULT_CONFIG)
    run_with_a_crash(job, "inventory_txns")
    distinct_txns = query("SELECT DISTINCT * FROM inventory_txns")
    daily_groups = group_rows(
        distinct_txns, lambda row: (classify_outcome(row), local_date(row["ts"]))
    )
    assert to_multiset(job.daily_totals()) == to_multiset(
        (*key, len(rows), sum_quantity(rows)) for key, rows in daily_groups.items()
    )


def test_hourly_movements(folder, query, run_with_a_crash):
    job = HourlyMovementsJob(folder, DEFAULT_CONFIG)
    run_with_a_crash(job, "inventory_txns")
    hourly_groups = group_rows(
        query(f"{warehouse_sql.MOVEMENTS_SQL} AND ts IS NOT NULL"),
        lambda row: (
            row["ts"].replace(minute=0, second=0, microsecond=0),
            row["txn_type"],
        ),
    )
    assert to_multiset(job.hours.read()) == to_multiset(
        (
            *key,
            len(rows),
            sum_quantity(rows),
            sum(row["landed_at"] > row["ts"] + DAY for row in rows),
        )
        for key, rows in hourly_groups.items()
    )


def test_bin_visits(folder, warehouse, query, run_with_a_crash):
    job = BinVisitsJob(folder, warehouse)
    run_with_a_crash(job, "inventory_txns")
    touches = query(
        f"""SELECT bin, ts FROM ({warehouse_sql.TOUCHES_SQL})
        JOIN ({warehouse_sql.STOCK_BINS_SQL}) USING (bin) WHERE ts IS NOT NULL ORDER BY ALL"""
    )
    visits = []
    for bin_name, ts in (row.values() for row in touches):
        if (
            visits
            and visits[-1][0] == bin_name
            and ts - visits[-1][2] <= timedelta(minutes=30)
        ):
            visits[-1][2:] = ts, visits[-1][3] + 1
        else:
            visits.append([bin_name, ts, ts, 1])
    assert to_multiset(job.visits()) == to_multiset(visits)


def test_count_interference(folder, warehouse, query, run_with_a_crash, monkeypatch):
    monkeypatch.setattr("bintally.streaming.interference.PAIRS_PER_LANE", 20)
    job = CountInterferenceJob(folder, warehouse)
    run_with_a_crash(job, "audit_lines", "inventory_txns")
    lines = query(f"FROM ({warehouse_sql.TYPED_LINES_SQL}) WHERE ts IS NOT NULL")
    expected = {
        (
            line["audit_name"],
            touch["bin"],
            touch["txn_id"],
            touch["txn_type"],
            touch["ts"],
        )
        for touch in query(f"FROM ({warehouse_sql.TOUCHES_SQL}) WHERE ts IS NOT NULL")
        for line in lines
        if line["bin"] == touch["bin"] and line["ts"] <= touch["ts"] < line["ts"] + DAY
    }
    assert expected and to_multiset(job.alerts()) == to_multiset(expected)


def test_alerts_are_written_exactly_once_despite_duplicates_and_replays(
    spark, folder, tmp_path, monkeypatch
):
    start = utc("2024-03-05")

    def to_timestamp(hour: int):
        return start + timedelta(hours=hour)

    def apply_batch(line_hours: list[int], movement_hours: list[int]) -> None:
        rows = [("B", to_timestamp(hour), "A", None, None) for hour in line_hours]
        rows += [
            ("B", to_timestamp(hour), None, hour, "SHIPPING") for hour in movement_hours
        ]
        schema = "bin string, ts timestamp, audit_name string, txn_id bigint, txn_type string"
        rows_with_day_no = [(*row, (row[1] - utc("1970-01-01")).days) for row in rows]
        job.apply(create_df(spark, f"{schema}, day_no bigint", rows_with_day_no))

    def simulate_crash(*args):
        raise OSError("power cut")

    data_dir = write_feeds(
        tmp_path / "site", audits=[("1", "A", None, "CONTAINER", start)]
    )
    job = CountInterferenceJob(folder / "job", Warehouse.open(spark, data_dir))
    apply_batch([10], [9, 10, 10, 20, 33, 34, 36, 39, 41])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "put", simulate_crash)
        apply_batch([12, 40], [20, 21, 64])
    apply_batch([12, 40], [20, 21, 64])
    apply_batch([12, 40], [20, 21, 64])

    expected_hours = [10, 20, 21, 33, 34, 41]
    files = (tmp_path / "job" / "alerts").rglob("part-*")
    assert (
        sorted(
            txn_id
            for file in files
            for txn_id in pq.read_table(file)["txn_id"].to_pylist()
        )
        == expected_hours
    )
    assert to_multiset(job.alerts()) == to_multiset(
        ("A", "B", hour, "SHIPPING", to_timestamp(hour)) for hour in expected_hours
    )


def test_page_assembly(folder, awkward_data, query, run_with_a_crash):
    job = PageAssemblyJob(folder)
    run_with_a_crash(job, "api_pages")
    pages_by_fetch = group_rows(
        read_feed(awkward_data, "api_pages"), lambda p: (p["fetch_id"], p["endpoint"])
    )
    expected = []
    for validation in query(FETCH_VALIDATION_SQL):
        fetch_key = validation["fetch_id"], validation["endpoint"]
        can_complete = validation["pages_missing"] and not validation["pages_bad"]
        state = (
            "complete"
            if validation["complete"]
            else "waiting" if can_complete else "failed"
        )
        fetch_times = [page["fetched_at"] for page in pages_by_fetch[fetch_key]]
        expected.append(
            (
                *fetch_key,
                state,
                len(fetch_times),
                max(fetch_times),
                validation["record_count"],
            )
        )
    assert to_multiset(job.fetches.read()) == to_multiset(expected)


@pytest.mark.parametrize(
    "make_job, feeds",
    [
        (CycleStatusJob, ["audit_lines"]),
        (NextBinsJob, ["inventory_txns", "container_txns", "audit_lines"]),
        (
            lambda folder, warehouse: HourlyMovementsJob(folder, warehouse.config),
            ["inventory_txns"],
        ),
        (BinVisitsJob, ["inventory_txns"]),
        (CountInterferenceJob, ["audit_lines", "inventory_txns"]),
        (lambda folder, warehouse: PageAssemblyJob(folder), ["api_pages"]),
    ],
    ids=["cycle_status", "next_bins", "hourly", "visits", "interference", "pages"],
)
def test_small_batch_does_not_read_full_state(
    spark, folder, tmp_path, monkeypatch, make_job, feeds
):
    def ingest_batch(row_ids: range) -> None:
        """Write and process rows spread over 200 bins, each bin with its own date and fetch ID."""
        rows = [
            (n, n % 200, f"B{n % 200}", utc("2024-03-02") + n % 200 * DAY)
            for n in row_ids
        ]
        write_feeds(
            tmp_path / "inbox" / str(row_ids.start),
            inventory_txns=[
                (n, "SHIPPING", bin_name, None, "i", None, ts, ts)
                for n, _, bin_name, ts in rows
            ],
            audit_lines=[
                (n, None, "A", str(ts), bin_name) for n, _, bin_name, ts in rows
            ],
            api_pages=[
                (n, fetch_id, "audits", 1, ts, "{}") for n, fetch_id, _, ts in rows
            ],
        )
        streams = [
            read_feed_stream(spark, feed, f"{tmp_path}/inbox/*/{feed}.parquet")
            for feed in feeds
        ]
        job.start(*streams).awaitTermination()

    def read_and_count(table, part=None, original_read=KeyedTable.read):
        rows_read.append(original_read(table, part).count())
        return original_read(table, part)

    data_dir = write_feeds(
        tmp_path / "site",
        containers=[(f"B{bin_no}", {"name": "T"}, "ASRS-1") for bin_no in range(200)],
        bin_groups=[(0, "書籍", ["T"], 2)],
        audits=[("1", "A", None, "CONTAINER", utc("2024-03-02"))],
    )
    config = replace(DEFAULT_CONFIG, bin_count=3)
    rows_read = []
    job = make_job(folder / "job", Warehouse.open(spark, data_dir, config))
    ingest_batch(range(200))
    monkeypatch.setattr(KeyedTable, "read", read_and_count)
    ingest_batch(range(300, 301))
    # Worst case: a quiet period spans two days, and each day has two stored periods.
    assert 0 < max(rows_read) <= 4


def test_next_bins_drops_recently_active_bin_and_adds_bin_with_first_activity_date(
    spark, folder, tmp_path
):
    def apply_and_list_bins(*touches: tuple[str, str]) -> list[str]:
        schema = "bin string, last_movement_ts timestamp, stow_ts timestamp, "
        schema += "audit_name string, line_no bigint, ts_raw string"
        job.apply(
            create_df(
                spark, schema, [(bin_name, utc(day)) for bin_name, day in touches]
            )
        )
        return [row.bin for row in job.read().orderBy("priority_rank").collect()]

    containers = [(bin_name, {"name": "T"}, "ASRS-1") for bin_name in "ABCD"]
    data_dir = write_feeds(
        tmp_path / "site", containers=containers, bin_groups=[(0, "書籍", ["T"], 1)]
    )
    job = NextBinsJob(
        folder, Warehouse.open(spark, data_dir, replace(DEFAULT_CONFIG, bin_count=2))
    )
    assert apply_and_list_bins(
        ("A", "2024-02-01"), ("B", "2024-03-01"), ("C", "2024-04-01")
    ) == [*"AB"]
    assert apply_and_list_bins(("D", "2024-01-01"), ("unlisted", "2023-01-01")) == [
        *"DA"
    ]
    assert apply_and_list_bins(("A", "2024-05-01")) == [*"DB"]
