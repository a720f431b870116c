"""Check that merges are idempotent and that incremental merges match a single full merge."""

from __future__ import annotations

from dataclasses import replace

import pytest

from bintally.plans import upkeep, upkeep_sql
from bintally.plans.warehouse import DEFAULT_CONFIG
from bintally.sources.layouts import STATUS_REPORT
from bintally.workspace.tables import KeyedTable
from tests import small_site
from tests.awkward_feeds import generate_edge_case_feeds
from tests.support import assert_matches_sql, to_multiset, run_sql, utc, write_feeds

FEEDS = generate_edge_case_feeds(seed=2)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_feeds(tmp_path / "all", **FEEDS)


@pytest.fixture
def early_fetches(tmp_path) -> str:
    pages = [page for page in FEEDS["api_pages"] if page[1] < 10]
    return write_feeds(tmp_path / "early", **FEEDS | {"api_pages": pages})


@pytest.mark.parametrize(
    "merge, sql",
    [
        (upkeep.merge_movement_log, upkeep_sql.MERGED_LOG_TOTALS_SQL),
        (upkeep.merge_audit_statuses, upkeep_sql.STATUS_HISTORY_SQL),
    ],
    ids=["movement_log", "audit_statuses"],
)
def test_fetch_merge_is_incremental_and_idempotent(
    spark, folder, data_dir, early_fetches, merge, sql
):
    merge(spark, early_fetches, folder=folder.path)
    for _ in range(2):
        assert_matches_sql(merge(spark, data_dir, folder=folder.path), data_dir, sql)


@pytest.mark.parametrize(
    "merge, sql",
    [
        (upkeep.merge_containers, upkeep_sql.MERGED_CONTAINERS_SQL),
        (upkeep.merge_audit_statuses, upkeep_sql.STATUS_HISTORY_SQL),
    ],
    ids=["containers", "audit_statuses"],
)
def test_merge_handles_out_of_order_and_late_arriving_pages(
    spark, folder, tmp_path, data_dir, merge, sql
):
    def assign_batch(fetch_id: int, page_no: int) -> int:
        return 2 if page_no == 1 and fetch_id % 3 == 0 else int(fetch_id < 10)

    for batch_id in range(3):
        pages = [
            page
            for page in FEEDS["api_pages"]
            if assign_batch(page[1], page[3]) == batch_id
        ]
        batch_dir = write_feeds(
            tmp_path / str(batch_id), **FEEDS | {"api_pages": pages}
        )
        merged_df = merge(spark, batch_dir, folder=folder.path).drop("outcome")
    assert to_multiset(merged_df) == to_multiset(
        run_sql(data_dir, sql).select(merged_df.columns).to_pylist()
    )


def test_activity_load_reads_only_rows_ingested_since_last_load(
    spark, folder, tmp_path
):
    def load(*rows: tuple[str, str, str]) -> dict:
        moves = [
            (0, "MOVE", name, "ASRS-1", utc(event_ts), utc(ingest_ts))
            for name, event_ts, ingest_ts in rows
        ]
        feeds_dir = write_feeds(tmp_path / str(len(rows)), container_txns=moves)
        state_df = upkeep.merge_activity_state(spark, feeds_dir, folder=folder.path)
        return dict(state_df.select("bin", "changed_in_load").collect())

    first_batch = [("A", "2024-03-01", "2024-03-02"), ("B", "2024-03-01", "2024-03-02")]
    assert load(*first_batch) == {"A": 1, "B": 1}
    second_batch = [
        ("A", "2024-02-01", "2024-04-01"),
        ("B", "2024-03-02", "2024-03-02"),
    ]
    assert load(
        *first_batch, *second_batch, ("unread", "2024-01-01", "2024-01-01")
    ) == {"A": 1, "B": 2}


def test_merge_containers_is_idempotent(spark, folder, data_dir):
    first_df = upkeep.merge_containers(spark, data_dir, folder.path)
    rerun_df = upkeep.merge_containers(spark, data_dir, folder.path)
    assert to_multiset(rerun_df) == to_multiset(
        (*row, "unchanged") for row in to_multiset(first_df.drop("outcome"))
    )


def test_stow_times_advance_without_transaction_log(
    spark, folder, tmp_path, data_dir, early_fetches
):
    upkeep.merge_stow_times(spark, early_fetches, folder=folder.path)
    pages_only_dir = write_feeds(tmp_path / "pages", api_pages=FEEDS["api_pages"])
    merged_df = upkeep.merge_stow_times(spark, pages_only_dir, folder=folder.path)
    expected = run_sql(data_dir, upkeep_sql.MERGED_STOW_TIMES_SQL).select(
        ["bin", "stow_ts"]
    )
    assert to_multiset(merged_df.select("bin", "stow_ts")) == to_multiset(
        expected.to_pylist()
    )


def test_stock_history_builds_incrementally_from_snapshots(
    spark, folder, tmp_path, data_dir
):
    past_inventory = FEEDS["past_inventory"]
    for day in ("2024-03-01", "2024-04-01"):
        snapshot_rows = [row[1:] for row in past_inventory if row[0] == utc(day)]
        config = replace(DEFAULT_CONFIG, run_time=utc(day))
        snapshot_dir = write_feeds(tmp_path / day, inventory=snapshot_rows)
        upkeep.merge_stock_history(spark, snapshot_dir, config, folder.path)
    for _ in range(2):
        history_df = upkeep.merge_stock_history(spark, data_dir, folder=folder.path)
        assert_matches_sql(history_df, data_dir, upkeep_sql.STOCK_HISTORY_SQL)


def test_refresh_reports_added_and_removed_bins(spark, folder, tmp_path):
    def refresh(name: str, **overrides) -> list[tuple]:
        feeds_dir = write_feeds(tmp_path / name, **small_site.FEEDS | overrides)
        upkeep.refresh_status_report(spark, feeds_dir, folder=folder.path)
        changes_df = spark.read.parquet(str(tmp_path / "report_changes"))
        return sorted(to_multiset(changes_df.select("bin", "change")))

    refresh(
        "before",
        containers=[*small_site.FEEDS["containers"][2:], ("gone", None, "ASRS-1")],
    )
    assert refresh("now") == [("B1", "added"), ("gone", "removed")]
    assert refresh("again") == []
    report_table = KeyedTable(folder / "status_report", STATUS_REPORT.schema, ["bin"])
    assert to_multiset(report_table.read()) == to_multiset(small_site.EXPECTED_REPORT)
