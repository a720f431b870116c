"""Check that incremental runs match a full recompute, however the API pages are batched."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import udf

from bintally.errors import (
    EmptyInputError,
    OngoingAuditError,
    SettingsMismatchError,
    StateLockedError,
)
from bintally.plans import incremental, loads, upkeep
from bintally.plans.incremental import (
    StoredState,
    campaign_incremental_run,
    run_from_state,
)
from bintally.plans.incremental_sql import REPORT_AFTER_FETCHES_SQL
from bintally.plans.warehouse import DEFAULT_CONFIG, open_feeds
from bintally.vocabulary import CONTAINER_AUDIT
from bintally.workspace.leases import Lease
from bintally.workspace.tables import KeyedTable
from tests import small_site
from tests.awkward_feeds import generate_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_folder_contents,
    create_df,
    utc,
    write_feeds,
)


def test_handles_split_out_of_order_and_duplicate_fetches(spark, folder, tmp_path):
    feeds = generate_edge_case_feeds(seed=3)
    early_pages = [page for page in feeds["api_pages"] if page[1] >= 10 or page[3] == 2]
    late_pages = [
        page for page in feeds["api_pages"] if page not in early_pages or page[1] >= 15
    ]
    first_batch_dir = write_feeds(
        tmp_path / "first", **feeds | {"api_pages": early_pages}
    )
    campaign_incremental_run(spark, first_batch_dir, folder=folder.path)
    pages_only_dir = write_feeds(tmp_path / "second", api_pages=late_pages)
    report_df = campaign_incremental_run(spark, pages_only_dir, folder=folder.path)
    assert_matches_sql(
        report_df, write_feeds(tmp_path / "all", **feeds), REPORT_AFTER_FETCHES_SQL
    )


def test_late_arriving_fetch_replaces_record_after_crash_and_retry(
    spark, folder, tmp_path, monkeypatch
):
    def make_shipment_page(
        fetch_id: int, source_bin: str, page_count: int = 1
    ) -> tuple:
        item = {"type": "SHIPPING", "sourceContainerName": source_bin}
        # Transaction ID 1 already exists in the transaction log.
        insert_times = {90: "2024-06-10 00:00:00", 1: "2024-06-20 00:00:00"}
        items = [
            item | {"id": txn_id, "insertTime": time}
            for txn_id, time in insert_times.items()
        ]
        body = json.dumps({"items": items, "pages": page_count})
        return fetch_id, fetch_id, "inventoryTransactions", 1, utc("2024-07-01"), body

    def run_batch(*pages: tuple) -> tuple[date, date]:
        report_df = run_from_state(
            state, create_df(spark, "api_pages", pages), folder / "output"
        )
        activity_dates = dict(report_df.select("bin", "last_activity_date").collect())
        return activity_dates["B1"], activity_dates["B3"]

    state = StoredState(folder / "state", DEFAULT_CONFIG)
    state.fill(open_feeds(spark, write_feeds(tmp_path / "data", **small_site.FEEDS)))
    assert run_batch(
        make_shipment_page(2, "B1"), make_shipment_page(0, "B2", page_count=2)
    ) == (date(2024, 6, 10), None)
    rejected_df = spark.read.parquet(
        f"{state.folder}/rejected_inventoryTransactions_fetches"
    )
    assert to_multiset(rejected_df.drop("endpoint")) == to_multiset(
        [(0, "missing_page")]
    )

    def fail_after_timestamp_upsert(table, df, original_upsert=KeyedTable.upsert):
        result = original_upsert(table, df)
        if "fetched_ts" in table.columns:
            raise OSError("power cut")
        return result

    outputs_before = read_folder_contents(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(KeyedTable, "upsert", fail_after_timestamp_upsert)
        run_batch(make_shipment_page(1, "B3"))
    assert read_folder_contents(tmp_path / "output") == outputs_before
    assert run_batch(make_shipment_page(1, "B3")) == (
        date(2024, 1, 11),
        date(2024, 6, 10),
    )


def make_fetch_row(fetch_id: int, endpoint: str, items: list[dict]) -> tuple:
    body = json.dumps({"items": items, "pages": 1})
    return fetch_id, fetch_id, endpoint, 1, utc("2024-07-01"), body


def create_populated_state(spark, folder, tmp_path) -> StoredState:
    state = StoredState(folder / "state", DEFAULT_CONFIG)
    state.fill(open_feeds(spark, write_feeds(tmp_path / "data", **small_site.FEEDS)))
    return state


def test_batch_scans_logged_ids_and_applied_fetches_once(
    spark, folder, tmp_path, monkeypatch
):
    def apply_batch(fetch_id: int, *txn_ids: int | None) -> None:
        item = {"type": "SHIPPING", "sourceContainerName": "B3"}
        items = [
            item | {"id": n, "insertTime": f"2024-06-0{fetch_id} 00:00:00"}
            for n in txn_ids
        ]
        pages = [
            make_fetch_row(fetch_id, "inventoryTransactions", items),
            incomplete_fetch,
        ]
        with state.applying(create_df(spark, "api_pages", pages)):
            pass

    def spy_read(table, part=None, original_read=KeyedTable.read):
        df = original_read(table, part)
        name = table.folder.path.rpartition("/")[2]
        if name not in row_counters or (name == "logged_ids" and part is None):
            return df
        counter = row_counters[name]
        count_udf = udf(lambda: counter.add(1) is None, "boolean").asNondeterministic()
        return df.filter(count_udf())

    state = create_populated_state(spark, folder, tmp_path)
    incomplete_fetch = (9, 9, "inventoryTransactions", 2, utc("2024-07-01"), None)
    apply_batch(1, 1, 7)
    table_names = ("logged_ids", "applied_inventoryTransactions")
    row_counters = {name: spark.sparkContext.accumulator(0) for name in table_names}
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", spy_read)
        apply_batch(2, 1, 7, 7, None, 70_000, 70_000)

    assert [counter.value for counter in row_counters.values()] == [3, 1]
    assert sorted(row.txn_id for row in state.transactions().collect()) == [
        1,
        2,
        3,
        7,
        70_000,
    ]
    rejected_df = spark.read.parquet(
        f"{state.folder}/rejected_inventoryTransactions_fetches"
    )
    assert to_multiset(rejected_df.drop("endpoint")) == to_multiset(
        [(9, "missing_page")]
    )


def test_feed_without_new_pages_skips_commit_but_reports_rejected_fetches(
    spark, folder, tmp_path
):
    def apply_and_count_commits(*pages: tuple) -> list[int]:
        with state.applying(create_df(spark, "api_pages", pages)):
            table_names = (
                "containers",
                "audits",
                "stow_times",
                "movement_times",
                "fetched_txns",
            )
            return [len((state.folder / name).finished_names()) for name in table_names]

    state = create_populated_state(spark, folder, tmp_path)
    incomplete_fetch = (9, 9, "audits", 2, utc("2024-07-01"), None)
    assert apply_and_count_commits(
        incomplete_fetch, make_fetch_row(5, None, []), make_fetch_row(6, "unknown", [])
    ) == [1, 2, 1, 1, 0]
    txn_page = make_fetch_row(
        1, "inventoryTransactions", [{"id": n, "type": None} for n in (7, 7, None)]
    )
    assert (
        apply_and_count_commits(txn_page, txn_page)
        == apply_and_count_commits()
        == [1, 2, 1, 2, 1]
    )

    assert sorted(row.txn_id for row in state.transactions().collect()) == [1, 2, 3, 7]
    rejected_df = spark.read.parquet(f"{state.folder}/rejected_audits_fetches")
    assert to_multiset(rejected_df.drop("endpoint")) == to_multiset(
        [(9, "missing_page")]
    )
    assert spark.read.parquet(f"{state.folder}/rejected_containers_fetches").isEmpty()


def test_run_reads_counts_from_state_instead_of_audit_lines(
    spark, folder, tmp_path, monkeypatch
):
    edge_case_lines = [
        (90, "ASRS-1", "Late", "2024-06-02 00:00:00", "B1"),
        (91, "ASRS-1", "Late", "2024-06-01 00:00:00", "B1"),
        (92, "ASRS-1", "Late", None, "B3"),
        (93, "ASRS-1", "Late", "0001-01-01 00:00:00+09:00", "elsewhere"),
        (94, "ASRS-1", "Late", "", None),
        (95, "ASRS-1", None, "2024-06-01 00:00:00", "B1"),
    ]
    audit = {
        "name": "Late",
        "type": CONTAINER_AUDIT,
        "createTime": "2024-06-01 00:00:00",
    }
    pages = [
        make_fetch_row(
            1, "audits", [audit | {"id": "late"}, audit | {"id": "namesake"}]
        )
    ]
    lines = [*small_site.FEEDS["audit_lines"], *edge_case_lines, *edge_case_lines]
    feeds = small_site.FEEDS | {"audit_lines": lines, "api_pages": pages}
    data_dir = write_feeds(tmp_path / "data", **feeds)
    state = StoredState(folder / "state", DEFAULT_CONFIG)
    state.fill(open_feeds(spark, data_dir))

    lines_path = state.folder / "audit_lines.parquet"
    backup_path = folder / "aside"
    lines_path.move_to(backup_path)
    report_df = run_from_state(
        state, create_df(spark, "api_pages", pages), folder / "output"
    )
    assert_matches_sql(report_df, data_dir, REPORT_AFTER_FETCHES_SQL)
    late_audit_df = report_df.filter("cycle1_audit = 'Late' and bin = 'B1'").select(
        "cycle1_date"
    )
    assert to_multiset(late_audit_df) == to_multiset([(date(2024, 6, 2),)])

    backup_path.move_to(lines_path)
    counts_from_lines = to_multiset(
        state.warehouse().counts.selectExpr("to_json(struct(*))")
    )
    for table_name in (incremental._COUNTS, "as_if_never_stored"):
        monkeypatch.setattr(incremental, "_COUNTS", table_name)
        assert (
            to_multiset(state.counts().selectExpr("to_json(struct(*))"))
            == counts_from_lines
        )


def test_rejected_run_leaves_state_and_outputs_unchanged(
    spark, folder, tmp_path, caplog
):
    def run_batch(*pages: tuple, **overrides) -> None:
        state = StoredState(folder / "state", replace(DEFAULT_CONFIG, **overrides))
        run_from_state(state, create_df(spark, "api_pages", pages), folder / "output")

    def snapshot_files() -> dict:
        return {
            path: content
            for path, content in read_folder_contents(tmp_path).items()
            if "_leases" not in path
        }

    def make_containers_page(**fields) -> tuple:
        return make_fetch_row(
            2, "containers", [{"name": f"B{i}", **fields} for i in range(10)]
        )

    feeds = open_feeds(spark, write_feeds(tmp_path / "data", **small_site.FEEDS))
    with pytest.raises(EmptyInputError, match="no containers"):
        StoredState(folder / "state", replace(DEFAULT_CONFIG, site="ASRS-l")).fill(
            feeds
        )
    StoredState(folder / "state", DEFAULT_CONFIG).fill(feeds)
    run_batch(movement_types=DEFAULT_CONFIG.movement_types[::-1], group="STD")
    assert (
        "2 bins have no activity date" in caplog.text
        and "1 counts have no" in caplog.text
    )

    files_before = snapshot_files()
    txn_page = make_fetch_row(
        1, "inventoryTransactions", [{"id": 9, "type": "SHIPPING"}]
    )
    for name, value in {
        "site": "DOCK",
        "movement_types": ("OTHER",),
        "time_format": "y",
    }.items():
        with pytest.raises(SettingsMismatchError, match=name):
            run_batch(txn_page, **{name: value})
    with Lease(folder / "state"), pytest.raises(StateLockedError):
        run_batch(txn_page)
    with pytest.raises(EmptyInputError, match="no stock bins"):
        run_batch(
            txn_page,
            make_containers_page(
                parentName="ASRS-1", descriptor={"name": "Order Tote"}
            ),
        )
    with pytest.raises(OngoingAuditError):
        run_batch(txn_page, refuse_ongoing=True)
    assert snapshot_files() == files_before


def test_transaction_log_readers_respect_config(spark, folder, tmp_path):
    base_txn = {"id": 9, "insertTime": "2024/06/30 15:00:00"}
    move_txn = {
        "type": "MOVE",
        "containerName": "B1",
        "parentContainer": "ASRS-1",
        **base_txn,
    }
    pages = [
        make_fetch_row(1, "inventoryTransactions", [base_txn]),
        make_fetch_row(2, "containerTransactions", [move_txn]),
    ]
    data_dir = write_feeds(tmp_path / "data", api_pages=pages)
    config = replace(DEFAULT_CONFIG, time_format="yyyy/MM/dd HH:mm:ss")

    stow_times_df = upkeep.merge_stow_times(spark, data_dir, config, folder.path)
    assert to_multiset(stow_times_df) == to_multiset(
        [("B1", None, utc("2024-06-30 15:00"))]
    )
    totals_df = upkeep.merge_movement_log(spark, data_dir, config, folder.path)
    assert to_multiset(totals_df) == to_multiset([(date(2024, 7, 1), 1, 1, 0)])
    assert loads.load_movement_pages(spark, data_dir, config=config).count() == 1
    with pytest.raises(SettingsMismatchError, match="site 'ASRS-1', not 'ASRS-2'"):
        upkeep.merge_stow_times(
            spark, data_dir, replace(config, site="ASRS-2"), folder.path
        )
    with Lease(folder / "stow_times"), pytest.raises(StateLockedError):
        upkeep.merge_stow_times(spark, data_dir, config, folder.path)
