from __future__ import annotations

import json
import threading
from dataclasses import replace
from pathlib import Path

import pytest

from bintally.errors import MalformedFileError, PublishError, StateLockedError
from bintally.plans.warehouse import DEFAULT_CONFIG
from bintally.sources.outbox import RECONCILIATION, UNPUBLISHED, Outbox, publish_tasks
from bintally.workspace.leases import Lease
from tests.support import to_multiset, create_df

PUBLISH_CONFIG = replace(DEFAULT_CONFIG, publish=True)


def write_task_list(tmp_path, *lines: str) -> None:
    text = "\n".join(["棚卸し作業名,Bin", *lines])
    (tmp_path / "next_tasks.csv").write_text(text, encoding="utf-8")


def test_payload_preserves_bins_as_strings_in_task_list_order(folder, tmp_path):
    write_task_list(tmp_path, "T_01,Z", "T_02,NA", 'T_01,"x ""y"", z"', "T_01,007")
    assert publish_tasks(folder, PUBLISH_CONFIG).is_finished()
    assert json.loads(
        (tmp_path / "outbox" / "20240701_090000" / "T_01.json").read_text()
    ) == {
        "name": "T_01",
        "separateEmpty": False,
        "containers": [{"name": "Z"}, {"name": 'x "y", z'}, {"name": "007"}],
        "type": "CONTAINER",
    }


def test_edited_task_list_deduplicates_bins_and_reports_unpublished_rows(
    spark, folder, tmp_path
):
    unsafe_name = "_再/../" + "x" * 300
    write_task_list(
        tmp_path, ",A", "Z,B", "T,", '"",D', "T,A", "T,B", f"{unsafe_name},b", "Z,C"
    )
    sent = []

    def send(payload, target):
        payload.move_to(target)
        request = json.loads(Path(target.path).read_text(encoding="utf-8"))
        sent.append(
            (request["name"], [entry["name"] for entry in request["containers"]])
        )

    assert publish_tasks(folder, PUBLISH_CONFIG, send).payloads().count() == 3
    assert sent == [("Z", ["B", "C"]), ("T", ["A"]), (unsafe_name, ["b"])]
    unpublished_df = spark.read.parquet(str(tmp_path / UNPUBLISHED)).select(
        "record_no", "reason"
    )
    expected_reasons = {
        1: "no_task_name",
        3: "no_bin",
        4: "no_task_name",
        6: "repeated_bin",
    }
    assert dict(unpublished_df.collect()) == expected_reasons


def test_publishes_nothing_when_disabled(folder, tmp_path):
    write_task_list(tmp_path, "T_01,A")
    assert publish_tasks(folder, DEFAULT_CONFIG).payloads().isEmpty()
    assert folder.names() == ["next_tasks.csv"]


def test_rejects_task_list_from_previous_run(folder, tmp_path):
    write_task_list(tmp_path, "Audit_20240630_090000_01,A")
    with pytest.raises(PublishError, match="not a task of run 20240701_090000"):
        publish_tasks(folder, PUBLISH_CONFIG)
    assert folder.names() == ["next_tasks.csv"]


def test_retry_resumes_original_plan_without_duplicate_sends(folder, tmp_path):
    write_task_list(tmp_path, *(f"T_{i},B{i}" for i in range(98, 103)))
    sent = []

    def send(payload, target):
        payload.move_to(target)
        sent.append(target.path.rpartition("/")[2])

    def fail_after_two_sends(payload, target):
        if len(sent) == 2:
            raise OSError("connection lost")
        send(payload, target)

    with pytest.raises(PublishError, match="T_100"):
        publish_tasks(folder, PUBLISH_CONFIG, fail_after_two_sends)
    partial_outbox = Outbox(folder, PUBLISH_CONFIG.stamp)
    assert not partial_outbox.is_finished()
    assert partial_outbox.payloads().count() == 2

    write_task_list(tmp_path, "T_100,B98")
    outbox = publish_tasks(folder, PUBLISH_CONFIG, send)
    publish_tasks(folder, PUBLISH_CONFIG, send)
    assert outbox.is_finished()
    assert sent == [f"T_{i}.json" for i in range(98, 103)]
    assert to_multiset(outbox.payloads().drop("payload")) == to_multiset(
        (f"T_{i}", [f"B{i}"]) for i in range(98, 103)
    )
    assert to_multiset(outbox.reconciliation().select("outcome", "file_rows")) == {
        ("added", 1): 5
    }


def test_reconciliation_covers_all_planned_and_listed_bins(
    spark, folder, tmp_path, caplog
):
    planned_rows = [
        (name, rank, "T", rank) for rank, name in enumerate("ABCDE", start=1)
    ]
    schema = "bin string, priority_rank long, task_name string, task_position int"
    Outbox(folder, PUBLISH_CONFIG.stamp).keep_plan(
        create_df(spark, schema, planned_rows)
    )
    write_task_list(tmp_path, "T,A", "U,A", ",C", "U,D", ",E", "T,E", "T,b", ",F", "T,")
    publish_tasks(folder, PUBLISH_CONFIG)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / RECONCILIATION))
    ) == to_multiset(
        [
            ("A", "as_planned", 2, 1, "T", "T"),
            ("B", "vanished", 0, 2, "T", None),
            ("C", "set_aside", 1, 3, "T", None),
            ("D", "moved", 1, 4, "T", "U"),
            ("E", "as_planned", 2, 5, "T", "T"),
            ("b", "added", 1, None, None, "T"),
            ("F", "set_aside", 1, None, None, None),
        ]
    )
    assert "vanished" in caplog.text


def test_empty_task_list_finishes_without_sending(folder, tmp_path):
    write_task_list(tmp_path)
    outbox = publish_tasks(folder, PUBLISH_CONFIG)
    assert outbox.is_finished() and outbox.reconciliation().isEmpty()


def test_publishes_nothing_when_task_list_is_malformed_or_outbox_is_locked(
    folder, tmp_path
):
    # The unclosed quote is a synthetic test case.
    write_task_list(tmp_path, "T,A", 'T,"B', "T,C", "T,D")
    with pytest.raises(MalformedFileError, match="record 2 of .*next_tasks.csv"):
        publish_tasks(folder, PUBLISH_CONFIG)
    assert folder.names() == ["next_tasks.csv"]

    write_task_list(tmp_path, "T,A")
    with Lease(folder / "outbox"), pytest.raises(StateLockedError):
        publish_tasks(folder, PUBLISH_CONFIG)
    assert not Outbox(folder, PUBLISH_CONFIG.stamp).folder.exists()


def test_payloads_are_written_in_parallel_and_sent_in_order_with_bounded_py4j_calls(
    spark, folder, tmp_path, monkeypatch
):
    task_names = [f"T{i * 7 % 40}" for i in range(40)]
    write_task_list(tmp_path, *(f"{name},B{name}" for name in task_names))
    gateway_client = spark.sparkContext._gateway._gateway_client
    call_thread_ids = []
    sent = []

    def spy_send_command(
        *args, original_send_command=gateway_client.send_command, **kwargs
    ):
        call_thread_ids.append(threading.get_ident())
        return original_send_command(*args, **kwargs)

    def send(payload, target):
        payload.move_to(target)
        partition_id = Path(payload.path).name.split("-")[1]
        sent.append(
            (
                Path(target.path).stem,
                partition_id,
                call_thread_ids.count(threading.get_ident()),
            )
        )

    monkeypatch.setattr(gateway_client, "send_command", spy_send_command)
    publish_tasks(folder, PUBLISH_CONFIG, send)
    sent_names, partition_ids, cumulative_calls = zip(*sent)
    assert list(sent_names) == task_names
    assert cumulative_calls[-1] - cumulative_calls[0] <= 12 * len(task_names)
    assert len(set(partition_ids)) >= min(2, spark.sparkContext.defaultParallelism)
