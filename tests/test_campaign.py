from __future__ import annotations

import json
import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import raise_error

from bintally.cli import main
from bintally.errors import (
    CampaignError,
    EmptyInputError,
    OngoingAuditError,
    StateLockedError,
)
from bintally.plans import reports, tasks
from bintally.plans.campaign import begin_campaign, run_campaign
from bintally.plans.warehouse import DEFAULT_CONFIG
from bintally.sources.endpoints import FEED_ENDPOINTS
from bintally.sources.feeds import Feeds
from bintally.sources.layouts import AUDIT_EXPORT, INVENTORY, STATUS_REPORT
from bintally.sources.outbox import publish_tasks
from bintally.workspace.leases import Lease
from tests import small_site
from tests.support import (
    to_multiset,
    read_csv_rows,
    read_folder_contents,
    read_feed,
    create_df,
    utc,
    write_feeds,
)

MARCH_CONFIG = replace(DEFAULT_CONFIG, run_time=utc("2024-03-01"))
MARCH_BASELINE = "asrs_initial_inventory_20240301_090000.csv"
SITE_ARGUMENTS = ["--site", "ASRS-1", "--group", "書籍", "--zone", "Asia/Tokyo"]
REPORT_AS_TEXT = [
    ["" if cell is None else str(cell) for cell in row]
    for row in small_site.EXPECTED_REPORT
]


def create_site_feeds(spark, **overrides) -> Feeds:
    feeds = small_site.FEEDS | overrides
    return Feeds.of(
        **{name: create_df(spark, name, rows) for name, rows in feeds.items()}
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_feeds(tmp_path / "data", **small_site.FEEDS)


@pytest.fixture
def landing(tmp_path, data_dir):
    """Write the small site as JSON pages (two records each), CSV exports and a bin groups file."""
    folder = tmp_path / "landing"
    for feed, endpoint in FEED_ENDPOINTS.items():
        items = [
            {
                key: row[name]
                for name, key in endpoint.columns.items()
                if row[name] is not None
            }
            for row in read_feed(data_dir, feed)
        ]
        pages = [items[offset : offset + 2] for offset in range(0, len(items), 2)]
        (folder / endpoint.name).mkdir(parents=True)
        for page_no, page in enumerate(pages, start=1):
            body = json.dumps({"items": page, "pages": len(pages)}, default=str)
            (folder / endpoint.name / f"page-{page_no}.json").write_text(body)
    exports = {
        "inventory": ("inventory", INVENTORY),
        "audit_export": ("audit_lines", AUDIT_EXPORT),
    }
    for name, (feed, layout) in exports.items():
        rows = [
            [str(row[c] or "") for c in layout.headers]
            for row in read_feed(data_dir, feed)
        ]
        lines = map(",".join, [layout.headers.values(), *rows])
        (folder / f"{name}.csv").write_text("\n".join(lines))
    (folder / "groups.json").write_text(json.dumps(read_feed(data_dir, "bin_groups")))
    return folder


def test_retry_after_failed_run_preserves_campaign_start(
    spark, folder, tmp_path, caplog
):
    state = folder / "state"
    output = folder / "output"
    feeds = create_site_feeds(spark)
    failing_df = feeds["audit_lines"].withColumn(
        "bin", raise_error("read error").cast("string")
    )
    with pytest.raises(CampaignError, match="exporting the audits"):
        run_campaign(
            feeds.replacing(audit_lines=failing_df), MARCH_CONFIG, state, output
        )
    assert (state / "asrs_bin_list.csv").is_finished() and not output.exists()
    baseline = read_folder_contents(tmp_path / "state" / MARCH_BASELINE)

    run = run_campaign(feeds, DEFAULT_CONFIG, state, output)
    assert run.campaign_start == utc("2024-03-01")
    assert state.names("asrs_initial*") == [MARCH_BASELINE]
    assert read_folder_contents(tmp_path / "state" / MARCH_BASELINE) == baseline
    assert to_multiset(run.report) == to_multiset(small_site.EXPECTED_REPORT)
    assert [
        row.bin for row in run.tasks.orderBy("priority_rank").collect()
    ] == small_site.EXPECTED_PRIORITY
    assert not (output / "outbox").exists()
    assert "2 bins have no activity date" in caplog.text
    assert "only 4 are pending" in caplog.text

    header, *bin_rows = read_csv_rows(tmp_path / "state" / "asrs_bin_list.csv")
    assert header == ["name", "descriptorName", "partitionNumber", "stowDateTime"]
    assert (
        len(bin_rows) == 7
        and ["B1", "書籍 Bin 2x2", "4", "2024-01-11 19:00:00.000000"] in bin_rows
    )
    audit_rows = read_csv_rows(tmp_path / "state" / "audit_export.csv")
    assert [row[1] for row in audit_rows] == [
        "Audit name",
        "A1",
        "A1",
        "A1",
        "A1",
        "A2",
        "A4",
    ]
    assert ",".join(read_csv_rows(tmp_path / "output" / "status_report.csv")[0]) == (
        "Bin,Type,Slot数,商品数,総Pcs,入出庫日,"
        "Cycle1実施日,Cycle1棚卸し名,Cycle2実施日,Cycle2棚卸し名"
    )


@pytest.mark.parametrize(
    "feeds, settings, error, message",
    [
        ({}, {"site": "ASRS-9"}, EmptyInputError, "no containers"),
        (
            {"containers": small_site.FEEDS["containers"][7:9]},
            {},
            EmptyInputError,
            "no stock bins",
        ),
        ({"inventory_txns": [(1, "OTHER")]}, {}, EmptyInputError, "no movements"),
        ({}, {"refuse_ongoing": True}, OngoingAuditError, "in progress"),
        ({}, {"group": "TOYS"}, CampaignError, "not configured"),
    ],
)
def test_run_writes_nothing_when_validation_fails(
    spark, folder, feeds, settings, error, message
):
    config = replace(DEFAULT_CONFIG, **settings)
    with pytest.raises(error, match=message):
        run_campaign(
            create_site_feeds(spark, **feeds),
            config,
            folder / "state",
            folder / "output",
        )
    assert folder.names() == []


def test_whitespace_only_order_type_excludes_untyped_bins(spark, tmp_path):
    containers = [("untyped", None, "ASRS-1"), ("typed", {"name": "T"}, "ASRS-1")]
    data_dir = write_feeds(
        tmp_path, containers=containers, descriptors=[(0, "  ", True)]
    )
    assert [row.bin for row in reports.bin_list(spark, data_dir).collect()] == ["typed"]


def test_plans_tasks_from_report_csv(spark, tmp_path, data_dir):
    reports.status_report(spark, data_dir, folder=str(tmp_path))
    groups_only_dir = write_feeds(
        tmp_path / "groups", bin_groups=small_site.FEEDS["bin_groups"]
    )
    tasks_df = tasks.next_tasks(
        spark, groups_only_dir, report_csv=str(tmp_path / "status_report.csv")
    )
    assert to_multiset(tasks_df) == to_multiset(tasks.next_tasks(spark, data_dir))


def test_deduplicates_bins_in_edited_report_and_task_list(
    spark, folder, tmp_path, data_dir
):
    cycle1_dates = [("B1", "45356"), ("", ""), ("B2", "3/5/2024"), ("B1", "2024-03-05")]
    cycle1_dates += [("B3", "2024-03-05 not counted"), ("B4", "2024"), ("B2", "")]
    lines = [f"{name},書籍 Bin 2x2,4,0,0,,{day},,," for name, day in cycle1_dates]
    report_path = tmp_path / "edited.csv"
    report_path.write_text(
        "\n".join([",".join(STATUS_REPORT.headers.values()), *lines]), "utf-8"
    )
    tasks_df = tasks.next_tasks(
        spark, data_dir, folder=folder.path, report_csv=str(report_path)
    )
    assert dict(tasks_df.select("bin", "tier").collect()) == {
        "B1": 0,
        "B2": 1,
        "B3": 0,
        "B4": 0,
    }
    unused_df = spark.read.parquet(str(tmp_path / "unused_report_rows")).select(
        "record_no", "reason"
    )
    assert dict(unused_df.collect()) == {
        2: "no_bin",
        4: "repeated_bin",
        7: "repeated_bin",
    }

    with (tmp_path / "next_tasks.csv").open("a") as task_list:
        task_list.write("Extra,B1\nExtra,B9\n")
    payloads_df = publish_tasks(
        folder, replace(DEFAULT_CONFIG, publish=True)
    ).payloads()
    assert (
        sorted(name for row in payloads_df.collect() for name in row.bins)
        == "B1 B2 B3 B4 B9".split()
    )


def test_replaying_tasks_as_audits_reproduces_schedule(spark, tmp_path, data_dir):
    config = replace(DEFAULT_CONFIG, bin_count=2, task_count=2)
    schedule = to_multiset(tasks.campaign_schedule(spark, data_dir, config))
    audits = list(small_site.FEEDS["audits"])
    audit_lines = list(small_site.FEEDS["audit_lines"])
    replayed_tasks = []
    for run_no in range(1, 6):
        config = replace(config, run_time=config.run_time + timedelta(days=1))
        feeds = small_site.FEEDS | {"audits": audits, "audit_lines": audit_lines}
        run_dir = write_feeds(tmp_path / str(run_no), **feeds)
        for task in tasks.next_tasks(spark, run_dir, config).collect():
            replayed_tasks.append((task.bin, task.tier + 1, run_no, task.priority_rank))
            audit_id = str(len(audits))
            audits.append(
                (audit_id, task.task_name, "RECEIVED", "CONTAINER", config.run_time)
            )
            audit_lines.append(
                (
                    len(audit_lines),
                    "ASRS-1",
                    task.task_name,
                    str(config.run_time),
                    task.bin,
                )
            )
    assert sorted(name for name, *_ in replayed_tasks) == [
        "B1",
        "B1",
        "B2",
        "B2",
        "B3",
        "B3",
        "B4",
    ]
    assert to_multiset(replayed_tasks) == schedule


def test_cli_runs_campaign_from_landing_files(spark, tmp_path, landing):
    state = tmp_path / "state"
    output = tmp_path / "output"
    state.mkdir()
    (state / MARCH_BASELINE).write_text("Inventory MHE\n")
    source_args = ["--landing", str(landing), "--groups", str(landing / "groups.json")]
    common_args = [
        *SITE_ARGUMENTS,
        "--stamp",
        "20240701_090000",
        "--output",
        str(output),
    ]
    run_args = [
        "run",
        *source_args,
        *common_args,
        "--state",
        str(state),
        "--bins",
        "3",
        "--tasks",
        "2",
    ]

    assert main(run_args) == 0
    assert to_multiset(read_csv_rows(output / "status_report.csv")[1:]) == to_multiset(
        REPORT_AS_TEXT
    )
    task_rows = read_csv_rows(output / "next_tasks.csv")[1:]
    assert [name[-3:] for name, _ in task_rows] == ["_01", "_01", "_02"]
    assert sorted(name for _, name in task_rows) == ["B1", "B2", "B3"]

    assert main(["publish", *common_args]) == 0
    payloads = [
        json.loads(path.read_text()) for path in sorted(output.glob("outbox/*/*.json"))
    ]
    assert [
        [p["name"], entry["name"]] for p in payloads for entry in p["containers"]
    ] == task_rows

    # Inject a synthetic malformed page.
    contents_before = read_folder_contents(state), read_folder_contents(output)
    (landing / "audits" / "page-2.json").write_text("<html>")
    assert main(run_args) == 1
    assert (
        read_folder_contents(state),
        read_folder_contents(output),
    ) == contents_before


def run_cli(landing, tmp_path, command: str, *extra_args: str) -> int:
    source_args = ["--landing", str(landing), "--groups", str(landing / "groups.json")]
    folder_args = [
        "--state",
        str(tmp_path / "state"),
        "--output",
        str(tmp_path / "output"),
    ]
    stamp_args = ["--stamp", "20240301_090000"]
    return main(
        [command, *source_args, *folder_args, *SITE_ARGUMENTS, *stamp_args, *extra_args]
    )


def test_both_snapshots_preserve_raw_export_fields(spark, tmp_path, landing):
    header = [
        *(INVENTORY.headers[name] for name in ("site", "bin", "slot_no", "quantity")),
        "Site",
    ]
    values = [("A-1", "2.5000"), ("01", "1e3"), ("", "1,200")]
    rows = [["ASRS-1", "B1", slot, quantity, "north"] for slot, quantity in values]
    quoted_lines = (",".join(f'"{field}"' for field in row) for row in [header, *rows])
    (landing / "inventory.csv").write_text("\n".join(quoted_lines))
    assert run_cli(landing, tmp_path, "run") == 0
    expected = [[*header, "status"], *([*row, "Initial"] for row in rows)]
    for name in (MARCH_BASELINE, INVENTORY.file_name):
        assert read_csv_rows(tmp_path / "state" / name) == expected
    report = read_csv_rows(tmp_path / "output" / "status_report.csv")
    assert [row[3:5] for row in report if row[0] == "B1"] == [["3", "1002"]]
    unparseable_df = spark.read.parquet(
        str(tmp_path / "output" / "unreadable_quantities")
    )
    assert [row.quantity for row in unparseable_df.collect()] == ["1,200"]


def test_supports_custom_time_format_and_ignored_statuses(
    spark, tmp_path, landing, caplog
):
    for file in [*landing.glob("*/*.json"), landing / "audit_export.csv"]:
        reformatted = re.sub(r"(\d{4})-(\d\d)-(\d\d)", r"\1/\2/\3", file.read_text())
        file.write_text(reformatted.replace("+00:00", ""))
    assert run_cli(landing, tmp_path, "run") == 1
    assert "unreadable_time" in caplog.text

    custom_args = [
        "--time-format",
        "yyyy/MM/dd HH:mm:ss",
        "--ignored-statuses",
        "CANCELLED",
        "RECEIVED",
    ]
    assert run_cli(landing, tmp_path, "run", *custom_args) == 0
    report = {
        row[0]: row[5:]
        for row in read_csv_rows(tmp_path / "output" / "status_report.csv")
    }
    assert report["B5"] == ["2023-11-01", "2024-03-02", "A1", "2024-03-09", "A4"]
    assert "1 counts have no readable time" in caplog.text


def test_new_campaign_writes_nothing_on_invalid_input(spark, tmp_path, landing):
    assert run_cli(landing, tmp_path, "new-campaign", "--site", "ASRS-l") == 1
    # Inject a synthetic malformed page.
    (landing / "audits" / "page-2.json").write_text("<html>")
    assert run_cli(landing, tmp_path, "new-campaign") == 1
    assert not (tmp_path / "state").exists() and not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "command, name, damage",
    [("run", "inventory.csv", '"x'), ("new-campaign", "audit_export.csv", "x," * 17)],
)
def test_malformed_export_fails_job_before_writing(
    spark, tmp_path, landing, caplog, command, name, damage
):
    # Inject a synthetic malformed record.
    lines = (landing / name).read_text().splitlines()
    (landing / name).write_text("\n".join([*lines[:3], damage, *lines[3:]]))
    assert run_cli(landing, tmp_path, command) == 1
    assert re.search(f"record 3 of .*{name}", caplog.text)
    assert not (tmp_path / "state").exists() and not (tmp_path / "output").exists()


@pytest.mark.parametrize("job", [run_campaign, begin_campaign])
def test_rejects_concurrent_run_while_state_is_locked(spark, folder, job):
    with Lease(folder / "state"), pytest.raises(StateLockedError):
        job(
            create_site_feeds(spark),
            DEFAULT_CONFIG,
            folder / "state",
            folder / "output",
        )
    assert folder.names() == ["state"] and (folder / "state").names() == ["_leases"]


def test_cli_starts_new_campaign(spark, tmp_path, data_dir):
    (tmp_path / MARCH_BASELINE).write_text("Inventory MHE\n")
    folder_args = [
        "--data",
        data_dir,
        "--state",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    assert (
        main(
            [
                "new-campaign",
                *SITE_ARGUMENTS,
                *folder_args,
                "--stamp",
                "20240305_090000",
            ]
        )
        == 0
    )
    report = read_csv_rows(tmp_path / "status_report.csv")[1:]
    assert [[row[0], *row[6:]] for row in report if row[7]] == [
        ["B5", "2024-03-09", "A4", "", ""]
    ]


def test_cli_lists_and_runs_individual_jobs(spark, tmp_path, data_dir, capsys):
    assert main(["jobs"]) == 0
    assert "orphan_stock" in capsys.readouterr().out
    job_args = [
        "--data",
        data_dir,
        "--folder",
        str(tmp_path),
        "--start",
        "20240301_090000",
    ]
    assert main(["job", "orphan_stock", *SITE_ARGUMENTS, *job_args]) == 0
    result = spark.read.parquet(str(tmp_path / "results" / "orphan_stock"))
    assert to_multiset(result) == to_multiset([("ZZ", "unknown", 1, 1)])
