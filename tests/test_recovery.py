"""Tests for control totals, backups and restores. All file corruption is simulated."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from bintally.cli import main
from bintally.errors import BackupError, BaselineError, StateLockedError
from bintally.plans.recovery import back_up_state, restore_state
from bintally.plans.warehouse import DEFAULT_CONFIG
from bintally.sources import csv_files
from bintally.sources.snapshots import (
    list_baselines,
    read_control_totals,
    create_baseline,
)
from bintally.workspace.leases import Lease
from tests.support import read_folder_contents, create_df, utc
from tests.test_workspace import stopping_after

MARCH_BASELINE = "asrs_initial_inventory_20240301_090000.csv"
MARCH_CONFIG = replace(DEFAULT_CONFIG, run_time=utc("2024-03-01"))
STOCK = [
    ("ASRS-1", "B1", 1),
    ("ASRS-1", "B1", 1),
    (" ASRS-1", 'B"2\n', None),
    ("DOCK", "B3", 1),
]


@pytest.fixture
def state(spark, folder, tmp_path):
    create_baseline(
        create_df(spark, "inventory", STOCK).coalesce(1), MARCH_CONFIG, folder / "state"
    )
    (tmp_path / "state" / "our notes").mkdir()
    (tmp_path / "state" / "our notes" / "100%.gz").write_bytes(bytes(range(256)))
    return folder / "state"


def read_persistent_files(folder: Path) -> dict[Path, bytes]:
    files = {
        Path(path).relative_to(folder): content
        for path, content in read_folder_contents(folder).items()
    }
    persistent_paths = (
        path for path in files if path.parts[0][0] != "_" and path.suffix != ".crc"
    )
    return {path: files[path] for path in persistent_paths}


def test_control_totals_include_duplicates_and_ignore_row_order(spark, folder, state):
    create_baseline(
        create_df(spark, "inventory", STOCK[::-1]).repartition(3),
        MARCH_CONFIG,
        folder / "other",
    )
    assert read_control_totals(state)[:2] == (4, 3)
    assert read_control_totals(state) == read_control_totals(folder / "other")


@pytest.mark.parametrize("fault", [lambda df: df.distinct(), lambda df: df.fillna("")])
def test_baseline_is_not_committed_when_reconciliation_fails(
    spark, folder, monkeypatch, fault
):
    def faulty_writer(df, layout, writer=csv_files.csv_writer):
        return writer(fault(df), layout)

    monkeypatch.setattr(csv_files, "csv_writer", faulty_writer)
    with pytest.raises(BaselineError, match="does not reconcile"):
        create_baseline(create_df(spark, "inventory", STOCK), MARCH_CONFIG, folder)
    folder.recover()
    assert list_baselines(folder) == []


def test_restores_latest_intact_backup_byte_for_byte(folder, tmp_path, state):
    assert (
        main(["backup", "--state", state.path, "--backups", f"{folder}/backups"]) == 0
    )
    first_backup = read_folder_contents(tmp_path / "backups" / "000001")
    assert [back_up_state(state, folder / "backups") for _ in range(5)] == [
        2,
        3,
        4,
        5,
        6,
    ]
    assert read_folder_contents(tmp_path / "backups" / "000001") == first_backup

    backups_dir = tmp_path / "backups"
    (backups_dir / "000002" / "files" / "our notes" / "100%.gz").write_bytes(bytes(256))
    (backups_dir / "000003" / "files" / MARCH_BASELINE / "_SUCCESS").unlink()
    (backups_dir / "000004" / "files" / "stray").write_text("")
    (backups_dir / "000005" / "manifest.json").write_text("{")
    (backups_dir / "000006" / "_SUCCESS").unlink()
    backup_no, skipped_backups = restore_state(folder / "backups", folder / "new")
    assert backup_no == 1 and skipped_backups == {
        6: "it was not finished",
        5: "its manifest cannot be read",
        4: "stray was added",
        3: f"{MARCH_BASELINE}/_SUCCESS is missing",
        2: "our notes/100%.gz has changed",
    }
    assert read_persistent_files(tmp_path / "new") == read_persistent_files(
        tmp_path / "state"
    )

    with pytest.raises(BaselineError, match="must not replace"):
        restore_state(folder / "backups", folder / "new")
    (backups_dir / "000001" / "_SUCCESS").unlink()
    with pytest.raises(BackupError, match="no intact backup.*backup 2: our notes"):
        restore_state(folder / "backups", folder / "newer")
    assert list_baselines(folder / "newer") == []


def test_interrupted_restore_leaves_no_baseline_and_can_be_retried(
    folder, tmp_path, state
):
    back_up_state(state, folder / "backups")
    with stopping_after(2):
        restore_state(folder / "backups", folder / "new")
    assert (folder / "new" / "our notes").exists() and list_baselines(
        folder / "new"
    ) == []
    assert (
        main(["restore", "--state", f"{folder}/new", "--backups", f"{folder}/backups"])
        == 0
    )
    assert read_persistent_files(tmp_path / "new") == read_persistent_files(
        tmp_path / "state"
    )


def test_backup_rejects_locked_missing_or_corrupt_state(folder, state):
    with Lease(state), pytest.raises(StateLockedError):
        back_up_state(state, folder / "backups")
    with pytest.raises(BaselineError, match="no baseline"):
        back_up_state(folder / "lost", folder / "backups")
    part_file = state / MARCH_BASELINE / (state / MARCH_BASELINE).names("part-*")[0]
    part_file.write_bytes(part_file.read_bytes().replace(b"B1", b"B7", 1))
    with pytest.raises(BaselineError, match="control totals"):
        back_up_state(state, folder / "backups")
    assert not (folder / "backups").exists()
