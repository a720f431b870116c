from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from bintally.errors import BaselineError
from bintally.plans.warehouse import DEFAULT_CONFIG
from bintally.sources.snapshots import (
    campaign_start,
    get_latest_baseline,
    snapshot_inventory,
    create_baseline,
)
from tests.support import read_csv_rows, read_folder_contents, create_df, utc

MARCH_BASELINE = "asrs_initial_inventory_20240301_090000.csv"
MAY_BASELINE = "asrs_initial_inventory_20240501_090000.csv"
CURRENT_SNAPSHOT = "asrs_current_inventory.csv"
MARCH_CONFIG = replace(DEFAULT_CONFIG, run_time=utc("2024-03-01"))


def create_inventory_df(spark, bin_name: str):
    inventory_df = create_df(
        spark, "inventory", [("ASRS-1", bin_name), ("DOCK", "elsewhere")]
    )
    return inventory_df.withColumn("Remarks", lit("kept"))


def test_first_run_creates_baseline_and_later_runs_preserve_it(spark, folder, tmp_path):
    snapshot_inventory(create_inventory_df(spark, "first"), MARCH_CONFIG, folder)
    header, row = read_csv_rows(tmp_path / MARCH_BASELINE)
    assert header[-2:] == ["Remarks", "status"]
    assert (row[1], row[-2:]) == ("first", ["kept", "Initial"])
    assert read_csv_rows(tmp_path / CURRENT_SNAPSHOT) == [header, row]

    baseline_contents = read_folder_contents(tmp_path / MARCH_BASELINE)
    snapshot_inventory(create_inventory_df(spark, "second"), DEFAULT_CONFIG, folder)
    assert folder.names("asrs_initial*") == [MARCH_BASELINE]
    assert read_folder_contents(tmp_path / MARCH_BASELINE) == baseline_contents
    assert read_csv_rows(tmp_path / CURRENT_SNAPSHOT) == [
        header[:-1],
        ["ASRS-1", "second", *row[2:-1]],
    ]


def test_baseline_status_overrides_export_status(spark, folder):
    baseline_df = create_baseline(
        create_inventory_df(spark, "B").withColumn("status", lit("held")),
        MARCH_CONFIG,
        folder,
    )
    assert [row.line_status for row in baseline_df.collect()] == ["Initial"]


def test_existing_baseline_is_never_overwritten(spark, folder):
    create_baseline(create_inventory_df(spark, "first"), MARCH_CONFIG, folder)
    with pytest.raises(BaselineError, match="already has"):
        create_baseline(create_inventory_df(spark, "second"), MARCH_CONFIG, folder)


def test_latest_baseline_is_selected_by_name_and_skips_incomplete_writes(
    folder, tmp_path
):
    (tmp_path / MAY_BASELINE).write_text("header\n")
    (tmp_path / MARCH_BASELINE).write_text("header\nline\n")
    incomplete_dir = tmp_path / "asrs_initial_inventory_20240601_090000.csv"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-00000.csv").write_text("header\n")
    assert get_latest_baseline(folder) == MAY_BASELINE
    assert campaign_start(MAY_BASELINE, "Asia/Tokyo") == utc("2024-05-01")


def test_missing_baseline_raises_error(folder):
    with pytest.raises(BaselineError, match="no baseline"):
        get_latest_baseline(folder / "new")


@pytest.mark.parametrize("middle", ["copy", "20240301_090000 (1)", "20240230_090000"])
def test_baseline_name_requires_valid_timestamp(middle):
    with pytest.raises(BaselineError):
        campaign_start(f"asrs_initial_inventory_{middle}.csv", "UTC")
