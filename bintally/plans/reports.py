"""Jobs that write each stage of the per-bin report and the underlying inventory snapshots."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bintally.config import CampaignConfig
from bintally.functions.times import to_local_time
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.session import run_concurrently
from bintally.sources.csv_files import write_audit_export, write_csv
from bintally.sources.layouts import BIN_LIST, STATUS_REPORT
from bintally.sources.snapshots import snapshot_inventory, read_snapshots
from bintally.workspace.locations import Location
from bintally.workspace.scratch import resolve_work_folder


def write_bin_list(stowed_bins: DataFrame, zone: str, folder: Location) -> DataFrame:
    """Write the bin list with stow times converted to the site's time zone."""
    localized_bins = stowed_bins.withColumn("stow_ts", to_local_time("stow_ts", zone))
    return write_csv(localized_bins, folder, BIN_LIST)


def bin_list(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Write the list of the site's stock bins, with their slot counts and latest stow times."""
    warehouse = Warehouse.open(spark, data_dir, config)
    warehouse.require_inputs(movements=False)
    stowed_bins = warehouse.with_stows(warehouse.slotted_bins)
    return write_bin_list(stowed_bins, config.zone, resolve_work_folder(spark, folder))


def stock_report(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Write a partial report with each bin's slot count, stock line count and total pieces."""
    warehouse = Warehouse.open(spark, data_dir, config)
    report = warehouse.with_stock(warehouse.slotted_bins)
    return write_csv(report, resolve_work_folder(spark, folder), STATUS_REPORT)


def activity_report(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Write a partial report with the stock columns and the date of each bin's last movement or stow."""
    warehouse = Warehouse.open(spark, data_dir, config)
    warehouse.require_inputs()
    report = warehouse.with_activity(warehouse.with_stock(warehouse.slotted_bins))
    return write_csv(report, resolve_work_folder(spark, folder), STATUS_REPORT)


def status_report(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Write the full report, including each bin's first two counts, and the campaign's audit export."""
    warehouse = Warehouse.open(spark, data_dir, config)
    output = resolve_work_folder(spark, folder)
    audit_lines = warehouse.keep_audit_export()
    report, _ = run_concurrently(
        spark,
        lambda: write_csv(
            warehouse.with_status(warehouse.slotted_bins), output, STATUS_REPORT
        ),
        lambda: write_audit_export(audit_lines, output),
    )
    return report


def inventory_snapshot(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Backfill a state folder, using the earliest retained export as its baseline.

    Snapshots that export as of its export time and then the current inventory, as two separate runs
    would have done. Returns the lines of both snapshots.
    """
    warehouse = Warehouse.open(spark, data_dir, config)
    state_folder = resolve_work_folder(spark, folder)
    exported_at, earliest_export = warehouse.past_export(F.min("exported_at"))
    if exported_at:
        snapshot_inventory(
            earliest_export, replace(config, run_time=exported_at), state_folder
        )
    snapshot_inventory(warehouse.feeds["inventory"], config, state_folder)
    return read_snapshots(state_folder)
