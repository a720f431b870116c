"""Jobs that measure bin activity to inform when and how often bins are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bintally.config import CampaignConfig
from bintally.operators import estimates, transfers
from bintally.operators.activity import attach_touch_count
from bintally.operators.progress import assign_velocity_classes
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse, open_feeds
from bintally.workspace.scratch import resolve_work_folder
from bintally.workspace.tables import write_table


def bin_velocity_classes(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each bin an ABC velocity class based on its share of all movements."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return assign_velocity_classes(
        attach_touch_count(warehouse.bins, warehouse.movements)
    )


def transfer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bins connected by stock transfers so that they can be counted together."""
    return transfers.transfer_clusters(open_feeds(spark, data_dir)["inventory_txns"])


def approx_active_bins(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Write sketches of the active containers per month and type, and estimate distinct counts."""
    movements = Warehouse.open(spark, data_dir, config).movements
    sketches = estimates.build_active_bin_sketches(movements, config.zone)
    stored_sketches = write_table(
        sketches, resolve_work_folder(spark, folder), "active_bin_sketches"
    )
    return estimates.estimate_active_bin_totals(stored_sketches)


def approx_idle_gap_quantiles(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate quantiles of the idle time between movements for each bin type."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return estimates.estimate_idle_gap_quantiles(warehouse.bins, warehouse.movements)


def approx_busiest_containers(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the containers that account for a significant share of all movements (heavy hitters)."""
    return estimates.find_busiest_containers(
        Warehouse.open(spark, data_dir, config).movements
    )
