"""Jobs that report on bin contents and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bintally.config import CampaignConfig
from bintally.operators import places, stock
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse, open_feeds


def baseline_drift(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report which bins were stowed, unloaded or changed since the earliest stock export."""
    warehouse = Warehouse.open(spark, data_dir, config)
    _, baseline = warehouse.past_export(F.min("exported_at"))
    return stock.baseline_drift(
        stock.site_inventory(baseline, config.site), warehouse.stock_lines
    )


def stock_roll_forward(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile current stock with the earliest export plus later movements, per bin and item."""
    warehouse = Warehouse.open(spark, data_dir, config)
    exported_at, opening = warehouse.past_export(F.min("exported_at"))
    movements = warehouse.movements.filter(col("ts") > exported_at)
    return stock.roll_forward_stock(
        warehouse.bins, opening, movements, warehouse.feeds["inventory"]
    )


def slot_occupancy(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each bin's used slots, mixed-item slots and stock lines with an invalid slot number."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return stock.slot_occupancy(warehouse.slotted_bins, warehouse.stock_lines)


def bin_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the move log into stays: the time intervals each container spent at a location."""
    return places.bin_stays(open_feeds(spark, data_dir)["container_txns"])


def container_root_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested containers to their root location, to find bins the site filter misses."""
    return places.resolve_root_locations(open_feeds(spark, data_dir)["containers"])
