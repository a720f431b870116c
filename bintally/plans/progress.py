"""Jobs that report campaign progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bintally.config import CampaignConfig
from bintally.operators import progress
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse


def campaign_progress(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the number of completed bins and pieces per group and bin type."""
    warehouse = Warehouse.open(spark, data_dir, config)
    group_bins = warehouse.group_bins(warehouse.all_groups)
    return progress.campaign_progress(warehouse.with_stock(group_bins))


def campaign_burndown(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the number of finished and remaining bins per group and campaign day."""
    warehouse = Warehouse.open(spark, data_dir, config)
    first_date = config.local(config.campaign_start).date()
    group_bins = warehouse.group_bins(warehouse.all_groups)
    return progress.campaign_burndown(group_bins, first_date, warehouse.today)


def item_count_coverage(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the quantity held in counted bins per owner and item."""
    warehouse = Warehouse.open(spark, data_dir, config)
    report = warehouse.with_cycles(warehouse.bins)
    return progress.item_count_coverage(report, warehouse.stock_lines)


def idle_stock_bands(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the number of bins, pieces and uncounted bins per bin type and idle-time band."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return progress.idle_stock_bands(
        warehouse.with_status(warehouse.bins), warehouse.today
    )


def spot_check_sample(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Draw a seeded random sample of counted bins, stratified by type, for an independent recount."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return progress.spot_check_sample(
        warehouse.with_cycles(warehouse.bins), config.draw_seed
    )
