"""Jobs that expose the intermediate DataFrames of a run, one per pipeline step.

A run does not persist these results. Use them to debug why a bin was excluded or got a given date
or rank: trace it through the steps until it is filtered out or its values change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from bintally.config import CampaignConfig
from bintally.operators import activity, bins, cycles, groups, planning, stock
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse, open_feeds


def flatten_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every container with its type and parent location."""
    return bins.flatten_containers(open_feeds(spark, data_dir)["containers"])


def site_containers(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the containers whose direct parent is the site."""
    return bins.site_containers(flatten_containers(spark, data_dir), config.site)


def exclude_order_bins(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the site's stock bins, i.e. its containers that are not of an order type."""
    return Warehouse.open(spark, data_dir, config).bins


def attach_slot_count(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock bins with their slot counts."""
    return Warehouse.open(spark, data_dir, config).slotted_bins


def site_inventory(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock lines that belong to the site."""
    return Warehouse.open(spark, data_dir, config).stock_lines


def stock_per_bin(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the site's stock lines per container, including unlisted containers."""
    return stock.stock_per_bin(site_inventory(spark, data_dir, config))


def attach_stock(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock bins with their line counts and whole-piece quantities."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return warehouse.with_stock(warehouse.bins)


def stow_moves(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the moves that brought a container into the site."""
    return Warehouse.open(spark, data_dir, config).stows


def last_stow_per_bin(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each container's latest move into the site, including unlisted containers."""
    return activity.last_stow_per_bin(stow_moves(spark, data_dir, config))


def attach_stow_time(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock bins with their latest stow timestamp."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return warehouse.with_stows(warehouse.bins)


def stock_movements(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock transactions that qualify as activity."""
    return Warehouse.open(spark, data_dir, config).movements


def bin_touches(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Explode each movement into rows for its source and destination containers."""
    touches = activity.bin_touches(stock_movements(spark, data_dir, config))
    return touches.select("bin", "txn_id", "txn_type", "ts")


def last_movement_per_bin(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each container's latest movement, including unlisted containers."""
    return activity.last_movement_per_bin(bin_touches(spark, data_dir, config))


def attach_last_movement(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock bins with both activity timestamps and the derived local activity date."""
    times = activity.attach_last_movement(
        attach_stow_time(spark, data_dir, config),
        last_movement_per_bin(spark, data_dir, config),
    )
    return activity.attach_activity_date(
        times.select("bin", *activity.ACTIVITY_TIME_COLUMNS), config.zone
    )


def campaign_audits(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the whole-bin audits created during the campaign."""
    return cycles.campaign_audits(
        open_feeds(spark, data_dir)["audits"], config.campaign_start
    )


def counted_audits(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the campaign's audits, excluding cancelled ones."""
    return Warehouse.open(spark, data_dir, config).audits


def lines_of_audits(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the exported lines of the campaign's non-cancelled audits."""
    return Warehouse.open(spark, data_dir, config).audit_lines


def audits_per_bin(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the campaign's audit lines to one timestamped count per audit and container."""
    return Warehouse.open(spark, data_dir, config).counts


def number_audits(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Number each container's counts in order and add the previous and next count timestamps."""
    return cycles.number_audits(audits_per_bin(spark, data_dir, config))


def attach_cycles(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock bins with their first two cycle counts."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return warehouse.with_cycles(warehouse.bins)


def bins_in_group(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stock bins of the configured group with their required number of counts."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return groups.bins_in_group(warehouse.bins, warehouse.own_group)


def pending_bins(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the group's bins that still need a count, with their tier and activity date."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return warehouse.pending(warehouse.own_group).select(
        "bin", "tier", "last_activity_date"
    )


def prioritise_bins(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank all pending bins of the group."""
    return planning.prioritise_bins(pending_bins(spark, data_dir, config))


def select_bins(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the top ``config.bin_count`` pending bins by priority."""
    return planning.select_bins(pending_bins(spark, data_dir, config), config.bin_count)


def shuffle_bins(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Order the selected bins randomly, using the configured seed."""
    return planning.shuffle_bins(select_bins(spark, data_dir, config), config.draw_seed)


def split_into_tasks(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split the shuffled bins into tasks of near-equal size."""
    return planning.split_into_tasks(
        shuffle_bins(spark, data_dir, config), config.task_count
    )


def nest_task_bins(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate each task's bins into the JSON array used in its payload."""
    tasks = planning.assign_bins_to_tasks(select_bins(spark, data_dir, config), config)
    nested = planning.nest_task_bins(tasks, "task_position")
    return nested.withColumn("containers", to_json("containers"))
