"""Jobs that look for faults in the feeds and the configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bintally.config import CampaignConfig
from bintally.operators import audit_checks, checks, cycles, places
from bintally.operators.activity import bin_touches
from bintally.operators.planning import pending_bins
from bintally.operators.stock import stock_per_bin
from bintally.plans.campaign import warn_about_undated_bins
from bintally.plans.tasks import DEFAULT_SITES
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse, open_feeds
from bintally.workspace.scratch import materialize_to_parquet


def input_checks(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    sites: Sequence[str] = (*DEFAULT_SITES, "ASRS-4"),
) -> DataFrame:
    """Tell for each site whether a run would find containers, stock bins and movements."""
    warehouse = Warehouse.open(spark, data_dir, config)
    containers = warehouse.feeds["containers"]
    descriptors = warehouse.feeds["descriptors"]
    return checks.input_checks(containers, descriptors, warehouse.movements, sites)


def ongoing_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audits in progress, any of which stops a run that has ``refuse_ongoing`` set."""
    feeds = open_feeds(spark, data_dir)
    ongoing = audit_checks.ongoing_audits(feeds["audits"]).drop("audit_type")
    return audit_checks.attach_bin_count(ongoing, feeds["audit_lines"])


def bins_without_activity(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the bins with no activity date, and how many log entries name them all the same."""
    warehouse = Warehouse.open(spark, data_dir, config)
    undated = checks.bins_without_activity(warehouse.with_activity(warehouse.bins))
    found = materialize_to_parquet(
        warehouse.with_stock(undated.drop("last_activity_date"))
    )
    warn_about_undated_bins(found)
    touches = bin_touches(warehouse.feeds["inventory_txns"])
    return checks.attach_ignored_txn_count(
        found, warehouse.feeds["container_txns"], touches
    )


def selection_shortfall(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Tell for each group whether enough bins are pending to fill a run."""
    warehouse = Warehouse.open(spark, data_dir, config)
    pending = pending_bins(warehouse.group_bins(warehouse.all_groups))
    return checks.selection_shortfall(
        warehouse.feeds["bin_groups"], pending, config.bin_count, config.task_count
    )


def group_config_check(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Show which of the groups' types are order types, unknown, shared or without bins."""
    warehouse = Warehouse.open(spark, data_dir, config)
    descriptors = warehouse.feeds["descriptors"]
    return checks.group_config_check(warehouse.all_groups, descriptors, warehouse.bins)


def ungrouped_bins(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the bins that no group can select, with their stock and the type probably meant."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return checks.ungrouped_bins(
        warehouse.with_stock(warehouse.bins), warehouse.all_groups
    )


def orphan_stock(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Account for the site's stock that the report leaves out for want of a listed bin."""
    warehouse = Warehouse.open(spark, data_dir, config)
    feeds = warehouse.feeds
    stock = stock_per_bin(warehouse.stock_lines)
    return checks.orphan_stock(
        stock, feeds["containers"], feeds["descriptors"], config.site
    )


def location_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the containers whose recorded place contradicts their latest move."""
    feeds = open_feeds(spark, data_dir)
    return places.location_mismatches(feeds["containers"], feeds["container_txns"])


def audit_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audit names that have no audit, several audits or no lines."""
    feeds = open_feeds(spark, data_dir)
    return audit_checks.audit_link_check(feeds["audits"], feeds["audit_lines"])


def uploaded_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show for each earlier run whether tasks are missing, cancelled or uneven."""
    feeds = open_feeds(spark, data_dir)
    return audit_checks.uploaded_run_check(feeds["audits"], feeds["audit_lines"])


def double_booked_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bins that are in several unfinished audits at once."""
    feeds = open_feeds(spark, data_dir)
    return audit_checks.double_booked_bins(feeds["audits"], feeds["audit_lines"])


def cancelled_count_backlog(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the bins whose count was cancelled and that have not been counted since."""
    warehouse = Warehouse.open(spark, data_dir, config)
    campaign = cycles.campaign_audits(warehouse.feeds["audits"], config.campaign_start)
    all_counts = cycles.audits_per_bin(warehouse.all_lines)
    return audit_checks.cancelled_count_backlog(warehouse.bins, campaign, all_counts)
