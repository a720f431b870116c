"""Jobs that plan and publish the next count tasks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnull, url_encode

from bintally.config import CampaignConfig
from bintally.operators import activity, bins, groups, planning
from bintally.plans.reports import status_report
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.session import run_concurrently
from bintally.sources import outbox
from bintally.sources.csv_files import csv_writer, scan_csv
from bintally.sources.layouts import STATUS_REPORT, TASK_LIST
from bintally.workspace.locations import Location
from bintally.workspace.scratch import (
    eager_checkpoint,
    materialize_to_parquet,
    resolve_work_folder,
)
from bintally.workspace.tables import set_aside

log = logging.getLogger(__name__)

DEFAULT_SITES = ("ASRS-1", "ASRS-2", "ASRS-3")

_QUEUE_COLUMNS = ("bin", "tier", "last_activity_date", "priority_rank")


def write_task_list(
    pending: DataFrame, config: CampaignConfig, output: Location
) -> DataFrame:
    """Plan one run from a group's pending bins and write its task list as a single CSV file.

    The plan is also persisted separately, so that manual edits to the file can be tracked.
    """
    tasks = eager_checkpoint(planning.plan_tasks(pending, config))
    sorted_tasks = (
        tasks.coalesce(1).sortWithinPartitions("position").select(*TASK_LIST.headers)
    )
    selected_count, *_ = run_concurrently(
        output.spark,
        tasks.count,
        partial(outbox.Outbox(output, config.stamp).keep_plan, tasks),
        partial(
            output.put_file, TASK_LIST.file_name, csv_writer(sorted_tasks, TASK_LIST)
        ),
    )
    if selected_count < config.bin_count:
        log.warning(
            "%d bins were asked for, but only %d are pending",
            config.bin_count,
            selected_count,
        )
    return tasks.select(*_QUEUE_COLUMNS, "task_name", "task_position")


def _write_task_lists(
    tasks: DataFrame, partition_cols: Sequence[str], output: Location
) -> None:
    """Write the task lists as CSV, partitioned by ``partition_cols``.

    Partition values are URL-encoded so that folder names work in every locale and file system.
    """
    encoded = tasks.withColumns({name: url_encode(name) for name in partition_cols})
    sorted_tasks = encoded.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "position"
    )
    writer = csv_writer(
        sorted_tasks.select(*partition_cols, *TASK_LIST.headers), TASK_LIST
    )
    output.put("task_lists", writer.partitionBy(*partition_cols))


def get_pending_bins_from_report(report: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the configured group's pending bins according to an existing status report."""
    return planning.pending_bins(groups.bins_in_group(report, warehouse.own_group))


def next_tasks(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
    report_csv: str | None = None,
) -> DataFrame:
    """Select the highest-priority bins and randomly assign them to tasks of near-equal size.

    If ``report_csv`` is given, the plan is built from that status report and the logs are not read.
    The report may have been edited by hand: unparseable dates become null, and rows whose bin is
    missing or duplicates an earlier row are quarantined in ``unused_report_rows``.
    """
    warehouse = Warehouse.open(spark, data_dir, config)
    output = resolve_work_folder(spark, folder)
    if report_csv:
        raw_report = scan_csv(
            Location(spark, report_csv), STATUS_REPORT, line_numbers=True
        )
        report = materialize_to_parquet(
            raw_report.select("line_no", *STATUS_REPORT.headers)
        )
        validated = planning.add_rejection_reasons(report, ["bin"])
        set_aside(
            validated.dropna(subset="reason").drop("line_no"),
            output,
            "unused_report_rows",
        )
        pending = get_pending_bins_from_report(
            validated.filter(isnull("reason")), warehouse
        )
    else:
        pending = warehouse.pending(warehouse.own_group)
    return write_task_list(pending, config, output)


def next_tasks_from_report(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Plan tasks from the status report in the folder, generating the report first if missing.

    This allows planning with other groups, sizes or seeds without rescanning the logs.
    """
    output = resolve_work_folder(spark, folder)
    report_file = output.output(STATUS_REPORT.file_name)
    if not report_file.exists():
        status_report(spark, data_dir, config, output.path)
    return next_tasks(spark, data_dir, config, output.path, report_file.path)


def publish_tasks(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = replace(DEFAULT_CONFIG, publish=True),
    folder: str | None = None,
) -> DataFrame:
    """Plan the next tasks, write their payloads to the outbox and return the outbox contents."""
    output = resolve_work_folder(spark, folder)
    next_tasks(spark, data_dir, config, output.path)
    payloads = outbox.publish_tasks(output, config).payloads()
    return payloads.select(
        "task_name", array_size("bins").alias("bin_count"), "payload"
    )


def next_tasks_all_sites(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
    sites: Sequence[str] = DEFAULT_SITES,
) -> DataFrame:
    """Write a task list for every site and group, from a single scan of the logs."""
    warehouse = Warehouse.open(spark, data_dir, config)
    feeds = warehouse.feeds
    partition_cols = ["site", "group_name"]
    site_bins = bins.get_stock_bins(feeds["containers"], feeds["descriptors"], *sites)
    due_bins = planning.pending_bins(
        warehouse.with_cycles(groups.bins_in_group(site_bins, warehouse.all_groups))
    )
    last_stows = (
        activity.stow_moves(feeds["container_txns"], *sites)
        .groupBy("bin", col("parent_name").alias("site"))
        .agg(F.max("ts").alias("stow_ts"))
    )
    pending = warehouse.with_activity(
        due_bins.join(last_stows, ["bin", "site"], "left")
    )
    tasks = eager_checkpoint(planning.plan_tasks(pending, config, partition_cols))
    _write_task_lists(tasks, partition_cols, resolve_work_folder(spark, folder))
    return tasks.select(*partition_cols, "bin", "tier", "priority_rank", "task_name")


def count_queue(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank all pending bins within each group by selection priority."""
    warehouse = Warehouse.open(spark, data_dir, config)
    pending = warehouse.pending(warehouse.all_groups)
    queue = pending.select("group_name", "bin", "tier", "last_activity_date")
    return planning.prioritise_bins(queue, ["group_name"])


def selection_reasons(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report why each container is selected for the next run, or which step excludes it."""
    warehouse = Warehouse.open(spark, data_dir, config)
    containers = bins.flatten_containers(warehouse.feeds["containers"])
    flagged = bins.flag_order_bins(containers, warehouse.feeds["descriptors"])
    pending = warehouse.pending(warehouse.own_group)
    return planning.selection_reasons(flagged, warehouse.own_group, pending, config)


def select_bins_random_ties(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the next bins, breaking priority ties randomly instead of by bin name."""
    warehouse = Warehouse.open(spark, data_dir, config)
    pending = warehouse.pending(warehouse.own_group)
    return planning.select_bins_random_ties(pending, config.bin_count, config.draw_seed)


def workload_balanced_tasks(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split the next bins into tasks with near-equal numbers of stock lines to count."""
    warehouse = Warehouse.open(spark, data_dir, config)
    pending = warehouse.with_stock(warehouse.pending(warehouse.own_group))
    selected = planning.select_bins(pending, config.bin_count)
    return planning.balance_workload(selected, config.task_count)


def campaign_schedule(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Schedule the remaining runs needed to complete the required counts for the group's bins."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return planning.schedule_runs(
        warehouse.pending(warehouse.own_group), config.bin_count
    )
