"""End-to-end pipeline that reads the feeds and writes the status report, task list and outbox."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bintally.config import CampaignConfig
from bintally.errors import CampaignError, OngoingAuditError
from bintally.operators.audit_checks import ongoing_audits
from bintally.operators.checks import bins_without_activity
from bintally.operators.cycles import summarize_untimed_counts
from bintally.operators.stock import site_inventory, unreadable_quantities
from bintally.plans.reports import write_bin_list
from bintally.plans.tasks import get_pending_bins_from_report, write_task_list
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.session import run_concurrently, enable_skew_join_splitting
from bintally.sources.csv_files import write_audit_export, write_csv
from bintally.sources.feeds import Feeds, open_parquet_feeds
from bintally.sources.layouts import STATUS_REPORT
from bintally.sources.outbox import Outbox, publish_tasks
from bintally.sources.snapshots import (
    campaign_start,
    get_latest_baseline,
    snapshot_inventory,
    create_baseline,
)
from bintally.workspace.leases import Lease
from bintally.workspace.locations import Location
from bintally.workspace.scratch import eager_checkpoint, resolve_work_folder
from bintally.workspace.tables import set_aside

log = logging.getLogger(__name__)

# Landed feeds are validated when opened, so a run opens all of them before writing anything.
RUN_FEEDS = (
    "containers",
    "descriptors",
    "bin_groups",
    "inventory",
    "container_txns",
    "inventory_txns",
    "audits",
    "audit_lines",
)


@dataclass(frozen=True)
class RunResult:
    """Outputs and diagnostics of a completed run."""

    campaign_start: datetime
    report: DataFrame
    tasks: DataFrame
    outbox: Outbox
    untimed_counts: DataFrame


def run_campaign(
    feeds: Feeds, config: CampaignConfig, state: Location, output: Location
) -> RunResult:
    """Run the campaign pipeline once.

    ``state`` stores the inventory snapshots, bin list and audit export, and must persist between
    runs: the campaign start comes from its baseline, not from ``config.start``. ``output`` stores
    the status report, task list and outbox.

    The run aborts at the first failed stage. Each file is replaced atomically, so a failed run
    can be retried on the same folders. A lease on ``state`` is held while writing.

    Raises:
        CampaignError: Validation or a stage failed, or another run is in progress.
    """
    with _validate_and_lock_state(feeds, config, state, output) as folders:
        return _run_stages(feeds, config, *folders)


def _run_stages(
    feeds: Feeds, config: CampaignConfig, state: Location, output: Location
) -> RunResult:
    with _wrap_stage_errors("saving the stock"):
        snapshot_inventory(feeds["inventory"], config, state)
        if ("quantity", "string") in feeds["inventory"].dtypes:
            unparseable_quantities = unreadable_quantities(
                site_inventory(feeds["inventory"], config.site)
            )
            set_aside(unparseable_quantities, output, "unreadable_quantities")
        warehouse = _build_campaign_warehouse(feeds, config, state)
    with _wrap_stage_errors("listing the bins"):
        stowed_bins = eager_checkpoint(warehouse.with_stows(warehouse.slotted_bins))
        write_bin_list(stowed_bins, config.zone, state)
    with _wrap_stage_errors("exporting the audits"):
        write_audit_export(warehouse.keep_audit_export(), state)
    with _wrap_stage_errors("writing the status report"):
        report = write_csv(warehouse.with_status(stowed_bins), output, STATUS_REPORT)
        untimed_counts = warn_about_gaps(report, warehouse.counts, stowed_bins)
    with _wrap_stage_errors("planning the tasks"):
        tasks = write_task_list(
            get_pending_bins_from_report(report, warehouse), config, output
        )
    with _wrap_stage_errors("publishing the tasks"):
        outbox = publish_tasks(output, config)
    return RunResult(
        warehouse.config.campaign_start, report, tasks, outbox, untimed_counts
    )


def begin_campaign(
    feeds: Feeds, config: CampaignConfig, state: Location, output: Location
) -> None:
    """Create a new baseline, which resets count numbering, and write the status report.

    A baseline cannot be rolled back, so the inputs must first pass the same validation as a run.
    """
    with _validate_and_lock_state(feeds, config, state, output) as (state, output):
        with _wrap_stage_errors("saving the stock"):
            create_baseline(feeds["inventory"], config, state)
        with _wrap_stage_errors("writing the status report"):
            rebuild_report(feeds, config, state, output)


def rebuild_report(
    feeds: Feeds, config: CampaignConfig, state: Location, output: Location
) -> tuple[datetime, DataFrame]:
    """Write only the status report, for example after a new baseline starts a new campaign.

    Does not modify ``state``. Returns the campaign start time and the report.
    """
    enable_skew_join_splitting(state.spark)
    warehouse = _build_campaign_warehouse(feeds, config, state)
    report = write_csv(
        warehouse.with_status(warehouse.slotted_bins), output, STATUS_REPORT
    )
    return warehouse.config.campaign_start, report


def campaign_first_run(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = replace(DEFAULT_CONFIG, group="STD"),
    folder: str | None = None,
) -> DataFrame:
    """Run the full pipeline in a new folder and return the initial tasks with each bin's stock."""
    work_folder = resolve_work_folder(spark, folder)
    result = run_campaign(
        open_parquet_feeds(spark, data_dir),
        config,
        work_folder / "state",
        work_folder / "output",
    )
    return result.report.join(result.tasks.select("bin", "task_name"), "bin").select(
        "bin", "task_name", "line_count", "total_pieces", "last_activity_date"
    )


def warn_about_undated_bins(undated_bins: DataFrame) -> None:
    """Log how many bins have no activity date, if any."""
    undated_count = undated_bins.count()
    if undated_count:
        log.warning(
            "%d bins have no activity date and will be counted last", undated_count
        )


def warn_about_gaps(report: DataFrame, counts: DataFrame, bins: DataFrame) -> DataFrame:
    """Warn about bins without activity and counts without a valid timestamp.

    Returns a per-bin summary of the counts without a valid timestamp.
    """
    untimed_counts = summarize_untimed_counts(counts).join(bins, "bin", "left_semi")
    _, (untimed_total,) = run_concurrently(
        report.sparkSession,
        lambda: warn_about_undated_bins(bins_without_activity(report)),
        untimed_counts.agg(F.sum("untimed_counts")).first,
    )
    if untimed_total:
        log.warning(
            "%d counts have no readable time and leave their bins pending",
            untimed_total,
        )
    return untimed_counts


@contextmanager
def _validate_and_lock_state(
    feeds: Feeds, config: CampaignConfig, state: Location, output: Location
) -> Iterator[tuple[Location, Location]]:
    """Validate the inputs, acquire the state lease and yield both folders guarded by it."""
    enable_skew_join_splitting(state.spark)
    with _wrap_stage_errors("checking the inputs"):
        feeds.open_now(state.spark, RUN_FEEDS)
        validate_inputs(Warehouse(feeds, config))
    with Lease(state) as leased_state:
        folders = leased_state, output.guarded(leased_state.guard)
        for folder in folders:
            folder.recover()
        yield folders


def validate_inputs(warehouse: Warehouse) -> None:
    """Raise if ongoing audits block the run, the group is not configured or inputs are empty."""
    config, feeds = warehouse.config, warehouse.feeds
    if config.refuse_ongoing and not ongoing_audits(feeds["audits"]).isEmpty():
        raise OngoingAuditError("some audits are still in progress")
    bin_groups = feeds["bin_groups"]
    if bin_groups.filter(bin_groups.group_name == config.group).isEmpty():
        raise CampaignError(f"the group {config.group} is not configured")
    warehouse.require_inputs()


def _build_campaign_warehouse(
    feeds: Feeds, config: CampaignConfig, state: Location
) -> Warehouse:
    start = campaign_start(get_latest_baseline(state), config.zone)
    return Warehouse(feeds, replace(config, start=start))


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    log.info(name)
    try:
        yield
    except CampaignError:
        raise
    except Exception as error:
        raise CampaignError(f"the run failed while {name}") from error
