"""Base DataFrames shared by most jobs, derived lazily from the input feeds."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, when

from bintally.config import CampaignConfig
from bintally.errors import EmptyInputError
from bintally.functions.times import (
    collect_timestamp_aggregate,
    to_local_time,
    parse_instant,
)
from bintally.operators import (
    activity,
    bins,
    checks,
    cycles,
    groups,
    planning,
    stock,
    variances,
)
from bintally.session import enable_skew_join_splitting
from bintally.sources.feeds import Feeds, open_parquet_feeds
from bintally.workspace.scratch import materialize_to_parquet

# Campaign configuration used when a job does not provide its own.
DEFAULT_CONFIG = CampaignConfig(
    site="ASRS-1",
    group="書籍",
    zone="Asia/Tokyo",
    start=datetime(2024, 3, 1, tzinfo=timezone.utc),
    run_time=datetime(2024, 7, 1, tzinfo=timezone.utc),
)


def open_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Enable skew join splitting and open the Parquet feeds in ``data_dir``."""
    enable_skew_join_splitting(spark)
    return open_parquet_feeds(spark, data_dir)


class Warehouse:
    """Shared DataFrames for one site and campaign. Feeds are opened on first use."""

    def __init__(self, feeds: Feeds, config: CampaignConfig) -> None:
        self.feeds = feeds
        self.config = config

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
    ) -> Warehouse:
        return cls(open_feeds(spark, data_dir), config)

    @property
    def today(self) -> date:
        return self.config.local(self.config.run_time).date()

    @cached_property
    def bins(self) -> DataFrame:
        """The site's stock bins, with columns ``bin`` and ``bin_type``."""
        containers = self.feeds["containers"]
        descriptors = self.feeds["descriptors"]
        return bins.get_stock_bins(containers, descriptors, self.config.site).drop(
            "site"
        )

    @cached_property
    def slotted_bins(self) -> DataFrame:
        """The site's stock bins, with a ``slot_count`` column added."""
        return bins.attach_slot_count(self.bins, self.feeds["descriptors"])

    @cached_property
    def stock_lines(self) -> DataFrame:
        """Lines of the current stock export, filtered to the site."""
        lines = stock.site_inventory(self.feeds["inventory"], self.config.site)
        return stock.cast_quantities(lines)

    @cached_property
    def movements(self) -> DataFrame:
        return activity.stock_movements(
            self.feeds["inventory_txns"], self.config.movement_types
        )

    @cached_property
    def stows(self) -> DataFrame:
        return activity.stow_moves(self.feeds["container_txns"], self.config.site)

    @cached_property
    def audits(self) -> DataFrame:
        """Campaign audits, excluding those with an ignored status."""
        campaign_audits = cycles.campaign_audits(
            self.feeds["audits"], self.config.campaign_start
        )
        return cycles.counted_audits(campaign_audits, self.config.ignored_statuses)

    @cached_property
    def audit_export(self) -> DataFrame:
        """Raw campaign audit lines, as exported."""
        return cycles.lines_of_audits(self.feeds["audit_lines"], self.audits)

    @cached_property
    def audit_lines(self) -> DataFrame:
        """Campaign audit lines as strings, with ISO 8601 timestamps."""
        return self.with_iso_times(self.audit_export)

    @cached_property
    def typed_lines(self) -> DataFrame:
        """Campaign audit lines with parsed timestamps, quantities and variances."""
        return variances.typed_lines(self.audit_lines)

    @cached_property
    def counts(self) -> DataFrame:
        """Campaign audit lines aggregated to one count per bin and audit."""
        return cycles.audits_per_bin(self.audit_lines)

    @cached_property
    def all_lines(self) -> DataFrame:
        """All audit lines, regardless of campaign, as strings with ISO 8601 timestamps."""
        return self.with_iso_times(self.feeds["audit_lines"])

    @cached_property
    def all_groups(self) -> DataFrame:
        return groups.resolve_groups(self.feeds["bin_groups"])

    @cached_property
    def own_group(self) -> DataFrame:
        return groups.resolve_group(self.feeds["bin_groups"], self.config.group)

    def keep_audit_export(self) -> DataFrame:
        """Materialize the campaign audit lines so downstream queries scan only that subset."""
        self.audit_export = materialize_to_parquet(self.audit_export)
        return self.audit_export

    def with_iso_times(self, lines: DataFrame) -> DataFrame:
        """Convert ``ts_raw`` from the configured time format, if any, to ISO 8601.

        Values in any other format are wrapped in brackets, so they still fail to parse downstream
        but can be reported.
        """
        if not self.config.time_format:
            return lines
        raw_ts = col("ts_raw")
        iso_ts = to_local_time(
            parse_instant(raw_ts, pattern=self.config.time_format), "UTC"
        ).cast("string")
        invalid_ts = when(raw_ts != "", format_string("[%s]", raw_ts))
        return lines.withColumn("ts_raw", coalesce(iso_ts, invalid_ts))

    def past_export(self, exported_at_agg: Column) -> tuple[datetime | None, DataFrame]:
        """Return the timestamp and lines of the stock snapshot chosen by an aggregate, e.g. min."""
        snapshots = self.feeds["past_inventory"]
        snapshot_ts = collect_timestamp_aggregate(snapshots, exported_at_agg)
        return snapshot_ts, snapshots.filter(col("exported_at") == snapshot_ts).drop(
            "exported_at"
        )

    def require_inputs(self, movements: bool = True) -> None:
        """Stop if the site has no containers or stock bins, or if there is no movement at all."""
        containers = bins.site_containers(self.feeds["containers"], self.config.site)
        empty_inputs = checks.find_empty_inputs(
            containers, self.bins, self.movements if movements else None
        )
        if empty_inputs:
            raise EmptyInputError(f"no {empty_inputs[0]} found for {self.config.site}")

    def with_stock(self, report: DataFrame) -> DataFrame:
        """Add ``line_count`` and ``total_pieces``."""
        return stock.attach_stock(report, stock.stock_per_bin(self.stock_lines))

    def with_stows(self, report: DataFrame) -> DataFrame:
        """Add ``stow_ts``."""
        return activity.attach_stow_time(report, activity.last_stow_per_bin(self.stows))

    def with_activity(self, report: DataFrame) -> DataFrame:
        """Add ``last_activity_date``. An existing ``stow_ts`` column is reused, then dropped."""
        with_stow_ts = (
            report if "stow_ts" in report.columns else self.with_stows(report)
        )
        last_movements = activity.last_movement_per_bin(
            activity.bin_touches(self.movements)
        )
        with_times = activity.attach_last_movement(with_stow_ts, last_movements)
        return activity.attach_activity_date(with_times, self.config.zone).drop(
            *activity.ACTIVITY_TIME_COLUMNS
        )

    def with_cycles(self, report: DataFrame) -> DataFrame:
        """Add the dates and audit names of each bin's first two counts."""
        return cycles.attach_cycles(report, self.counts, self.config.zone)

    def with_status(self, report: DataFrame) -> DataFrame:
        """Add the stock, activity and cycle columns of the status report."""
        return self.with_cycles(self.with_activity(self.with_stock(report)))

    def group_bins(self, resolved_groups: DataFrame) -> DataFrame:
        """Return one row per group and bin, with the cycle columns added."""
        return self.with_cycles(groups.bins_in_group(self.bins, resolved_groups))

    def pending(self, resolved_groups: DataFrame) -> DataFrame:
        """Return the groups' pending bins, with the columns needed to prioritize them."""
        return self.with_activity(
            planning.pending_bins(self.group_bins(resolved_groups))
        )
