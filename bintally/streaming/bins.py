"""Streaming jobs that maintain per-bin state: activity, cycle counts and the next selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from bintally.operators import activity, cycles, groups, merges, planning
from bintally.operators.joins import skew_safe_semi_join
from bintally.plans.warehouse import Warehouse
from bintally.streaming.job import StreamJob
from bintally.workspace.key_index import LazyKeySet
from bintally.workspace.locations import Location
from bintally.workspace.tables import KeyedTable


def _activity_table(folder: Location) -> KeyedTable:
    schema = "bin string, last_movement_ts timestamp, stow_ts timestamp"
    return KeyedTable(folder / "activity", schema, ["bin"])


def _counts_table(folder: Location) -> KeyedTable:
    schema = "bin string, audit_name string, count_ts timestamp, first_line_no bigint"
    return KeyedTable(folder / "counts", schema, ["bin", "audit_name"])


class _SiteJob(StreamJob):
    """Base class for jobs that get their configuration and static feeds from a ``Warehouse``."""

    def __init__(
        self, folder: Location, warehouse: Warehouse, interval: str | None = None
    ):
        super().__init__(folder, interval, warehouse.config)
        self._warehouse = warehouse

    def _activity_events(
        self, inventory_txns: DataFrame, container_txns: DataFrame
    ) -> DataFrame:
        return activity.build_activity_events(
            activity.stock_movements(inventory_txns, self._config.movement_types),
            activity.stow_moves(container_txns, self._config.site),
        )

    def _count_lines(self, audit_lines: DataFrame) -> DataFrame:
        valid_lines = self._warehouse.with_iso_times(audit_lines).dropna(
            subset=["bin", "audit_name"]
        )
        return valid_lines.select("bin", "audit_name", "line_no", "ts_raw")


class LastActivityJob(_SiteJob):
    """Maintains the latest movement and stow timestamps for each container.

    Two timestamps per container fit in the state store, which emits only the rows to upsert.
    """

    fixed_settings = ("site", "movement_types")

    def start(
        self, inventory_txns: DataFrame, container_txns: DataFrame
    ) -> StreamingQuery:
        events = self._activity_events(inventory_txns, container_txns)
        return self._start(activity.activity_per_bin(events), "update")

    def apply(self, batch: DataFrame) -> None:
        _activity_table(self.folder).upsert(batch)

    def read(self) -> DataFrame:
        """Return stock bins with any activity, with both timestamps and the local activity date."""
        all_activity = _activity_table(self.folder).read()
        stock_bin_activity = all_activity.join(self._warehouse.bins, "bin", "left_semi")
        return activity.attach_activity_date(stock_bin_activity, self._config.zone)


class CycleStatusJob(_SiteJob):
    """Maintains the first two cycle counts for each bin.

    A late-arriving line can change a count's timestamp and reorder the bin's counts, so all counts
    are stored and re-ranked for the bins in each batch.
    """

    fixed_settings = ("start", "ignored_statuses", "time_format", "zone")

    def start(self, audit_lines: DataFrame) -> StreamingQuery:
        return self._start(self._count_lines(audit_lines))

    def apply(self, batch: DataFrame) -> None:
        counts_table = _counts_table(self.folder)
        key_filter = counts_table.part_with(batch)
        merges.upsert_earliest_counts(
            counts_table, cycles.audits_per_bin(batch), key_filter
        )
        affected_counts = skew_safe_semi_join(
            counts_table.read(key_filter), batch, ["bin"]
        )
        counts = cycles.lines_of_audits(affected_counts, self._warehouse.audits)
        totals = counts.groupBy("bin").agg(count("*").alias("count_total"))
        self._status.upsert(
            totals.join(cycles.pivot_cycles_per_bin(counts, self._config.zone), "bin")
        )

    def read(self) -> DataFrame:
        """Return every counted bin with its ``count_total`` and the four cycle columns."""
        return self._status.read()

    @property
    def _status(self) -> KeyedTable:
        schema = (
            "bin string, count_total bigint, cycle1_date date, cycle1_audit string, "
            "cycle2_date date, cycle2_audit string"
        )
        return KeyedTable(self.folder / "cycle_status", schema, ["bin"])


class NextBinsJob(_SiteJob):
    """Maintains the list of bins that a run would currently select.

    The three feeds are unioned into one stream so that a single writer sees all changes. Each batch
    is merged into the activity and counts tables, and the tier and date in the queue are recomputed
    only for its bins. The full queue is re-ranked only if one of those bins was already selected.

    Containers and audits may have changed while the job was stopped, so the first batch after
    startup rebuilds the queue for all bins.
    """

    fixed_settings = ("site", "movement_types", "time_format")
    _has_queue = False

    def start(
        self,
        inventory_txns: DataFrame,
        container_txns: DataFrame,
        audit_lines: DataFrame,
    ) -> StreamingQuery:
        events = self._activity_events(inventory_txns, container_txns)
        lines = self._count_lines(audit_lines)
        return self._start(events.unionByName(lines, allowMissingColumns=True))

    def apply(self, batch: DataFrame) -> None:
        activity_table = _activity_table(self.folder)
        counts_table = _counts_table(self.folder)
        events = batch.filter(isnull("audit_name"))
        lines = batch.filter(isnotnull("audit_name"))
        key_filter = activity_table.part_with(batch) if self._has_queue else None
        merges.upsert_max_timestamps(
            activity_table,
            activity.activity_per_bin(events),
            activity.ACTIVITY_TIME_COLUMNS,
            key_filter,
        )
        merges.upsert_earliest_counts(
            counts_table, cycles.audits_per_bin(lines), key_filter
        )

        if self._has_queue:
            group_bins = skew_safe_semi_join(
                self._queue.read(key_filter), batch, ["bin"]
            )
            updated_bins = self._queue.upsert(self._queued(group_bins, key_filter))
            selected_bins = self.read()
            if selected_bins.join(updated_bins, "bin", "left_semi").isEmpty():
                candidates = selected_bins.unionByName(
                    updated_bins, allowMissingColumns=True
                )
            else:
                candidates = self._queue.read()
        else:
            group_bins = groups.bins_in_group(
                self._warehouse.bins, self._warehouse.own_group
            )
            candidates = self._queue.replace(self._queued(group_bins, key_filter))
        due_bins = candidates.filter(isnotnull("tier")).select(
            "bin", "tier", "last_activity_date"
        )
        self._selection.replace(planning.select_bins(due_bins, self._config.bin_count))
        self._has_queue = True

    def read(self) -> DataFrame:
        """Return the selected bins as of the latest batch."""
        return self._selection.read()

    def _queued(
        self, group_bins: DataFrame, key_filter: LazyKeySet | None
    ) -> DataFrame:
        """Add the activity date and tier to the given bins. The tier is null for bins not due."""
        activity_table = _activity_table(self.folder)
        counts_table = _counts_table(self.folder)
        counts = cycles.lines_of_audits(
            counts_table.read(key_filter), self._warehouse.audits
        )
        with_cycles = cycles.attach_cycles(
            group_bins.select("bin", "cycles"), counts, self._config.zone
        )
        with_activity = with_cycles.withColumn("tier", planning.tier()).join(
            activity_table.read(key_filter), "bin", "left"
        )
        return activity.attach_activity_date(with_activity, self._config.zone)

    @property
    def _queue(self) -> KeyedTable:
        schema = "bin string, cycles int, tier int, last_activity_date date"
        return KeyedTable(self.folder / "queue", schema, ["bin"])

    @property
    def _selection(self) -> KeyedTable:
        schema = "bin string, tier int, last_activity_date date, priority_rank bigint"
        return KeyedTable(self.folder / "next_bins", schema, ["bin"])
