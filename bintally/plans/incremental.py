"""Run the full pipeline incrementally from stored state and new API pages, without refetching history.

The transaction logs are read once, when the state is initialized. Reports need only each container's
latest movement and stow, plus the logged ids used to deduplicate fetched transactions. Audit lines
are aggregated to counts at the same time: pages change which audits are in the campaign, but not
their lines.

Merges cannot be rolled back. A run therefore fails before changing anything if its settings differ
from the stored ones, if another run holds the lease, or if the merged state would fail the input
validation of a full run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, shiftright

from bintally.config import CampaignConfig
from bintally.errors import CampaignError
from bintally.operators import activity, cycles, merges
from bintally.plans.campaign import validate_inputs, warn_about_gaps
from bintally.plans.loads import IncrementalBatch
from bintally.plans.tasks import get_pending_bins_from_report, write_task_list
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse, open_feeds
from bintally.session import run_concurrently
from bintally.sources.csv_files import write_csv
from bintally.sources.endpoints import FEED_ENDPOINTS
from bintally.sources.feeds import SCHEMAS, Feeds, open_parquet_feeds
from bintally.sources.layouts import STATUS_REPORT
from bintally.sources.pages import (
    FETCH_ORDER,
    FETCH_ORDER_SCHEMA,
    with_initial_fetch_order,
)
from bintally.workspace.leases import Lease
from bintally.workspace.locations import Location
from bintally.workspace.scratch import materialize_to_parquet, resolve_work_folder
from bintally.workspace.settings import SettingsRecord
from bintally.workspace.tables import KeyedTable, write_table

# Feeds that API pages never update.
_PASSTHROUGH_FEEDS = ("descriptors", "bin_groups", "inventory", "audit_lines")

# The stored state depends on these settings, so they must not change between runs.
_FIXED_SETTINGS = ("site", "movement_types", "time_format")

# Ids are looked up in ranges of size 2**_ID_RANGE_BITS, so a batch touches only a few ranges.
_ID_RANGE_BITS = 16
_TXN_BASE_SCHEMA = "id_range bigint, txn_id bigint, txn_type string"

# Table of counts for all audits, including those outside the campaign.
_COUNTS = "counts.parquet"
_COUNT_SCHEMA = "bin string, audit_name string, count_ts timestamp, first_line_no long, line_count long"


def _with_id_range(txns: DataFrame) -> DataFrame:
    return txns.withColumn("id_range", shiftright("txn_id", _ID_RANGE_BITS))


def _get_feed_names(pages: DataFrame) -> set[str]:
    """Return the names of the feeds that have at least one page."""
    feed_by_endpoint = {
        endpoint.name: feed for feed, endpoint in FEED_ENDPOINTS.items()
    }
    endpoints = (
        pages.select("endpoint")
        .filter(col("endpoint").isin(*feed_by_endpoint))
        .distinct()
    )
    return {feed_by_endpoint[row.endpoint] for row in endpoints.collect()}


def _after(table: KeyedTable, changes: DataFrame | None) -> DataFrame:
    """Return the table's rows with any ``changes`` upserted, without writing them."""
    if changes is None:
        return table.read()
    return (
        table.read()
        .join(changes, table.key, "left_anti")
        .union(changes.select(table.columns))
    )


class StoredState:
    """Persisted warehouse state for incremental runs.

    Applying a batch is idempotent, and the result does not depend on batch order or on how a fetch
    is split across batches. An interrupted batch leaves all tables readable and can be reapplied.
    """

    def __init__(self, folder: Location, config: CampaignConfig) -> None:
        self.folder, self.config = folder, config
        self._settings = SettingsRecord(folder, config, _FIXED_SETTINGS)

        def make_table(name: str, schema: str, *key: str) -> KeyedTable:
            return KeyedTable(folder / name, schema, key)

        move_ddl = "src_bin string, dst_bin string, ts timestamp"
        order_ddl = FETCH_ORDER_SCHEMA
        self._containers = make_table(
            "containers", f"{SCHEMAS['containers']}, {order_ddl}", "bin"
        )
        self._audits = make_table(
            "audits", f"{SCHEMAS['audits']}, {order_ddl}", "audit_id"
        )
        self._stows = make_table("stow_times", "bin string, stow_ts timestamp", "bin")
        self._logged_ids = make_table(
            "logged_ids", _TXN_BASE_SCHEMA, "id_range", "txn_id"
        )
        self._fetched = make_table(
            "fetched_txns",
            f"{_TXN_BASE_SCHEMA}, {move_ddl}, {order_ddl}",
            "id_range",
            "txn_id",
        )
        self._movements = make_table(
            "movement_times",
            "bin string, logged_ts timestamp, fetched_ts timestamp",
            "bin",
        )

    def is_filled(self) -> bool:
        return self.folder.is_finished()

    def fill(self, feeds: Feeds) -> None:
        """Initialize the state from a complete set of feeds, which must pass input validation."""
        validate_inputs(Warehouse(feeds, self.config))
        with Lease(self.folder) as leased_folder:
            StoredState(leased_folder, self.config)._fill(feeds)

    @contextmanager
    def applying(self, pages: DataFrame) -> Iterator[StoredState]:
        """Merge the fetches completed by ``pages`` and yield the state while holding its lease.

        Other fetches are reported and remain pending.

        Raises:
            SettingsError: The site, movement types or time format differ from the stored settings.
            StateBusyError: Another run holds the lease.
            CampaignError: The merged state would fail input validation.
        """
        if not self.is_filled():
            raise CampaignError(f"{self.folder} holds no state to apply pages to")
        self._settings.require_same()
        with Lease(self.folder) as leased_folder:
            state = StoredState(leased_folder, self.config)
            state._apply(pages)
            yield state

    def transactions(self) -> DataFrame:
        """Return the ``txn_id`` and ``txn_type`` of every known stock transaction, deduplicated."""
        return self._logged_ids.read().union(
            self._fetched.read().select(self._logged_ids.columns)
        )

    def stow_times(self) -> DataFrame:
        """Return the latest ``stow_ts`` of every container that has one."""
        return self._stows.read()

    def warehouse(self) -> Warehouse:
        """Return a warehouse over the current feeds, excluding the two transaction logs."""
        feeds = open_parquet_feeds(self.folder.spark, self.folder.path)
        merged_feeds = feeds.replacing(
            containers=self._containers.read(), audits=self._audits.read()
        )
        return Warehouse(merged_feeds, self.config)

    def counts(self) -> DataFrame:
        """Return the counts of the audits currently in the campaign."""
        warehouse = self.warehouse()
        counts_location = self.folder / _COUNTS
        if counts_location.exists():
            counts = self.folder.spark.read.schema(_COUNT_SCHEMA).parquet(
                counts_location.path
            )
        else:
            # Backward compatibility: state written by earlier versions has only the audit lines.
            counts = cycles.audits_per_bin(warehouse.all_lines)
        # Counts reference their audit the same way audit lines do, so the same filter applies.
        counts_warehouse = Warehouse(
            warehouse.feeds.replacing(audit_lines=counts), self.config
        )
        return counts_warehouse.keep_audit_export()

    def with_activity(self, report: DataFrame) -> DataFrame:
        """Add ``last_activity_date``."""
        latest_ts = greatest("logged_ts", "fetched_ts").alias("last_movement_ts")
        with_movement = activity.attach_last_movement(
            report, self._movements.read().select("bin", latest_ts)
        )
        with_stow = activity.attach_stow_time(with_movement, self.stow_times())
        return activity.attach_activity_date(with_stow, self.config.zone).drop(
            *activity.ACTIVITY_TIME_COLUMNS
        )

    def _fill(self, feeds: Feeds) -> None:
        if self.is_filled():
            raise CampaignError(f"{self.folder} already holds a state")
        self._settings.write()
        warehouse = Warehouse(feeds, self.config)
        last_movements = activity.last_movement_per_bin(
            activity.bin_touches(warehouse.movements)
        )
        txn_ids = _with_id_range(
            feeds["inventory_txns"].select("txn_id", "txn_type").distinct()
        )
        initial_data = {
            self._containers: with_initial_fetch_order(feeds["containers"]),
            self._audits: with_initial_fetch_order(feeds["audits"]),
            self._stows: activity.last_stow_per_bin(warehouse.stows),
            self._logged_ids: txn_ids.repartitionByRange("txn_id"),
            self._movements: last_movements.toDF("bin", "logged_ts").withColumn(
                "fetched_ts", lit(None)
            ),
        }
        run_concurrently(
            self.folder.spark,
            *(partial(table.replace, df) for table, df in initial_data.items()),
            *(
                partial(write_table, feeds[name], self.folder, f"{name}.parquet")
                for name in _PASSTHROUGH_FEEDS
            ),
        )
        write_table(
            cycles.audits_per_bin(self.warehouse().all_lines), self.folder, _COUNTS
        )
        self.folder.mark_finished()

    def _apply(self, pages: DataFrame) -> None:
        # Per feed: a function that computes the changes from its records, and one that writes them.
        handlers: dict[str, tuple[Callable, Callable]] = {
            "containers": (
                partial(self._later, self._containers),
                self._containers.upsert,
            ),
            "audits": (partial(self._later, self._audits), self._audits.upsert),
            "container_txns": (self._last_stows, self._raise_stows),
            "inventory_txns": (self._winning_transactions, self._add_transactions),
        }
        # Only a new page can complete a fetch. Feeds without one just report their pending fetches,
        # because every later read of a table would have to merge in even an empty commit.
        feeds_with_pages = _get_feed_names(pages)
        batches = {}
        changes = {}

        def stage_changes(feed: str) -> None:
            endpoint = replace(
                FEED_ENDPOINTS[feed], time_format=self.config.time_format
            )
            batches[feed] = IncrementalBatch(pages, endpoint, self.folder)
            if feed in feeds_with_pages:
                changes[feed] = materialize_to_parquet(
                    handlers[feed][0](batches[feed].records)
                )

        def commit_changes(feed: str) -> None:
            if feed in feeds_with_pages:
                handlers[feed][1](changes[feed])
            batches[feed].settle()

        run_concurrently(
            self.folder.spark, *(partial(stage_changes, feed) for feed in handlers)
        )
        fetched_txns = _after(self._fetched, changes.get("inventory_txns"))
        merged_feeds = self.warehouse().feeds.replacing(
            containers=_after(self._containers, changes.get("containers")),
            audits=_after(self._audits, changes.get("audits")),
            inventory_txns=self._logged_ids.read().unionByName(
                fetched_txns, allowMissingColumns=True
            ),
        )
        validate_inputs(Warehouse(merged_feeds, self.config))
        run_concurrently(
            self.folder.spark, *(partial(commit_changes, feed) for feed in handlers)
        )

    @staticmethod
    def _later(table: KeyedTable, records: DataFrame) -> DataFrame:
        keyed_records = materialize_to_parquet(
            records.dropna(subset=table.key).select(table.columns)
        )
        return merges.get_latest_updates(table, keyed_records, FETCH_ORDER)

    def _last_stows(self, records: DataFrame) -> DataFrame:
        return activity.last_stow_per_bin(
            activity.stow_moves(records, self.config.site)
        )

    def _raise_stows(self, stows: DataFrame) -> None:
        merges.upsert_max_timestamps(self._stows, stows, ["stow_ts"])

    def _winning_transactions(self, records: DataFrame) -> DataFrame:
        """Return the transactions to upsert: ids not in the log, keeping the first in fetch order."""
        txns = materialize_to_parquet(_with_id_range(records.dropna(subset="txn_id")))
        # Prune both tables with the same ranges. Deriving them from new_txns would evaluate its join.
        id_ranges = self._logged_ids.part_with(txns)
        new_txns = txns.join(
            self._logged_ids.read(id_ranges), self._logged_ids.key, "left_anti"
        )
        return merges.get_earliest_updates(
            self._fetched, new_txns, FETCH_ORDER, id_ranges
        )

    def _add_transactions(self, updates: DataFrame) -> None:
        """Upsert fetched transactions and update each bin's last movement time.

        A late-arriving fetch can replace a stored record and move a timestamp backwards. Only then
        are the stored fetched transactions read, to recompute the times for that record's bins.
        """
        # Write the timestamps first, so that a retry after a failure selects the same updates.
        stale_bins = activity.bin_touches(updates.select("stored.*")).select("bin")
        if not stale_bins.isEmpty():
            unchanged_txns = self._fetched.read().join(
                updates, self._fetched.key, "left_anti"
            )
            affected_rows = self._movements.rows_of(stale_bins.distinct()).drop(
                "fetched_ts"
            )
            self._movements.upsert(
                affected_rows.join(self._last_movements(unchanged_txns), "bin", "left")
            )
        new_times = self._last_movements(updates).withColumn("logged_ts", lit(None))
        merges.upsert_max_timestamps(
            self._movements, new_times, ["logged_ts", "fetched_ts"]
        )
        self._fetched.upsert(updates)

    def _last_movements(self, txns: DataFrame) -> DataFrame:
        touches = activity.bin_touches(
            activity.stock_movements(txns, self.config.movement_types)
        )
        return activity.last_movement_per_bin(touches).toDF("bin", "fetched_ts")


def run_from_state(state: StoredState, pages: DataFrame, output: Location) -> DataFrame:
    """Apply a batch of pages, then overwrite the status report and the task list.

    Returns the report with the ``priority_rank`` of the selected bins. If the run is rejected (see
    ``StoredState.applying``), the state and both outputs are left unchanged.
    """
    with state.applying(pages) as leased_state:
        output = output.guarded(leased_state.folder.guard)
        output.recover()
        warehouse = leased_state.warehouse()
        warehouse.counts = leased_state.counts()
        bin_activity = leased_state.with_activity(
            warehouse.with_stock(warehouse.slotted_bins)
        )
        report = write_csv(warehouse.with_cycles(bin_activity), output, STATUS_REPORT)
        tasks, _ = run_concurrently(
            output.spark,
            partial(
                write_task_list,
                get_pending_bins_from_report(report, warehouse),
                state.config,
                output,
            ),
            partial(warn_about_gaps, report, warehouse.counts, report.select("bin")),
        )
    return report.join(tasks.select("bin", "priority_rank"), "bin", "left")


def campaign_incremental_run(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the state in ``folder`` and the pages in ``api_pages``.

    The other feeds are read only on the first run, to initialize the state.
    """
    feeds = open_feeds(spark, data_dir)
    work_folder = resolve_work_folder(spark, folder)
    state = StoredState(work_folder / "state", config)
    if not state.is_filled():
        state.fill(feeds)
    return run_from_state(state, feeds["api_pages"], work_folder / "output")
