"""Jobs that incrementally update stored tables, so a run need not refetch the full history.

Each job bootstraps its table from the feeds when the folder is new, and only merges after that. It
holds a lease on the table while writing, and fails if the table was built with different settings.

A fetch may span multiple deliveries, and pages may arrive out of order. Arrival order matters in
only one case: if two fetches conflict on a stock transaction, the log keeps the first delivered.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from bintally.config import CampaignConfig
from bintally.functions.numbers import sum_quantity
from bintally.functions.times import collect_timestamp_aggregate, to_local_date
from bintally.operators import activity, merges
from bintally.operators.bins import flatten_containers
from bintally.operators.stock import site_inventory
from bintally.plans.loads import newly_fetched
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse, open_feeds
from bintally.sources import endpoints
from bintally.sources.feeds import SCHEMAS
from bintally.sources.layouts import STATUS_REPORT
from bintally.sources.pages import (
    FETCH_ORDER,
    FETCH_ORDER_SCHEMA,
    with_initial_fetch_order,
)
from bintally.workspace.leases import Lease
from bintally.workspace.locations import Location
from bintally.workspace.scratch import (
    eager_checkpoint,
    materialize_to_parquet,
    resolve_work_folder,
)
from bintally.workspace.settings import SettingsRecord
from bintally.workspace.tables import (
    DatePartitionedLog,
    KeyedTable,
    set_aside,
    write_table,
)

# Timestamp of the run preceding the default configuration's run.
PREVIOUS_RUN = datetime(2024, 5, 1, tzinfo=timezone.utc)

_TXN_LOG_FEEDS = ("container_txns", "inventory_txns")

_MOVEMENT_LOG_SCHEMA = f"{SCHEMAS['inventory_txns']}, fetch_id bigint, txn_date date"
_CONTAINERS_SCHEMA = (
    f"bin string, bin_type string, parent_name string, {FETCH_ORDER_SCHEMA}"
)
_STOW_TIMES_SCHEMA = "bin string, stow_ts timestamp"
_ACTIVITY_SCHEMA = (
    "bin string, last_movement_ts timestamp, stow_ts timestamp, changed_in_load int"
)
_STATUS_HISTORY_SCHEMA = (
    "audit_id string, version_no int, audit_status string, from_fetch_id bigint, "
    "to_fetch_id bigint, is_current boolean"
)
_OBSERVATIONS_SCHEMA = f"audit_id string, audit_status string, {FETCH_ORDER_SCHEMA}"
_STOCK_HISTORY_SCHEMA = (
    "bin string, item_code string, valid_from timestamp, valid_to timestamp, "
    "quantity decimal(28,3)"
)


@contextmanager
def _lock_table_state(
    state: Location,
    table: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    *fixed_settings: str,
) -> Iterator[Location]:
    """Lock ``table``, verify its ``fixed_settings`` are unchanged and yield the state folder."""
    with Lease(state / table) as locked_folder:
        settings_record = SettingsRecord(locked_folder, config, fixed_settings)
        settings_record.require_same()
        if fixed_settings and not settings_record.exists():
            settings_record.write()
        yield state.guarded(locked_folder.guard)


def merge_movement_log(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Append fetched stock transactions not yet in the stored log and return its daily totals."""
    feeds = open_feeds(spark, data_dir)
    work_folder = resolve_work_folder(spark, folder)
    pages = feeds["api_pages"]
    txn_date = to_local_date("ts", config.zone)
    with _lock_table_state(work_folder, "movement_log", config, "zone") as state:
        log = DatePartitionedLog(
            state / "movement_log", _MOVEMENT_LOG_SCHEMA, ["txn_id"], "txn_date"
        )
        if not log.exists():
            bootstrap_cols = {"fetch_id": lit(None).cast("long"), "txn_date": txn_date}
            log.add(feeds["inventory_txns"].withColumns(bootstrap_cols))

        with newly_fetched(
            pages, endpoints.INVENTORY_TXNS, state, config.time_format
        ) as records:
            set_aside(
                records.filter(isnull("txn_id")), state, "transactions_without_id"
            )
            txns = records.withColumns(
                {"landed_at": col("fetched_at"), "txn_date": txn_date}
            )
            merges.append_new_records(
                log, txns.filter(isnotnull("txn_id")), FETCH_ORDER
            )
    return (
        log.read()
        .groupBy("txn_date")
        .agg(
            count("*").alias("txn_count"),
            count("fetch_id").alias("added_count"),
            sum_quantity("quantity").alias("total_quantity"),
        )
    )


def merge_containers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the fetched containers and return the table with each row's merge outcome."""
    feeds = open_feeds(spark, data_dir)
    with _lock_table_state(resolve_work_folder(spark, folder), "containers") as state:
        table = KeyedTable(state / "containers", _CONTAINERS_SCHEMA, ["bin"])
        if not table.exists():
            table.replace(
                with_initial_fetch_order(flatten_containers(feeds["containers"]))
            )

        with newly_fetched(feeds["api_pages"], endpoints.CONTAINERS, state) as records:
            set_aside(records.filter(isnull("bin")), state, "containers_without_name")
            updates = flatten_containers(records.filter(isnotnull("bin")), *FETCH_ORDER)
            outcomes = merges.upsert_latest(table, updates, FETCH_ORDER)
    merged = table.read().drop(*FETCH_ORDER)
    return merged.join(outcomes, "bin", "left").fillna("unchanged", "outcome")


def merge_stow_times(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Upsert the latest stow times from the fetched moves and return the old and new values."""
    warehouse = Warehouse.open(spark, data_dir, config)
    pages = warehouse.feeds["api_pages"]
    with _lock_table_state(
        resolve_work_folder(spark, folder), "stow_times", config, "site"
    ) as state:
        table = KeyedTable(state / "stow_times", _STOW_TIMES_SCHEMA, ["bin"])
        if not table.exists():
            table.replace(activity.last_stow_per_bin(warehouse.stows))

        previous = table.read().withColumnRenamed("stow_ts", "previous_ts")
        with newly_fetched(
            pages, endpoints.CONTAINER_TXNS, state, config.time_format
        ) as records:
            updates = activity.last_stow_per_bin(
                activity.stow_moves(records, config.site)
            )
            merges.upsert_max_timestamps(table, updates, ["stow_ts"])
    return (
        table.read()
        .join(previous, "bin", "left")
        .select("bin", "previous_ts", "stow_ts")
    )


def merge_audit_statuses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the fetched audits into the audit status history (SCD Type 2) and return it."""
    feeds = open_feeds(spark, data_dir)
    with _lock_table_state(
        resolve_work_folder(spark, folder), "audit_statuses"
    ) as state:
        history = KeyedTable(
            state / "audit_statuses", _STATUS_HISTORY_SCHEMA, ["audit_id", "version_no"]
        )
        observations = KeyedTable(
            state / "seen_statuses", _OBSERVATIONS_SCHEMA, ["audit_id", *FETCH_ORDER]
        )
        if not history.exists():
            null_bounds = dict.fromkeys(("from_fetch_id", "to_fetch_id"), lit(None))
            first_version = {
                "version_no": lit(1),
                "is_current": lit(True),
                **null_bounds,
            }
            history.replace(feeds["audits"].withColumns(first_version))

        with newly_fetched(feeds["api_pages"], endpoints.AUDITS, state) as records:
            valid_records = records.filter(isnotnull("audit_id"))
            merges.merge_status_history(
                history, observations, valid_records, FETCH_ORDER
            )
    return history.read()


def merge_activity_state(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Update each container's last activity from the rows that landed since the previous call.

    Each call is an incremental load, numbered from 1. The ``landed_at`` filter is pushed down to
    the scan, so files containing only older rows are skipped. Returns the stored table.
    """
    with _lock_table_state(resolve_work_folder(spark, folder), "loads") as state:
        return _apply_next_load(Warehouse.open(spark, data_dir, config), state)


def _apply_next_load(warehouse: Warehouse, state: Location) -> DataFrame:
    watermark_table = KeyedTable(
        state / "loads", "log string, load_no int, landed_at timestamp", ["log"]
    )
    last_loads = {
        row["log"]: row for row in watermark_table.read().toArrow().to_pylist()
    }
    load_no = 1 + max((row["load_no"] for row in last_loads.values()), default=0)

    # The watermark is inclusive, since more rows may have landed with the same timestamp.
    watermarks = {
        name: last_loads.get(name, {}).get("landed_at") for name in _TXN_LOG_FEEDS
    }
    log_filters = {
        name: col("landed_at") >= ts if ts else lit(True)
        for name, ts in watermarks.items()
    }
    activity_df = apply_activity_load(warehouse, state, load_no, log_filters)
    for name, is_new in log_filters.items():
        latest_ts = collect_timestamp_aggregate(
            warehouse.feeds[name].filter(is_new), F.max("landed_at")
        )
        watermarks[name] = latest_ts or watermarks[name]
    watermark_rows = [(name, load_no, ts) for name, ts in watermarks.items()]
    watermark_table.replace(
        state.spark.createDataFrame(watermark_rows, watermark_table.read().schema)
    )
    return activity_df


def apply_activity_load(
    warehouse: Warehouse,
    state: Location,
    load_no: int,
    log_filters: Mapping[str, Column],
) -> DataFrame:
    """Merge each log's rows that match its filter into the activity table and return the table."""
    logs = {
        name: warehouse.feeds[name].filter(log_filters[name]) for name in _TXN_LOG_FEEDS
    }
    batch = Warehouse(warehouse.feeds.replacing(**logs), warehouse.config)
    times = activity.activity_per_bin(
        activity.build_activity_events(batch.movements, batch.stows)
    )
    updates = times.withColumn("changed_in_load", lit(load_no))
    with _lock_table_state(
        state, "activity", warehouse.config, "site", "movement_types"
    ) as locked_state:
        table = KeyedTable(locked_state / "activity", _ACTIVITY_SCHEMA, ["bin"])
        merges.upsert_max_timestamps(
            table, materialize_to_parquet(updates), activity.ACTIVITY_TIME_COLUMNS
        )
    return table.read()


def refresh_status_report(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Refresh the stored status report and write a change feed of the bins that changed.

    A new folder is bootstrapped with the report as of ``previous_run``.
    """
    warehouse = Warehouse.open(spark, data_dir, config)
    with _lock_table_state(
        resolve_work_folder(spark, folder), "status_report", config, "site", "zone"
    ) as state:
        table = KeyedTable(state / "status_report", STATUS_REPORT.schema, ["bin"])
        if not table.exists():
            snapshot = _get_warehouse_as_of(warehouse, previous_run)
            table.replace(snapshot.with_status(snapshot.slotted_bins))

        # Write the change feed first, so a crash between writes replays changes and loses none.
        current = eager_checkpoint(warehouse.with_status(warehouse.slotted_bins))
        changes = write_table(
            merges.report_changes(table.read(), current), state, "report_changes"
        )
        table.replace(current)
    return changes.drop("change")


def _get_warehouse_as_of(warehouse: Warehouse, as_of: datetime) -> Warehouse:
    feeds = warehouse.feeds
    _, latest_export = warehouse.past_export(F.max("exported_at"))
    snapshot_feeds = feeds.replacing(
        inventory=latest_export,
        audits=feeds["audits"].filter(col("created_ts") <= as_of),
        **{
            name: feeds[name].filter(col("landed_at") <= as_of)
            for name in _TXN_LOG_FEEDS
        },
    )
    return Warehouse(snapshot_feeds, warehouse.config)


def merge_stock_history(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Merge past and current stock exports into an SCD Type 2 history per bin and item."""
    feeds = open_feeds(spark, data_dir)
    run_ts = lit(config.run_time).alias("exported_at")
    key_cols = ["bin", "item_code", "valid_from"]
    past_exports = feeds["past_inventory"].filter(col("exported_at") < config.run_time)
    export_times = past_exports.select("exported_at").unionByName(
        spark.range(1).select(run_ts)
    )
    lines = past_exports.unionByName(feeds["inventory"].select(run_ts, "*"))
    with _lock_table_state(
        resolve_work_folder(spark, folder), "stock_history", config, "site"
    ) as state:
        history = KeyedTable(state / "stock_history", _STOCK_HISTORY_SCHEMA, key_cols)
        merges.extend_stock_history(
            history, export_times, site_inventory(lines, config.site)
        )
    return history.read()
