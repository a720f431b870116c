"""Streaming jobs that process stock transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from bintally.config import CampaignConfig
from bintally.functions.numbers import sum_quantity
from bintally.functions.times import (
    to_local_date,
    period_index,
    period_start,
    add_duration,
)
from bintally.operators.activity import bin_touches, stock_movements
from bintally.operators.joins import skew_safe_semi_join
from bintally.plans.warehouse import Warehouse
from bintally.sources.feeds import SCHEMAS
from bintally.streaming.job import StreamJob, truncate_to_month
from bintally.workspace.locations import Location
from bintally.workspace.scratch import eager_checkpoint
from bintally.workspace.tables import DatePartitionedLog, KeyedTable

# A movement that arrives more than this long after its event time is reported as late.
LATENESS_THRESHOLD = timedelta(hours=24)

# Session gap: a longer interval between two movements ends a visit to a bin.
VISIT_GAP = timedelta(minutes=30)

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


class MovementIngestionJob(StreamJob):
    """Stores each transaction once: in ``movements`` if it is valid, otherwise in ``quarantine``.

    A valid transaction has a configured movement type, a timestamp and at least one bin.
    """

    fixed_settings = ("movement_types", "zone")

    def __init__(
        self, folder: Location, config: CampaignConfig, interval: str | None = None
    ):
        super().__init__(folder, interval, config)
        schema = f"{SCHEMAS['inventory_txns']}, txn_date date"
        self.movements = DatePartitionedLog(
            self.folder / "movements", schema, ["txn_id"], "txn_date"
        )
        # Quarantined rows may have no event time, so they are partitioned by arrival month.
        self.quarantine = DatePartitionedLog(
            self.folder / "quarantine",
            f"{schema}, outcome string, month date",
            ["txn_id"],
            "month",
        )

    def start(self, inventory_txns: DataFrame) -> StreamingQuery:
        is_movement = col("txn_type").isin(*self._config.movement_types)
        outcome = (
            when(~coalesce(is_movement, lit(False)), "other_type")
            .when(isnull("ts"), "no_time")
            .when(isnull("src_bin") & isnull("dst_bin"), "no_bin")
            .otherwise("landed")
        )
        txn_date = to_local_date("ts", self._config.zone)
        return self._start(
            inventory_txns.withColumns({"txn_date": txn_date, "outcome": outcome})
        )

    def apply(self, batch: DataFrame) -> None:
        is_valid = col("outcome") == "landed"
        self.movements.add(batch.filter(is_valid))
        self.quarantine.add(
            batch.filter(~is_valid).withColumn("month", truncate_to_month("landed_at"))
        )

    def daily_totals(self) -> DataFrame:
        """Return the stored transaction count and total quantity per outcome and local date."""
        valid_txns = self.movements.read().withColumn("outcome", lit("landed"))
        all_txns = valid_txns.unionByName(self.quarantine.read().drop("month"))
        return all_txns.groupBy("outcome", "txn_date").agg(
            count("*").alias("txn_count"),
            sum_quantity("quantity").alias("total_quantity"),
        )


def _append_and_get_matching_rows(
    batch: DataFrame, table: KeyedTable, key: Sequence[str]
) -> DataFrame:
    """Deduplicate and append the batch, then return all stored rows that share a key with it."""
    incoming = batch.select(table.columns).distinct()
    if not table.exists():
        return table.upsert(incoming)
    existing = eager_checkpoint(
        skew_safe_semi_join(table.read(table.part_with(batch)), batch, key)
    )
    return existing.unionByName(
        table.upsert(incoming.join(existing, table.key, "left_anti"))
    )


class HourlyMovementsJob(StreamJob):
    """Maintains totals per hour and movement type. Late rows update their event-time hour."""

    fixed_settings = ("movement_types",)

    def __init__(
        self, folder: Location, config: CampaignConfig, interval: str | None = None
    ):
        super().__init__(folder, interval, config)
        self._seen = KeyedTable(
            self.folder / "seen",
            "hour_no bigint, txn_id bigint, hour_start timestamp, txn_type string, "
            "quantity decimal(18,3), is_late boolean",
            ["hour_no", "txn_id"],
            grows_only=True,
        )
        self.hours = KeyedTable(
            self.folder / "hours",
            "hour_start timestamp, txn_type string, movement_count bigint, "
            "total_quantity decimal(28,3), late_count bigint",
            ["hour_start", "txn_type"],
        )

    def start(self, inventory_txns: DataFrame) -> StreamingQuery:
        movements = stock_movements(inventory_txns, self._config.movement_types)
        derived_columns = {
            "hour_start": period_start("ts", _HOUR),
            "is_late": col("landed_at") > add_duration("ts", LATENESS_THRESHOLD),
            "hour_no": period_index("ts", _HOUR),
        }
        return self._start(
            movements.filter(isnotnull("ts")).withColumns(derived_columns)
        )

    def apply(self, batch: DataFrame) -> None:
        movements = _append_and_get_matching_rows(batch, self._seen, self.hours.key)
        self.hours.upsert(
            movements.groupBy(self.hours.key).agg(
                count("*").alias("movement_count"),
                sum_quantity("quantity").alias("total_quantity"),
                count_if("is_late").alias("late_count"),
            )
        )


class BinVisitsJob(StreamJob):
    """Sessionizes each stock bin's movements into visits.

    Visits are stored per bin and UTC day, at most 48 per day. A batch recomputes only the days it
    affects, so a late row can merge two visits without reprocessing the bin's full history.
    """

    fixed_settings = ("site", "movement_types")

    def __init__(
        self, folder: Location, warehouse: Warehouse, interval: str | None = None
    ):
        super().__init__(folder, interval, warehouse.config)
        self._warehouse = warehouse
        self._seen = KeyedTable(
            self.folder / "seen",
            "day_no bigint, bin string, txn_id bigint, ts timestamp",
            ["day_no", "bin", "txn_id"],
            grows_only=True,
        )
        self._days = KeyedTable(
            self.folder / "days",
            "day_no bigint, bin string, "
            "visits array<struct<first_ts timestamp, last_ts timestamp, movement_count bigint>>",
            ["day_no", "bin"],
        )

    def start(self, inventory_txns: DataFrame) -> StreamingQuery:
        movements = stock_movements(
            inventory_txns, self._warehouse.config.movement_types
        )
        touches = bin_touches(movements.filter(isnotnull("ts"))).select(
            "bin", "txn_id", "ts"
        )
        return self._start(touches.withColumn("day_no", period_index("ts", _DAY)))

    def apply(self, batch: DataFrame) -> None:
        stock_bin_touches = batch.join(self._warehouse.bins, "bin", "left_semi")
        # Pre-aggregate into time buckets of VISIT_GAP: all movements in a bucket share one visit.
        buckets = (
            _append_and_get_matching_rows(stock_bin_touches, self._seen, self._days.key)
            .groupBy("day_no", "bin", period_start("ts", VISIT_GAP))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("movement_count"),
            )
        )
        visits = collect_list(struct("first_ts", "last_ts", "movement_count")).alias(
            "visits"
        )
        self._days.upsert(
            _merge_sessions(buckets, self._days.key).groupBy(self._days.key).agg(visits)
        )

    def visits(self) -> DataFrame:
        """Return all visits so far. Only those near midnight still need merging across days."""
        stored = self._days.read().select("bin", inline("visits"))
        padded_start = add_duration("first_ts", -VISIT_GAP)
        padded_end = add_duration("last_ts", VISIT_GAP)
        near_midnight = period_start(padded_start, _DAY) != period_start(
            padded_end, _DAY
        )
        overnight = _merge_sessions(stored.filter(near_midnight), ["bin"])
        return stored.filter(~near_midnight).unionByName(overnight)


def _merge_sessions(sessions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge sessions at most ``VISIT_GAP`` apart. Each key has at most one per time bucket."""
    window = Window.partitionBy(*key).orderBy("first_ts")
    is_continuation = col("first_ts") <= add_duration(
        lag("last_ts").over(window), VISIT_GAP
    )
    return (
        sessions.withColumn("opens", when(is_continuation, 0).otherwise(1))
        .withColumn("visit_no", F.sum("opens").over(window))
        .groupBy(*key, "visit_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("movement_count").alias("movement_count"),
        )
        .drop("visit_no")
    )
