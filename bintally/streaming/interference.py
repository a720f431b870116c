"""Alerts for stock movements that can invalidate a count."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    some,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from bintally.functions.times import parse_instant, period_index, add_duration
from bintally.operators.activity import bin_touches, stock_movements
from bintally.operators.cycles import lines_of_audits
from bintally.plans.warehouse import Warehouse
from bintally.streaming.job import StreamJob
from bintally.workspace.locations import Location
from bintally.workspace.scratch import eager_checkpoint
from bintally.workspace.tables import KeyedTable

# How long a bin should have no movements after its count is issued.
QUIET_PERIOD = timedelta(hours=24)

# A (day, bin) join key with more candidate pairs than this is split into salt buckets ("lanes").
PAIRS_PER_LANE = 1_000_000

_JOIN_KEY = ["day_no", "bin"]
_SALTED_JOIN_KEY = [*_JOIN_KEY, "lane"]
_ALERT_SCHEMA = "audit_name string, bin string, txn_id bigint, txn_type string, movement_ts timestamp"


class CountInterferenceJob(StreamJob):
    """Writes one alert for each movement that touches a bin in the quiet period of an audit line.

    Either side may arrive first and arbitrarily late, so both are persisted. They are joined on bin
    and UTC day, which spreads a hot bin across days and pairs it only with audits close in time.

    A hot bin can have far more alerts than movements, so alerts are never shuffled or sorted: each
    batch writes only its new alerts, as one numbered load. Persisted rows are tagged with that load
    number and count as new until the load is written, however often the batch is replayed.
    """

    fixed_settings = ("start", "ignored_statuses", "movement_types", "time_format")

    def __init__(
        self, folder: Location, warehouse: Warehouse, interval: str | None = None
    ):
        super().__init__(folder, interval, warehouse.config)
        self._warehouse = warehouse
        self._touches = KeyedTable(
            self.folder / "touches",
            "day_no bigint, bin string, txn_id bigint, txn_type string, ts timestamp, load_no int",
            [*_JOIN_KEY, "txn_id"],
            grows_only=True,
        )
        self._periods = KeyedTable(
            self.folder / "quiet_periods",
            "day_no bigint, bin string, audit_name string, opens timestamp, closes timestamp, "
            "load_no int",
            [*_JOIN_KEY, "audit_name", "opens", "closes"],
            grows_only=True,
        )
        self._alerts = self.folder / "alerts"

    def start(
        self, audit_lines: DataFrame, inventory_txns: DataFrame
    ) -> StreamingQuery:
        issued_at = parse_instant(col("ts_raw")).alias("ts")
        lines = self._warehouse.with_iso_times(audit_lines).select(
            "bin", issued_at, "audit_name"
        )
        movements = stock_movements(
            inventory_txns, self._warehouse.config.movement_types
        )
        touches = bin_touches(movements).select("bin", "ts", "txn_id", "txn_type")
        events = lines.unionByName(touches, allowMissingColumns=True).dropna(
            subset=["bin", "ts"]
        )
        return self._start(
            events.withColumn("day_no", period_index("ts", QUIET_PERIOD))
        )

    def apply(self, batch: DataFrame) -> None:
        load_no = (
            max((int(name.partition("-")[2]) for name in self._loads()), default=0) + 1
        )

        def append_and_read(
            table: KeyedTable, df: DataFrame, days: DataFrame
        ) -> DataFrame:
            """Append ``df`` and return the table's rows for ``days``, including duplicates."""
            part = table.part_with(days)
            existing = table.read(part)
            incoming = df.repartitionByRange(*table.key).withColumn(
                "load_no", lit(load_no)
            )
            combined = existing.unionByName(
                table.upsert(incoming).filter(part.condition)
            )
            return combined.withColumn("is_new", col("load_no").eqNullSafe(load_no))

        next_day = when(isnotnull("audit_name"), col("day_no") + 1)
        days = batch.select(explode(array("day_no", next_day)).alias("day_no"))
        lines = lines_of_audits(batch, self._warehouse.audits)
        periods = append_and_read(self._periods, _build_quiet_periods(lines), days)
        touches = append_and_read(
            self._touches, batch.filter(isnotnull("txn_id")), periods
        )
        writer = _find_new_conflicts(periods, touches).write.format("parquet")
        self._alerts.put(f"load-{load_no:010d}", writer)

    def alerts(self) -> DataFrame:
        """Return one row per audit, bin and interfering movement."""
        paths = [(self._alerts / name).path for name in self._loads()]
        alerts = self.folder.spark.read.schema(_ALERT_SCHEMA).parquet(*paths)
        # Backward compatibility: earlier versions stored their alerts in a keyed table.
        legacy_table = KeyedTable(
            self._alerts, _ALERT_SCHEMA, ["txn_id", "bin", "audit_name"]
        )
        return (
            alerts.unionByName(legacy_table.read()) if legacy_table.exists() else alerts
        )

    def _loads(self) -> list[str]:
        return self._alerts.names("load-*")


def _build_quiet_periods(lines: DataFrame) -> DataFrame:
    """Build the quiet periods of the audit lines, with a row for both days that each can span.

    An audit's periods for the same bin and day all overlap, so they are merged into one.
    """
    return (
        lines.groupBy(*_JOIN_KEY, "audit_name")
        .agg(
            F.min("ts").alias("opens"),
            add_duration(F.max("ts"), QUIET_PERIOD).alias("closes"),
        )
        .withColumn("day_no", explode(array("day_no", col("day_no") + 1)))
    )


def _find_new_conflicts(periods: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each conflicting (touch, audit) pair once, excluding those found in earlier loads.

    Adaptive query execution sees the size of a join's input but not of its output, so skewed keys
    are salted manually: touches are hashed into salt buckets, periods are replicated to every
    bucket, and partitions are not coalesced. Duplicates land in the same bucket, where they are
    deduplicated before the join.
    """
    skewed_keys = broadcast(eager_checkpoint(_find_skewed_keys(periods, touches)))
    num_partitions = int(
        skewed_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_skew = df.join(skewed_keys, _JOIN_KEY, "left").fillna(
            {"lanes": 1, "has_changed": True}
        )
        return (
            with_skew.filter("has_changed")
            .withColumn("lane", salt)
            .repartition(num_partitions, *_SALTED_JOIN_KEY)
        )

    audits = (
        salt_and_repartition(periods, explode(sequence(lit(0), col("lanes") - 1)))
        .groupBy(*_SALTED_JOIN_KEY, "audit_name")
        .agg(
            _aggregate_quiet_hours(lit(True)).alias("now"),
            _aggregate_quiet_hours(~col("is_new")).alias("before"),
        )
    )
    movements = (
        salt_and_repartition(touches, pmod(xxhash64("txn_id"), "lanes"))
        .groupBy(*_SALTED_JOIN_KEY, "txn_id", "txn_type", "ts")
        .agg(every("is_new").alias("is_new"))
    )
    return (
        movements.join(audits, _SALTED_JOIN_KEY)
        .filter(
            _is_in_quiet_hours("now") & (col("is_new") | ~_is_in_quiet_hours("before"))
        )
        .select(
            "audit_name", "bin", "txn_id", "txn_type", col("ts").alias("movement_ts")
        )
    )


def _find_skewed_keys(periods: DataFrame, touches: DataFrame) -> DataFrame:
    """Return the join keys that need multiple salt buckets, with the bucket count in ``lanes``.

    The result is small, since a key needs thousands of rows to qualify.
    """
    pair_count = count("audit_name") * count("txn_id")
    return (
        periods.unionByName(touches, allowMissingColumns=True)
        .groupBy(_JOIN_KEY)
        .agg(
            ceil(pair_count / PAIRS_PER_LANE).alias("lanes"),
            some("is_new").alias("has_changed"),
        )
        .filter(col("lanes") > 1)
    )


def _aggregate_quiet_hours(condition: Column) -> Column:
    """Aggregate a day's quiet periods that match ``condition`` into the hours they cover.

    Periods from the previous day cover the day ``until`` the last one closes. Periods opened on
    the same day cover the rest of it ``since`` the first one opens.
    """
    opens_same_day = period_index("opens", QUIET_PERIOD) == col("day_no")
    return struct(
        F.max(when(condition & ~opens_same_day, col("closes"))).alias("until"),
        F.min(when(condition & opens_same_day, col("opens"))).alias("since"),
    )


def _is_in_quiet_hours(hours_col: str) -> Column:
    ts = col("ts")
    return coalesce(
        (ts < col(hours_col)["until"]) | (ts >= col(hours_col)["since"]), lit(False)
    )
