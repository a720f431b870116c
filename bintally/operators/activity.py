"""Compute the latest activity of each bin.

The container and inventory transaction logs are by far the largest inputs. Each is scanned once and
pre-aggregated to a maximum per bin before any shuffle or join, so even a hot bin with a third of
all rows causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, nullif, when

from bintally.functions.numbers import truncate_to_count
from bintally.functions.times import last_activity_time, to_local_date
from bintally.vocabulary import MOVE, MOVEMENT_TYPES

ACTIVITY_TIME_COLUMNS = ("last_movement_ts", "stow_ts")


def get_container_moves(container_txns: DataFrame) -> DataFrame:
    """Return the container move transactions with a non-null bin and timestamp."""
    return container_txns.filter(
        (col("txn_type") == MOVE) & isnotnull("bin") & isnotnull("ts")
    )


def stow_moves(container_txns: DataFrame, *sites: str) -> DataFrame:
    """Return the container moves whose destination is one of the given sites."""
    return get_container_moves(container_txns).filter(col("parent_name").isin(*sites))


def last_stow_per_bin(moves: DataFrame) -> DataFrame:
    """Return the timestamp of each bin's latest move as ``stow_ts``."""
    return moves.groupBy("bin").agg(F.max("ts").alias("stow_ts"))


def attach_stow_time(bins: DataFrame, stows: DataFrame) -> DataFrame:
    """Add ``stow_ts``, which is null for a bin that was never stowed."""
    return bins.join(stows, "bin", "left")


def stock_movements(
    inventory_txns: DataFrame, txn_types: Sequence[str] = MOVEMENT_TYPES
) -> DataFrame:
    """Filter inventory transactions to movements, at any time and site. Duplicates are kept."""
    return inventory_txns.filter(col("txn_type").isin(*txn_types))


def bin_touches(movements: DataFrame) -> DataFrame:
    """Explode each movement into one row (a touch) per distinct source or destination ``bin``."""
    dst_if_different = nullif("dst_bin", "src_bin")
    touches = movements.withColumn("bin", explode(array("src_bin", dst_if_different)))
    return touches.filter(isnotnull("bin"))


def get_distinct_touches(movements: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated touches with ``bin``, ``txn_id`` and the given columns."""
    return bin_touches(movements).select("bin", "txn_id", *columns).distinct()


def get_bin_flows(movements: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated touches with their inbound ``in_qty`` and outbound ``out_qty``.

    A state change within a single bin populates both columns.
    """
    flow_columns = [
        when(col(bin_col) == col("bin"), col("quantity")).alias(qty_col)
        for qty_col, bin_col in {"in_qty": "dst_bin", "out_qty": "src_bin"}.items()
    ]
    return get_distinct_touches(movements, *columns, *flow_columns)


def attach_touch_count(bins: DataFrame, movements: DataFrame) -> DataFrame:
    """Add ``touch_count``, the number of distinct movements into or out of the bin."""
    touch_counts = get_distinct_touches(movements).groupBy("bin").count()
    return bins.join(touch_counts, "bin", "left").select(
        *bins.columns, truncate_to_count("count").alias("touch_count")
    )


def last_movement_per_bin(touches: DataFrame) -> DataFrame:
    """Return the timestamp of each bin's latest touch as ``last_movement_ts``."""
    return touches.groupBy("bin").agg(F.max("ts").alias("last_movement_ts"))


def attach_last_movement(bins: DataFrame, last_movements: DataFrame) -> DataFrame:
    """Add ``last_movement_ts``, which is null for a bin with no movements."""
    return bins.join(last_movements, "bin", "left")


def attach_activity_date(bins: DataFrame, zone: str) -> DataFrame:
    """Add ``last_activity_date``, the local date of the later of the two activity timestamps."""
    return bins.withColumn(
        "last_activity_date",
        to_local_date(last_activity_time(*ACTIVITY_TIME_COLUMNS), zone),
    )


def build_activity_events(movements: DataFrame, stows: DataFrame) -> DataFrame:
    """Union timestamped touches and stows, with one activity timestamp populated per row."""
    touches = bin_touches(movements.filter(isnotnull("ts")))
    return touches.select("bin", col("ts").alias("last_movement_ts")).unionByName(
        stows.select("bin", col("ts").alias("stow_ts")), allowMissingColumns=True
    )


def activity_per_bin(events: DataFrame) -> DataFrame:
    """Return the latest movement and stow timestamps per active bin. Supports streaming input."""
    return events.groupBy("bin").agg(
        *(F.max(ts_col).alias(ts_col) for ts_col in ACTIVITY_TIME_COLUMNS)
    )
