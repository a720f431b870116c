"""Summarize each bin's movements before and between its counts.

Counts and movements are unioned into one timeline per bin. This requires sorting both, but avoids
a join that would pair every count of a hot bin with every one of its movements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from bintally.functions.numbers import sum_quantity
from bintally.functions.times import collect_timestamp_aggregate, to_local_date
from bintally.operators.activity import get_bin_flows, bin_touches, get_distinct_touches
from bintally.operators.ordering import add_window_columns
from bintally.workspace.scratch import eager_checkpoint


def _get_timed_counts(counts: DataFrame) -> tuple[DataFrame, Column]:
    """Return the counts with a non-null ``count_ts``, and the earliest such timestamp."""
    timed_counts = eager_checkpoint(counts.filter(isnotnull("count_ts")))
    return timed_counts, lit(
        collect_timestamp_aggregate(timed_counts, F.min("count_ts"))
    )


def last_movement_before_count(
    counts: DataFrame, movements: DataFrame, zone: str
) -> DataFrame:
    """As-of join each timed count to the last movement at or before it, adding ``idle_days``."""
    timed_counts, earliest_ts = _get_timed_counts(counts)

    # Before the earliest count, only each bin's last movement can match.
    last_movement_per_ts = (
        bin_touches(movements.filter(isnotnull("ts")))
        .groupBy("bin", greatest("ts", earliest_ts).alias("at"))
        .agg(F.max(struct("ts", "txn_id", "txn_type")).alias("movement"))
    )
    timeline = timed_counts.select(
        "bin", col("count_ts").alias("at"), "audit_name"
    ).unionByName(last_movement_per_ts, allowMissingColumns=True)
    order_by = [asc("at"), asc_nulls_first("audit_name")]
    matched = add_window_columns(
        timeline, ["bin"], order_by, previous={"last": col("movement")}
    )
    return matched.filter(isnull("movement")).select(
        "bin",
        "audit_name",
        col("at").alias("count_ts"),
        "last.txn_id",
        "last.txn_type",
        col("last.ts").alias("movement_ts"),
        datediff(to_local_date("at", zone), to_local_date("last.ts", zone)).alias(
            "idle_days"
        ),
    )


def attach_prior_touch_count(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each timed count with ``touch_count``, the number of movements strictly before it."""
    timed_counts, earliest_ts = _get_timed_counts(counts)

    # Collapse movements before the earliest count into one row per bin, with a null timestamp.
    touch_counts = (
        get_distinct_touches(movements.filter(isnotnull("ts")), "ts")
        .groupBy("bin", when(col("ts") >= earliest_ts, col("ts")).alias("count_ts"))
        .agg(count("*").alias("touches"))
    )
    running_totals = add_window_columns(
        timed_counts.unionByName(touch_counts, allowMissingColumns=True),
        ["bin"],
        [asc_nulls_first("count_ts"), asc_nulls_last("audit_name")],
        totals={"touch_count": col("touches")},
    )
    return running_totals.filter(isnull("touches")).drop("touches")


def movements_between_counts(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Sum a bin's inflow and outflow from each timed count (exclusive) to the next (inclusive)."""
    timed_counts, earliest_ts = _get_timed_counts(counts)
    flows = get_bin_flows(movements.filter(col("ts") > earliest_ts), "ts")
    timeline = flows.unionByName(
        timed_counts.select(
            "bin", col("count_ts").alias("ts"), "count_ts", "first_line_no"
        ),
        allowMissingColumns=True,
    )
    periods = add_window_columns(
        timeline,
        ["bin"],
        [asc("ts"), asc_nulls_first("first_line_no"), asc("txn_id")],
        totals={"cycle_no": isnotnull("count_ts").cast("int")},
        following={"next_count_ts": col("count_ts")},
    )
    return (
        periods.filter(col("cycle_no") > 0)
        .groupBy("bin", col("cycle_no").cast("int").alias("cycle_no"))
        .agg(
            F.max("count_ts").alias("count_ts"),
            F.max("next_count_ts").alias("next_count_ts"),
            count("txn_id").alias("movement_count"),
            sum_quantity("in_qty").alias("pieces_in"),
            sum_quantity("out_qty").alias("pieces_out"),
        )
    )
