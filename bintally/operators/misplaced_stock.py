"""Match each shortage to a surplus of the same size found in another bin at about the same time.

A fast-selling item can be short or over by one piece thousands of times, so joining shortages to
surpluses would be quadratic. Instead, both are sorted into one timeline per item and amount, where
running counts give the number of candidates and lag/lead lookups give the nearest one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from bintally.functions.times import add_duration
from bintally.operators.ordering import add_window_columns
from bintally.workspace.scratch import eager_checkpoint

_MATCH_KEYS = ["item_code", "amount"]
_TIMELINE_ORDER = ["ts", "side", "turn"]


def offsetting_variances(lines: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return each shortage line with its ``candidate_count`` and the candidate nearest in time.

    Candidates are surplus lines with the same item and amount, in another bin and at most
    ``tolerance`` before or after the shortage. Ties are broken by the lowest ``line_no``.
    """
    variance = col("variance_qty")
    variances = eager_checkpoint(
        lines.dropna(subset=["bin", "item_code", "ts"])
        .filter(variance != 0)
        .select(
            "line_no",
            "bin",
            "item_code",
            "ts",
            F.abs(variance).alias("amount"),
            (variance > 0).alias("is_surplus"),
        )
    )
    match = when(col("candidate_count") > 0, col("nearest"))
    return (
        _find_nearest_surplus(variances)
        .join(_count_candidates(variances, tolerance), "line_no")
        .select(
            "line_no",
            "bin",
            "item_code",
            col("amount").alias("missing_qty"),
            "candidate_count",
            match["line_no"].alias("match_line_no"),
            match["bin"].alias("match_bin"),
        )
    )


def _count_candidates(variances: DataFrame, tolerance: timedelta) -> DataFrame:
    """Count the surpluses in each shortage's time window, excluding those in its own bin.

    The running count is read at the start (edge -1) and end (edge 1) of the window, both across
    all bins and for the shortage's own bin, which is then subtracted.
    """
    edges = when(col("is_surplus"), lit([0])).otherwise(lit([-1, 1]))
    edge = col("edge")
    edge_ts = when(edge < 0, add_duration("ts", -tolerance)).when(
        edge > 0, add_duration("ts", tolerance)
    )
    events = (
        variances.withColumn("only_bin", explode(array(lit(None), "bin")))
        .withColumn("edge", explode(edges))
        .select(
            *_MATCH_KEYS,
            "only_bin",
            coalesce(edge_ts, "ts").alias("at"),
            "edge",
            "line_no",
        )
    )
    running_counts = add_window_columns(
        events,
        [*_MATCH_KEYS, "only_bin"],
        ["at", "edge", "line_no"],
        totals={"surpluses": (edge == 0).cast("int")},
    )
    sign = edge * when(isnull("only_bin"), 1).otherwise(-1)
    return (
        running_counts.filter(edge != 0)
        .groupBy("line_no")
        .agg(F.sum(sign * col("surpluses")).alias("candidate_count"))
    )


def _find_nearest_surplus(variances: DataFrame) -> DataFrame:
    """Return each shortage with the ``nearest`` surplus in another bin, with no time limit."""
    # Surpluses with the same timestamp appear twice, in ascending and then descending line number
    # order, so that the lowest line number is found first from either direction.
    sides = when(col("is_surplus"), lit([1, 2])).otherwise(lit([0]))
    tiebreaker = when(col("side") == 2, bitwise_not("line_no")).otherwise(
        col("line_no")
    )
    events = variances.withColumn("side", explode(sides)).withColumn("turn", tiebreaker)

    surplus = when(col("is_surplus"), struct("ts", "line_no", "bin"))
    with_neighbours = add_window_columns(
        events,
        _MATCH_KEYS,
        _TIMELINE_ORDER,
        previous={"before": surplus},
        following={"after": surplus},
    )
    # If the adjacent surplus is in the shortage's own bin, fall back to the surplus just past the
    # nearest change of bin in the sequence of surpluses.
    with_fallbacks = add_window_columns(
        with_neighbours,
        _MATCH_KEYS,
        _TIMELINE_ORDER,
        previous={
            "further_before": when(col("is_surplus"), _neighbour_if_other_bin("before"))
        },
        following={
            "further_after": when(col("is_surplus"), _neighbour_if_other_bin("after"))
        },
    )
    candidates = [
        _distance_sort_key(
            coalesce(_neighbour_if_other_bin(direction), f"further_{direction}")
        )
        for direction in ("before", "after")
    ]
    return with_fallbacks.filter(~col("is_surplus")).withColumn(
        "nearest", least(*candidates)
    )


def _neighbour_if_other_bin(neighbour_col: str) -> Column:
    return when(col(neighbour_col)["bin"] != col("bin"), col(neighbour_col))


def _distance_sort_key(surplus: Column) -> Column:
    distance = F.abs(unix_micros(surplus["ts"]) - unix_micros("ts")).alias("distance")
    fields = [surplus[name].alias(name) for name in ("line_no", "bin")]
    return when(surplus.isNotNull(), struct(distance, *fields))
