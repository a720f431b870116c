"""Helpers for size-checked broadcasts and collects, and for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, struct

from bintally.session import enable_skew_join_splitting
from bintally.workspace.scratch import materialize_to_parquet

BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is small enough.

    Up to ``BROADCAST_ROWS`` rows are broadcast, which avoids shuffling the full texts on the other
    side of the join. Larger inputs fall back to a shuffle join.
    """
    materialized = materialize_to_parquet(df)
    return (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def aggregate_by_key(df: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined efficiently to skewed data.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle. Grouping by a struct keeps this aggregation out of the join's stage.
    """
    enable_skew_join_splitting(df.sparkSession)
    grouped = df.groupBy(struct(*keys).alias("_key"))
    agg_columns = (total.alias(name) for name, total in totals.items())
    return grouped.agg(*agg_columns).select("_key.*", *totals)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row without sending a group to one task. Keys must be non-null."""
    return df.join(aggregate_by_key(df, keys, **totals), list(keys))
