"""Skew-safe ranks, running totals and lag/lead values for groups of any size.

A plain window sends each group to a single task, and here a group may be one bin, one group of bin
types or the whole table. These operators instead range-partition the sorted rows into evenly sized
blocks, evaluate the window within each block, and carry one summary row from block to block.

``order_by`` must define a total order over the distinct rows of each group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from bintally.workspace.scratch import eager_checkpoint

SortOrder = Sequence[Column | str]


class _ScanSpec(NamedTuple):
    """Defines how one type of window column is computed from an input column."""

    # Window expression over the other rows, which are either rows of a block or block summaries.
    from_others: Callable[[str, WindowSpec], Column]
    # Aggregate that summarises a block for use by the other blocks.
    of_block: Callable[[str], Column]
    # Merges the current row's value, the in-block result and the carryover from other blocks.
    combine: Callable[[Column, Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _position_if_not_null(col_name: str) -> Column:
    return when(isnotnull(col_name), col("_position"))


_RUNNING_TOTAL_SCAN = _ScanSpec(
    from_others=lambda name, window: F.sum(name).over(_preceding_rows_frame(window)),
    of_block=F.sum,
    combine=lambda current, local, carry: zeroifnull(current)
    + zeroifnull(local)
    + zeroifnull(carry),
)
_PREVIOUS_VALUE_SCAN = _ScanSpec(
    from_others=lambda name, window: last(name, ignorenulls=True).over(
        _preceding_rows_frame(window)
    ),
    of_block=lambda name: max_by(name, _position_if_not_null(name)),
    combine=lambda current, local, carry: coalesce(local, carry),
)
_NEXT_VALUE_SCAN = _ScanSpec(
    # Use lead() because an unbounded following frame would be re-evaluated for every row.
    from_others=lambda name, window: expr(f"lead(`{name}`) ignore nulls").over(window),
    of_block=lambda name: min_by(name, _position_if_not_null(name)),
    combine=lambda current, local, carry: coalesce(local, carry),
)


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns computed over the ordered rows of each group.

    Each mapping is from an output column name to its input expression.

    Args:
        keys: The grouping columns; empty for the whole table. Null is a valid key value.
        totals: Running sums, including the current row.
        previous: The last non-null value before the current row.
        following: The first non-null value after the current row.
    """
    inputs_by_scan = {
        _RUNNING_TOTAL_SCAN: totals or {},
        _PREVIOUS_VALUE_SCAN: previous or {},
        _NEXT_VALUE_SCAN: following or {},
    }
    scans = {name: scan for scan, inputs in inputs_by_scan.items() for name in inputs}

    # Range bounds are sampled, so checkpoint to keep the blocks stable when they are read twice.
    blocks = eager_checkpoint(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    block_count = blocks.rdd.getNumPartitions()
    with_inputs = blocks.withColumns(
        {name: inputs_by_scan[scan][name] for name, scan in scans.items()}
    )

    block_window = Window.partitionBy("_block", *keys).orderBy("_position")
    local_cols = {
        f"_near_{name}": scan.from_others(name, block_window)
        for name, scan in scans.items()
    }
    if block_count > 1:
        # Only a block's first and last groups can span blocks, so at most two rows per block are
        # broadcast.
        carryover = broadcast(_compute_block_carryover(with_inputs, keys, scans))
        scanned = (
            with_inputs.repartitionById(block_count, "_block")
            .withColumns(local_cols)
            .join(carryover, struct("_block", *keys) == col("_part"), "left")
        )
    else:
        scanned = with_inputs.withColumns(
            local_cols | {f"_far_{name}": lit(None) for name in scans}
        )
    return scanned.select(
        *df.columns,
        *(
            scan.combine(col(name), col(f"_near_{name}"), col(f"_far_{name}")).alias(
                name
            )
            for name, scan in scans.items()
        ),
    )


def _compute_block_carryover(
    blocks: DataFrame, keys: Sequence[str], scans: Mapping[str, _ScanSpec]
) -> DataFrame:
    """For groups that span blocks, compute the values each block carries over from the others."""
    if keys:
        blocks = _filter_boundary_groups(blocks, keys)
    summaries = blocks.groupBy("_block", *keys).agg(
        *(scan.of_block(name).alias(name) for name, scan in scans.items())
    )
    group_window = Window.partitionBy(*keys)
    return summaries.select(
        struct("_block", *keys).alias("_part"),
        count("*").over(group_window).alias("_part_count"),
        *(
            scan.from_others(name, group_window.orderBy("_block")).alias(f"_far_{name}")
            for name, scan in scans.items()
        ),
    ).filter(col("_part_count") > 1)


def _filter_boundary_groups(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows in the first and last group of each block. Broadcasts one row per block."""
    key = struct(*keys)
    bounds = blocks.groupBy("_block").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    is_boundary = (key == col("_first")) | (key == col("_last"))
    return blocks.join(broadcast(bounds), "_block").filter(is_boundary)


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``output_col``."""
    return add_window_columns(df, keys, order_by, totals={output_col: lit(1)})


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in the bigint column ``output_col``.

    Up to the window group limit threshold, Spark applies the limit in each task before the shuffle,
    so a plain window processes few rows. Above the threshold, all rows are numbered in blocks.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        return add_row_number(df, keys, order_by, output_col).filter(
            col(output_col) <= limit
        )
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(output_col, rank).filter(col(output_col) <= limit)
    return top_rows.withColumn(output_col, col(output_col).cast("long"))


def collapse_consecutive_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same ``value_col`` to its first row.

    The comparison is null-safe. Adds ``run_no`` (1-based within each group), ``run_length`` and
    ``next_run``, a struct of the ``order_by`` columns at the start of the next run, if any.
    """
    value_struct = struct(value_col)
    with_neighbours = add_window_columns(
        df,
        keys,
        order_by,
        totals={"_row_no": lit(1)},
        previous={"_before": value_struct},
        following={"_after": value_struct},
    )
    run_boundaries = with_neighbours.select(
        *df.columns,
        "_row_no",
        (~value_struct.eqNullSafe(col("_before"))).alias("_opens"),
        when(~value_struct.eqNullSafe(col("_after")), col("_row_no")).alias(
            "_closes_at"
        ),
    ).filter(col("_opens") | isnotnull("_closes_at"))
    with_next_run = add_window_columns(
        run_boundaries,
        keys,
        ["_row_no"],
        totals={"run_no": col("_opens").cast("int")},
        following={
            "next_run": when(col("_opens"), struct(*order_by)),
            "_next_close": col("_closes_at"),
        },
    )
    run_length = coalesce("_closes_at", "_next_close") - col("_row_no") + 1
    return with_next_run.filter("_opens").select(
        *df.columns, "run_no", run_length.alias("run_length"), "next_run"
    )
