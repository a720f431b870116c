"""Stock held in each bin. Stock lines have no primary key, so they are never deduplicated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    isnotnull,
    lit,
    when,
)

from bintally.functions.numbers import (
    QUANTITY_TYPE,
    QUANTITY_SUM_TYPE,
    sum_quantity,
    truncate_to_count,
)
from bintally.functions.text import strip_whitespace
from bintally.operators.activity import get_bin_flows


def site_inventory(inventory: DataFrame, site: str) -> DataFrame:
    """Return the site's stock lines, matching the trimmed ``site`` column case-sensitively."""
    return inventory.filter(strip_whitespace("site") == site)


def _parse_exported_quantity() -> Column:
    return strip_whitespace("quantity").try_cast(QUANTITY_TYPE)


def cast_quantities(lines: DataFrame) -> DataFrame:
    """Cast ``quantity`` to a number if it is a string column, accepting values such as ``1e3``."""
    is_string = ("quantity", "string") in lines.dtypes
    return (
        lines.withColumn("quantity", _parse_exported_quantity()) if is_string else lines
    )


def unreadable_quantities(lines: DataFrame) -> DataFrame:
    """Return the lines of a text export whose quantity is non-blank but not numeric.

    These lines add nothing to quantity totals.
    """
    return lines.filter(
        (strip_whitespace("quantity") != "") & _parse_exported_quantity().isNull()
    )


def stock_per_bin(inventory: DataFrame) -> DataFrame:
    """Compute ``line_count`` and exact ``quantity`` per bin. Lines with a null bin form one row."""
    return inventory.groupBy("bin").agg(
        count("*").alias("line_count"), sum_quantity("quantity").alias("quantity")
    )


def attach_stock(bins: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``total_pieces``, which are 0 for an empty bin."""
    return bins.join(stock, "bin", "left").select(
        *bins.columns,
        truncate_to_count("line_count").alias("line_count"),
        truncate_to_count("quantity").alias("total_pieces"),
    )


def slot_occupancy(bins: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each bin's slot occupancy from its stock lines.

    ``mixed_slots`` counts slots that hold more than one item. ``stray_lines`` counts lines whose
    slot number does not exist in the bin.
    """
    slots = inventory.groupBy("bin", "slot_no").agg(
        count("*").alias("line_count"),
        (F.min("item_code") != F.max("item_code")).alias("mixed"),
    )
    is_valid_slot = coalesce(col("slot_no").between(1, col("slot_count")), lit(False))
    occupancy = (
        bins.join(slots, "bin", "left")
        .groupBy("bin", "slot_count")
        .agg(
            count_if(is_valid_slot).alias("used_slots"),
            count_if(is_valid_slot & col("mixed")).alias("mixed_slots"),
            truncate_to_count(F.sum(when(~is_valid_slot, col("line_count")))).alias(
                "stray_lines"
            ),
        )
    )
    fill_share = when(col("slot_count") > 0, col("used_slots") / col("slot_count"))
    return occupancy.withColumn("fill_share", fill_share)


def _union_measures(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different measures, so one aggregation can replace full outer joins."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def baseline_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Classify each bin as stowed, unloaded, same or changed between two stock snapshots.

    A bin is the same if every item's total quantity is unchanged, however it is split into lines.
    """
    snapshots = [
        lines.filter(isnotnull("bin")).select(
            "bin",
            "item_code",
            lit(1).alias(f"{prefix}_lines"),
            col("quantity").alias(f"{prefix}_qty"),
        )
        for prefix, lines in {"baseline": baseline, "current": current}.items()
    ]
    sum_exprs = [
        *(
            truncate_to_count(F.sum(name)).alias(name)
            for name in ("baseline_lines", "current_lines")
        ),
        *(sum_quantity(name).alias(name) for name in ("baseline_qty", "current_qty")),
    ]
    item_totals = (
        _union_measures(*snapshots).groupBy("bin", "item_code").agg(*sum_exprs)
    )
    same_items = every(col("baseline_qty") == col("current_qty")).alias("same_items")
    drift = (
        when(col("baseline_lines") == 0, "stowed")
        .when(col("current_lines") == 0, "unloaded")
        .when(col("same_items"), "same")
        .otherwise("changed")
    )
    return (
        item_totals.groupBy("bin")
        .agg(same_items, *sum_exprs)
        .withColumn("drift", drift)
        .drop("same_items")
    )


def roll_forward_stock(
    bins: DataFrame, opening: DataFrame, movements: DataFrame, closing: DataFrame
) -> DataFrame:
    """Reconcile opening stock and movements against closing stock per bin and item.

    ``unexplained_qty`` is the actual closing quantity minus the expected one.
    """
    entries = _union_measures(
        opening.select("bin", "item_code", col("quantity").alias("opening_qty")),
        get_bin_flows(movements, "item_code").drop("txn_id"),
        closing.select("bin", "item_code", col("quantity").alias("closing_qty")),
    )
    measures = ("opening_qty", "in_qty", "out_qty", "closing_qty")
    expected_qty = col("opening_qty") + col("in_qty") - col("out_qty")
    return (
        entries.filter(isnotnull("item_code"))
        .groupBy("bin", "item_code")
        .agg(*(sum_quantity(measure).alias(measure) for measure in measures))
        .join(bins, "bin", "left_semi")
        .withColumn(
            "unexplained_qty",
            (col("closing_qty") - expected_qty).cast(QUANTITY_SUM_TYPE),
        )
    )
