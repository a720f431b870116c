"""Build the stock-take statement: each item's latest count and any variance still to be booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    struct,
    zeroifnull,
)

from bintally.functions.numbers import parse_quantity, sum_quantity
from bintally.operators.joins import skew_safe_semi_join
from bintally.operators.variances import compute_count_outcomes, typed_lines

# The adjustment booked on a line, and the quantities found to be damaged or expired.
_CORRECTION_KINDS = ("adjusted", "damaged", "expired")
_SUM_COLUMNS = (
    "book_qty",
    "counted_qty",
    "adjusted_qty",
    "damaged_qty",
    "expired_qty",
    "unbooked_qty",
)


def get_final_count_lines(audit_lines: DataFrame, bins: DataFrame) -> DataFrame:
    """Return the checked lines (those with a non-null variance) of each bin's latest valid count.

    A count is valid if it has a timestamp and at least one checked line. ``unbooked_qty`` is the
    part of a line's variance not covered by an adjustment. Missing or unparseable correction
    quantities default to 0.
    """
    valid_counts = compute_count_outcomes(audit_lines).dropna(
        subset=["count_ts", "was_wrong"]
    )
    latest_audit = max_by("audit_name", struct("count_ts", "first_line_no")).alias(
        "audit_name"
    )
    final_counts = (
        valid_counts.groupBy("bin").agg(latest_audit).join(bins, "bin", "left_semi")
    )
    correction_cols = (
        zeroifnull(parse_quantity(name)).alias(f"{name}_qty")
        for name in _CORRECTION_KINDS
    )
    return (
        typed_lines(
            skew_safe_semi_join(audit_lines, final_counts, ["bin", "audit_name"]),
            *correction_cols,
        )
        .filter(isnotnull("variance_qty"))
        .withColumn("unbooked_qty", col("variance_qty") - col("adjusted_qty"))
        .drop("ts")
    )


def build_owner_statement(lines: DataFrame) -> DataFrame:
    """Aggregate the final count lines by owner and item.

    Lines with a null owner are kept; lines with a null item are dropped.
    """
    return (
        lines.filter(isnotnull("item_code"))
        .groupBy("owner_code", "item_code")
        .agg(
            count_distinct("bin").alias("bin_count"),
            *(sum_quantity(name).alias(name) for name in _SUM_COLUMNS),
            count_if(col("unbooked_qty") != 0).alias("unbooked_lines"),
        )
    )
