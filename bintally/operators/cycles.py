"""Derive each bin's cycle counts for the campaign.

A count is one audit of one bin. The audit export has one line per item in a count, and references
the audit only by ``audit_name``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from bintally.functions.times import to_local_date, parse_instant
from bintally.operators.joins import skew_safe_semi_join
from bintally.operators.ordering import top_n_per_group, add_window_columns
from bintally.vocabulary import CANCELLED, CONTAINER_AUDIT

CYCLE_COLUMNS = ("cycle1_date", "cycle1_audit", "cycle2_date", "cycle2_audit")


def campaign_audits(audits: DataFrame, campaign_start: datetime) -> DataFrame:
    """Return the container (whole-bin) audits created strictly after ``campaign_start``."""
    return audits.filter(
        (col("audit_type") == CONTAINER_AUDIT) & (col("created_ts") > campaign_start)
    )


def counted_audits(
    audits: DataFrame, ignored_statuses: Sequence[str] = (CANCELLED,)
) -> DataFrame:
    """Drop the audits with an ignored status.

    Unfinished audits are kept so that a bin currently being counted is not assigned again.
    """
    status = col("audit_status")
    return audits.filter(status.isNull() | ~status.isin(*ignored_statuses))


def lines_of_audits(lines: DataFrame, audits: DataFrame) -> DataFrame:
    """Semi-join lines to audits on ``audit_name``, so shared names do not duplicate rows."""
    return skew_safe_semi_join(lines, audits, ["audit_name"])


def audits_per_bin(audit_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per count, with ``count_ts``, ``first_line_no`` and ``line_count``.

    ``count_ts`` comes from the count's first line in the export, and is null (an untimed count) if
    unparseable. ``extra_aggs`` are additional aggregates over its lines. Supports streaming input.
    """
    return (
        audit_lines.filter(isnotnull("bin"))
        .groupBy("bin", "audit_name")
        .agg(
            min_by(parse_instant(col("ts_raw")), "line_no").alias("count_ts"),
            F.min("line_no").alias("first_line_no"),
            count("*").alias("line_count"),
            *extra_aggs,
        )
    )


def summarize_untimed_counts(counts: DataFrame) -> DataFrame:
    """Return ``untimed_counts``, the number of null ``count_ts`` rows, for each affected bin."""
    untimed_counts = counts.filter(isnull("count_ts"))
    return untimed_counts.groupBy("bin").agg(count("*").alias("untimed_counts"))


def _count_sort_order() -> list[Column]:
    return [asc_nulls_last("count_ts"), asc("first_line_no")]


def number_audits(counts: DataFrame) -> DataFrame:
    """Number each bin's counts chronologically in ``cycle_no``, with null timestamps last.

    Also adds ``previous_count_ts`` and ``next_count_ts`` from the nearest timed counts.
    """
    history = add_window_columns(
        counts,
        ["bin"],
        _count_sort_order(),
        totals={"cycle_no": lit(1)},
        previous={"previous_count_ts": col("count_ts")},
        following={"next_count_ts": col("count_ts")},
    )
    return history.withColumn("cycle_no", col("cycle_no").cast("int"))


def get_first_two_counts(counts: DataFrame) -> DataFrame:
    """Return each bin's first and second count, with their ``cycle_no``."""
    return top_n_per_group(counts, ["bin"], _count_sort_order(), 2, "cycle_no")


def value_for_cycle(cycle_no: int, value: Column) -> Column:
    """Return an aggregate that selects ``value`` from the bin's count with this ``cycle_no``."""
    return F.max(when(col("cycle_no") == cycle_no, value))


def pivot_cycles_per_bin(counts: DataFrame, zone: str) -> DataFrame:
    """Pivot to one row per bin, with the local date and audit name of its first two counts."""
    values_by_suffix = {
        "date": to_local_date("count_ts", zone),
        "audit": col("audit_name"),
    }
    columns = [
        value_for_cycle(cycle_no, value).alias(f"cycle{cycle_no}_{suffix}")
        for cycle_no in (1, 2)
        for suffix, value in values_by_suffix.items()
    ]
    return get_first_two_counts(counts).groupBy("bin").agg(*columns)


def attach_cycles(report: DataFrame, counts: DataFrame, zone: str) -> DataFrame:
    """Add the four cycle columns. An untimed count has an audit name but a null date."""
    return report.join(pivot_cycles_per_bin(counts, zone), "bin", "left")


def audit_history(counts: DataFrame, zone: str) -> DataFrame:
    """Return each bin's numbered counts, with the calendar days since the previous count."""
    gap_days = datediff(
        to_local_date("count_ts", zone), to_local_date("previous_count_ts", zone)
    )
    return number_audits(counts).select(
        "bin",
        "audit_name",
        "cycle_no",
        "count_ts",
        "line_count",
        gap_days.alias("days_since_previous"),
    )
