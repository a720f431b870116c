"""Data quality checks on the audits created by earlier runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    regexp_extract,
    struct,
    unix_micros,
    when,
)

from bintally.functions.numbers import truncate_to_count
from bintally.functions.tasks import TASK_NAME_PATTERN
from bintally.operators.cycles import lines_of_audits
from bintally.vocabulary import CANCELLED, ONGOING_STATUSES
from bintally.workspace.scratch import materialize_to_parquet


def _is_cancelled() -> Column:
    return col("audit_status").eqNullSafe(CANCELLED)


def _get_audited_bins(audit_lines: DataFrame) -> DataFrame:
    """Return one row per ``audit_name`` and ``bin``, with its ``line_count``."""
    valid_lines = audit_lines.filter(isnotnull("audit_name") & isnotnull("bin"))
    return valid_lines.groupBy("audit_name", "bin").agg(count("*").alias("line_count"))


def attach_bin_count(audits: DataFrame, audit_lines: DataFrame) -> DataFrame:
    """Add ``bin_count``, the number of distinct bins in the lines with the same ``audit_name``."""
    bin_counts = _get_audited_bins(audit_lines).groupBy("audit_name").count()
    return audits.join(bin_counts, "audit_name", "left").select(
        *audits.columns, truncate_to_count("count").alias("bin_count")
    )


def ongoing_audits(
    audits: DataFrame, statuses: Sequence[str] = ONGOING_STATUSES
) -> DataFrame:
    """Return the audits that are still in progress, regardless of type or age."""
    return audits.filter(col("audit_status").isin(*statuses))


def double_booked_bins(audits: DataFrame, audit_lines: DataFrame) -> DataFrame:
    """Return the bins that appear in more than one ongoing audit."""
    return (
        lines_of_audits(_get_audited_bins(audit_lines), ongoing_audits(audits))
        .groupBy("bin")
        .agg(
            count("*").alias("open_audits"),
            F.min("audit_name").alias("first_audit"),
            F.max("audit_name").alias("last_audit"),
            F.sum("line_count").alias("line_count"),
        )
        .filter(col("open_audits") > 1)
    )


def audit_link_check(audits: DataFrame, audit_lines: DataFrame) -> DataFrame:
    """Return the audit names that have no audit, multiple audits or no lines.

    ``audit_name`` is the only join key between the two feeds, so every cycle date depends on it.
    """
    audit_counts = audits.groupBy("audit_name").agg(
        count("*").alias("audit_count"),
        count_if(_is_cancelled()).alias("cancelled_count"),
    )
    line_counts = audit_lines.groupBy("audit_name").agg(count("*").alias("line_count"))
    problem = (
        when(isnull("audit_count"), "no_audit")
        .when(col("audit_count") > 1, "shared_name")
        .when(isnull("line_count"), "no_lines")
    )
    count_columns = ("audit_count", "cancelled_count", "line_count")
    return (
        audit_counts.join(line_counts, "audit_name", "full")
        .select(
            "audit_name",
            problem.alias("problem"),
            *(truncate_to_count(c).alias(c) for c in count_columns),
        )
        .filter(isnotnull("audit_name") & isnotnull("problem"))
    )


def uploaded_run_check(audits: DataFrame, audit_lines: DataFrame) -> DataFrame:
    """Reconstruct earlier runs from their task names and check that each upload is complete."""
    is_task = col("audit_name").rlike(TASK_NAME_PATTERN)
    run_stamp = regexp_extract("audit_name", TASK_NAME_PATTERN, 1)
    task_no = regexp_extract("audit_name", TASK_NAME_PATTERN, 2).try_cast("long")
    tasks = (
        audits.filter(is_task)
        .groupBy("audit_name")
        .agg(every(_is_cancelled()).alias("off"))
    )
    return (
        attach_bin_count(tasks, audit_lines.filter(is_task))
        .groupBy(run_stamp.alias("run_stamp"))
        .agg(
            count("*").alias("task_count"),
            (F.max(task_no) - count_distinct(nullifzero(task_no))).alias(
                "missing_tasks"
            ),
            count_if("off").alias("cancelled_tasks"),
            F.min("bin_count").alias("smallest_task"),
            F.max("bin_count").alias("largest_task"),
        )
        .withColumn("balanced", col("largest_task") - col("smallest_task") <= 1)
    )


def cancelled_count_backlog(
    bins: DataFrame, campaign_audits: DataFrame, all_counts: DataFrame
) -> DataFrame:
    """Return the bins that have not been recounted since their latest cancelled count.

    Args:
        campaign_audits: The campaign's audits, including cancelled ones. An audit name is treated
            as cancelled only if all audits with that name are cancelled.
        all_counts: The counts of all audits, as returned by ``audits_per_bin``.
    """
    audits_by_name = campaign_audits.groupBy("audit_name").agg(
        every(_is_cancelled()).alias("cancelled"),
        count("*").alias("audit_count"),
        F.max("created_ts").alias("created_ts"),
    )
    is_cancelled = col("cancelled")
    latest_first_key = struct(
        (-unix_micros("created_ts")).alias("age"), "audit_name", "created_ts"
    )
    per_bin = (
        all_counts.join(materialize_to_parquet(audits_by_name), "audit_name")
        .groupBy("bin")
        .agg(
            F.sum(when(is_cancelled, col("audit_count"))).alias("cancelled_count"),
            F.min(when(is_cancelled, latest_first_key)).alias("latest"),
            F.max(when(~is_cancelled, col("count_ts"))).alias("counted_ts"),
        )
    )
    is_recounted = coalesce(col("counted_ts") > col("latest.created_ts"), lit(False))
    return (
        per_bin.filter(isnotnull("latest") & ~is_recounted)
        .join(bins, "bin", "left_semi")
        .select(
            "bin",
            "cancelled_count",
            col("latest.created_ts").alias("cancelled_ts"),
            col("latest.audit_name").alias("cancelled_audit"),
        )
    )
