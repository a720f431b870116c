"""Reconcile every bin across the plan, the edited list and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, isnull, when


def reconcile_plan_with_list(planned: DataFrame, listed: DataFrame) -> DataFrame:
    """Return each planned or listed bin with its ``file_rows`` count and planned rank and task.

    Bin names are matched exactly, and rows with a null or empty name are dropped.
    """
    row_counts = listed.groupBy("bin").agg(count("*").alias("file_rows"))
    plan = planned.select(
        "bin", "priority_rank", col("task_name").alias("planned_task")
    )
    return (
        row_counts.join(plan, "bin", "full")
        .filter(col("bin") != "")
        .fillna(0, "file_rows")
    )


def attach_outcomes(reconciled: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add the ``sent_task`` that contains each bin, and the bin's ``outcome``.

    The outcome is the first match among vanished (missing from the list), set_aside (listed but
    not sent), added (not planned), moved (sent in another task) and as_planned.
    """
    sent_bins = payloads.select(
        explode("bins").alias("bin"), col("task_name").alias("sent_task")
    )
    outcome = (
        when(col("file_rows") == 0, "vanished")
        .when(isnull("sent_task"), "set_aside")
        .when(isnull("planned_task"), "added")
        .when(col("sent_task") != col("planned_task"), "moved")
        .otherwise("as_planned")
    )
    return reconciled.join(sent_bins, "bin", "left").select(
        "bin",
        outcome.alias("outcome"),
        "file_rows",
        "priority_rank",
        "planned_task",
        "sent_task",
    )
