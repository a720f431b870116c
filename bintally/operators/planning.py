"""Select the bins to count next and split them into tasks.

``partition_by`` lists the columns, such as site and group, that partition the bins. Each partition
is planned independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ntile,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from bintally.config import CampaignConfig
from bintally.functions.tasks import random_sort_key, task_name, build_task_payload
from bintally.operators.ordering import (
    top_n_per_group,
    add_row_number,
    add_window_columns,
)
from bintally.workspace.scratch import eager_checkpoint


def tier() -> Column:
    """Return 0 if a bin is due its first count, 1 if it is due its second, and null if it is done.

    Only dated counts are treated as complete, so a bin whose count has no parseable timestamp
    stays pending.
    """
    is_second_due = (col("cycles") == 2) & isnull("cycle2_date")
    return when(isnull("cycle1_date"), 0).when(is_second_due, 1)


def pending_bins(group_bins: DataFrame) -> DataFrame:
    """Return the bins that are still due a count in their group, with their ``tier``."""
    return group_bins.withColumn("tier", tier()).filter(isnotnull("tier"))


def _longest_idle_first() -> Column:
    return asc_nulls_last("last_activity_date")


def _priority_sort_order(*first_by: Column) -> list[Column]:
    return [asc("tier"), *first_by, _longest_idle_first(), asc("bin")]


def prioritise_bins(pending: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a ``priority_rank`` to every pending bin.

    First counts rank ahead of second counts. Within a tier, the longest-idle bin ranks first
    because counting it is least disruptive. Bins without an activity date rank last.
    """
    return add_row_number(
        pending, partition_by, _priority_sort_order(), "priority_rank"
    )


def select_bins(
    pending: DataFrame,
    bin_count: int,
    partition_by: Sequence[str] = (),
    first_by: Sequence[Column] = (),
) -> DataFrame:
    """Return the top ``bin_count`` bins by priority, or all bins if there are fewer.

    ``first_by`` adds sort keys that take precedence over idle time within a tier.
    """
    return top_n_per_group(
        pending,
        partition_by,
        _priority_sort_order(*first_by),
        bin_count,
        "priority_rank",
    )


def select_bins_random_ties(pending: DataFrame, bin_count: int, seed: str) -> DataFrame:
    """Select bins like ``select_bins``, but break ties between equally idle bins randomly.

    Bin names often follow the rack layout, so breaking ties by name favours one area of the site.
    ``tied_bins`` is the number of pending bins with the same tier and last activity date.
    """
    pending = eager_checkpoint(pending.select("bin", "tier", "last_activity_date"))
    order_by = [
        asc("tier"),
        _longest_idle_first(),
        random_sort_key(seed, "bin"),
        asc("bin"),
    ]
    tie_key = struct("tier", "last_activity_date")
    tie_counts = pending.groupBy(tie_key.alias("tie")).agg(
        count("*").alias("tied_bins")
    )
    selected = top_n_per_group(pending, [], order_by, bin_count, "priority_rank")
    return selected.join(tie_counts, tie_key == col("tie")).select(
        "priority_rank", "bin", "tier", "last_activity_date", "tied_bins"
    )


def selection_reasons(
    containers: DataFrame, group: DataFrame, pending: DataFrame, config: CampaignConfig
) -> DataFrame:
    """Return each container's selection ``reason`` and, if it is pending, its ``priority_rank``.

    ``containers`` must already have the ``is_order_bin`` flag. The reason is the first match among
    elsewhere, order_bin, other_group, done, waiting and selected.
    """
    ranked = prioritise_bins(pending.select("bin", "tier", "last_activity_date"))
    reason = (
        when(~col("parent_name").eqNullSafe(config.site), "elsewhere")
        .when(col("is_order_bin"), "order_bin")
        .when(isnull("group_name"), "other_group")
        .when(isnull("priority_rank"), "done")
        .when(col("priority_rank") > config.bin_count, "waiting")
        .otherwise("selected")
    )
    return (
        containers.join(group, "bin_type", "left")
        .join(ranked, "bin", "left")
        .select(
            "bin", "bin_type", "parent_name", reason.alias("reason"), "priority_rank"
        )
    )


def shuffle_bins(
    selected: DataFrame, seed: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Assign the selected bins a random ``position``, so no task gets all the longest-idle bins.

    A selection holds at most one run's bins, so a plain window is sufficient from this step on.
    """
    random_window = Window.partitionBy(*partition_by).orderBy(
        random_sort_key(seed, "bin"), "bin"
    )
    return selected.withColumn("position", row_number().over(random_window))


def split_into_tasks(
    shuffled: DataFrame, task_count: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Split the shuffled bins into tasks, adding ``task_no`` and ``task_position``.

    If the bins do not divide evenly, the first tasks each get one extra bin.
    """
    run_window = Window.partitionBy(*partition_by).orderBy("position")
    task_window = Window.partitionBy(*partition_by, "task_no").orderBy("position")
    tasks = shuffled.withColumn("task_no", ntile(task_count).over(run_window))
    return tasks.withColumn("task_position", row_number().over(task_window))


def assign_bins_to_tasks(
    selected: DataFrame, config: CampaignConfig, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Shuffle the selected bins, split them into tasks and add ``task_name``."""
    shuffled = shuffle_bins(selected, config.draw_seed, partition_by)
    tasks = split_into_tasks(shuffled, config.task_count, partition_by)
    return tasks.withColumn("task_name", task_name(config.stamp, "task_no"))


def plan_tasks(
    pending: DataFrame, config: CampaignConfig, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Select the pending bins for one run and assign them to tasks."""
    return assign_bins_to_tasks(
        select_bins(pending, config.bin_count, partition_by), config, partition_by
    )


def balance_workload(selected: DataFrame, task_count: int) -> DataFrame:
    """Assign the selected bins to tasks of near-equal workload, measured in stock lines.

    Bins are assigned by descending workload in snake (back-and-forth round-robin) order, so no two
    tasks differ by more than the largest bin's workload. An empty bin has a workload of 1 because
    it still has to be checked.
    """
    workloads = selected.select("bin", greatest("line_count", lit(1)).alias("workload"))
    row_index = row_number().over(Window.orderBy(desc("workload"), "bin")) - 1
    offset = pmod(row_index, lit(2 * task_count))
    assigned = workloads.withColumn(
        "task_no", least(offset + 1, 2 * task_count - offset)
    )
    return assigned.withColumn(
        "task_workload", F.sum("workload").over(Window.partitionBy("task_no"))
    )


def add_rejection_reasons(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Add ``record_no`` and a rejection ``reason``, if any, to each row of a staff-edited file.

    The reason is ``no_<column>`` if a required column is null. Among the remaining rows for each
    ``bin``, all but the one with the lowest ``line_no`` are rejected as ``repeated_bin``.
    """
    null_reason = coalesce(
        *(when(isnull(name), f"no_{name}") for name in required_cols)
    )
    first_lines = (
        df.filter(null_reason.isNull())
        .groupBy("bin")
        .agg(F.min("line_no").alias("first_line_no"))
    )
    joined = df.join(
        first_lines.select("first_line_no"), expr("line_no = first_line_no"), "left"
    )
    reason = coalesce(null_reason, when(isnull("first_line_no"), "repeated_bin"))
    validation_cols = {"record_no": col("line_no") + 1, "reason": reason}
    return joined.withColumns(validation_cols).drop("first_line_no")


def nest_task_bins(tasks: DataFrame, order_col: str, *agg_exprs: Column) -> DataFrame:
    """Return one row per ``task_name``, with its bins in ``containers`` sorted by ``order_col``."""
    sorted_bins = sort_array(collect_list(struct(order_col, "bin")))
    containers = transform(
        sorted_bins, lambda entry: struct(entry["bin"].alias("name"))
    )
    return tasks.groupBy("task_name").agg(containers.alias("containers"), *agg_exprs)


def build_task_payloads(tasks: DataFrame, order_col: str) -> DataFrame:
    """Return one row per ``task_name`` with its ``first_line_no`` and audit ``payload``."""
    payload = build_task_payload(col("task_name"), col("containers"))
    nested = nest_task_bins(tasks, order_col, F.min(order_col).alias("first_line_no"))
    return nested.select("task_name", "first_line_no", payload.alias("payload"))


def schedule_runs(pending: DataFrame, bin_count: int) -> DataFrame:
    """Return every remaining selection in one group's campaign, with its run and rank in that run.

    The runs are not simulated. Concatenated, they form a single sequence: all first counts, then
    all second counts, each ordered by idle time. The only exception is the run in which the first
    counts end. Its spare capacity is filled with second counts, except those of bins already in
    that run, which are deferred. A bin's position can therefore be derived from two running counts.
    """
    is_uncounted = col("tier") == 0
    ranked = add_window_columns(
        pending.select("bin", "tier", "last_activity_date", "cycles"),
        [],
        [_longest_idle_first(), asc("bin")],
        totals={"bins_so_far": lit(1), "uncounted_so_far": is_uncounted.cast("int")},
    )
    uncounted_total = ranked.filter(is_uncounted).count()
    full_run_bins = uncounted_total - uncounted_total % bin_count
    spare_capacity = -uncounted_total % bin_count

    running_deferred = greatest(col("uncounted_so_far") - full_run_bins, lit(0))
    running_eligible = col("bins_so_far") - running_deferred
    is_filler = ~(is_uncounted & (running_deferred > 0)) & (
        running_eligible <= spare_capacity
    )
    later_run_offset = (
        spare_capacity
        + col("bins_so_far")
        - least(running_eligible, lit(spare_capacity))
    )
    second_count_position = uncounted_total + when(
        is_filler, running_eligible
    ).otherwise(later_run_offset)

    positions = array(
        when(is_uncounted, col("uncounted_so_far")),
        when(col("cycles") == 2, second_count_position),
    )
    selections = ranked.select("bin", posexplode(positions).alias("tier", "place"))
    sequence_index = col("place") - 1
    return selections.filter(isnotnull("place")).select(
        "bin",
        (col("tier") + 1).alias("cycle_no"),
        (floor(sequence_index / bin_count) + 1).cast("int").alias("run_no"),
        (pmod(sequence_index, lit(bin_count)) + 1).cast("int").alias("run_rank"),
    )
