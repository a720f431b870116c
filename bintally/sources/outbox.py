"""File-based outbox from which an uploader posts one JSON file per task to the warehouse system.

A file may be posted as soon as it appears, and posting is irreversible. All payloads of a run are
therefore staged in a pending directory first, then moved into the outbox one at a time. After a
failure, a retry moves only the remaining files, so no task is lost and no bin is sent twice, even
if the feeds have changed in the meantime.

Staff may edit the task list before it is published. The original plan is therefore stored
separately, in ``<output>/plans/<stamp>``, and the published tasks are reconciled against it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    from_json,
    isnull,
    regexp_extract,
    sha2,
    when,
)

from bintally.config import CampaignConfig
from bintally.errors import PublishError
from bintally.functions.tasks import TASK_NAME_PATTERN
from bintally.operators.planning import build_task_payloads, add_rejection_reasons
from bintally.operators.reconciliation import reconcile_plan_with_list, attach_outcomes
from bintally.session import run_concurrently
from bintally.sources.csv_files import scan_csv
from bintally.sources.layouts import TASK_LIST
from bintally.workspace.leases import Lease
from bintally.workspace.locations import Location
from bintally.workspace.scratch import eager_checkpoint
from bintally.workspace.tables import set_aside, write_table

log = logging.getLogger(__name__)

PublishCallback = Callable[[Location, Location], None]

UNPUBLISHED = "unpublished_rows"
RECONCILIATION = "task_reconciliation"

_OUTBOX = "outbox"
_WRITTEN = "_written"
_PENDING = "_pending"
_PLANNED, _ACCOUNTS = "planned", "accounts"
_PLAN_TABLE_SCHEMAS = {
    _PLANNED: "bin string, priority_rank bigint, task_name string, task_position int",
    _ACCOUNTS: "bin string, file_rows bigint, priority_rank bigint, planned_task string",
}
# Task names are free text. A name that is not a safe file name is replaced by its hash in the path.
_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][\w-]{0,99}\z"


class Outbox:
    """Stages and publishes the payloads of one run in ``<output>/outbox/<stamp>``."""

    def __init__(self, output: Location, stamp: str) -> None:
        self.folder = output / _OUTBOX / stamp
        self._pending = self.folder / _PENDING
        self._plan = output / "plans" / stamp

    def keep_plan(self, tasks: DataFrame) -> None:
        """Save the run's tasks as originally planned."""
        columns = ("bin", "priority_rank", "task_name", "task_position")
        self._plan.put(_PLANNED, tasks.select(*columns).write.format("parquet"))

    def keep_accounts(self, task_list: DataFrame) -> None:
        """Save the diff between the task list and the plan. With no plan, all bins are added."""
        plan_diff = reconcile_plan_with_list(self._kept(_PLANNED), task_list)
        self._plan.put(_ACCOUNTS, plan_diff.write.format("parquet"))

    def reconciliation(self) -> DataFrame:
        """Return the outcome of each bin that was planned or listed at staging time."""
        return attach_outcomes(self._kept(_ACCOUNTS), self.payloads())

    def is_prepared(self) -> bool:
        """Return whether the run's payloads have been staged."""
        return self._pending.is_finished()

    def is_finished(self) -> bool:
        """Return whether all payloads have been published."""
        return self.folder.is_finished()

    def prepare(
        self, payloads: DataFrame, *concurrent_actions: Callable[[], None]
    ) -> None:
        """Stage the run's payloads, given as ``task_name``, ``first_line_no`` and ``payload``.

        ``concurrent_actions`` run alongside the write. Nothing is staged unless all succeed.
        """
        task_name = col("task_name")
        file_name = when(task_name.rlike(_FILE_NAME_PATTERN), task_name).otherwise(
            sha2(task_name, 256)
        )
        entry = format_string("%020d-%s", "first_line_no", file_name).alias("entry")
        # Write cost is per file. Partitioning by size would put all payloads in one Spark task.
        num_partitions = self.folder.spark.sparkContext.defaultParallelism
        repartitioned = payloads.select(entry, "payload").repartition(
            num_partitions, "entry"
        )
        writer = repartitioned.write.partitionBy("entry").format("text")
        run_concurrently(
            self.folder.spark,
            partial(self.folder.put, _WRITTEN, writer),
            *concurrent_actions,
        )
        (self.folder / _WRITTEN).move_to(self._pending)

    def deliver(self, publish_fn: PublishCallback = Location.move_to) -> None:
        """Publish the pending payloads in task list order, stopping at the first failure."""
        for partition_dir, part_file in self._pending.nested_names("entry=*", "part-*"):
            name = partition_dir.partition("-")[2]
            try:
                publish_fn(
                    self._pending / partition_dir / part_file,
                    self.folder / f"{name}.json",
                )
            except Exception as error:
                raise PublishError(
                    f"{name} was not handed over; publish again"
                ) from error
        self.folder.mark_finished()

    def payloads(self) -> DataFrame:
        """Return the published payloads as ``task_name``, ``bins`` and the raw ``payload``."""
        request = from_json(
            "value", "name string, containers array<struct<name:string>>"
        )
        paths = [self.folder.path] if self.folder.exists() else []
        # Coalesce, or Spark would launch a task for every few dozen of these small files.
        num_partitions = self.folder.spark.sparkContext.defaultParallelism
        files = self.folder.spark.read.text(paths).coalesce(num_partitions)
        return files.select(
            request["name"].alias("task_name"),
            request["containers"]["name"].alias("bins"),
            col("value").alias("payload"),
        )

    def _kept(self, table_name: str) -> DataFrame:
        table = self._plan.output(table_name)
        paths = [table.path] if table.exists() else []
        return self.folder.spark.read.schema(_PLAN_TABLE_SCHEMAS[table_name]).parquet(
            *paths
        )


def publish_tasks(
    output: Location,
    config: CampaignConfig,
    publish_fn: PublishCallback = Location.move_to,
) -> Outbox:
    """Publish the task list in the output directory, if publishing is enabled.

    The list is read from its file so that staff can edit it before publishing. Rows without a task
    or a bin are rejected, and the rest are deduplicated by bin, keeping the first. Dropped rows are
    written to the ``UNPUBLISHED`` table with their 1-based ``record_no`` and a ``reason``. After
    publishing, the ``RECONCILIATION`` table records the outcome of every planned or listed bin.

    Raises:
        FeedError: The task list is malformed. Nothing is published.
        PublishError: The task list belongs to another run, or a payload could not be published.
        StateBusyError: Another publish is in progress.
    """
    if not config.publish:
        return Outbox(output, config.stamp)
    is_retry = Outbox(output, config.stamp).is_prepared()
    tasks = None if is_retry else _read_task_list(output, config.stamp)
    with Lease(output / _OUTBOX) as lease:
        output = output.guarded(lease.guard)
        outbox = Outbox(output, config.stamp)
        if outbox.is_prepared():
            log.warning("run %s keeps the payloads of its first attempt", config.stamp)
        else:
            rejected_rows = tasks.dropna(subset="reason").drop("line_no")
            outbox.prepare(
                build_task_payloads(tasks.filter(isnull("reason")), "line_no"),
                partial(set_aside, rejected_rows, output, UNPUBLISHED),
                partial(outbox.keep_accounts, tasks),
            )
        outbox.deliver(publish_fn)
        outcomes = write_table(outbox.reconciliation(), output, RECONCILIATION)
    if not outcomes.filter(col("outcome") == "vanished").isEmpty():
        log.warning(
            "planned bins vanished from the task list; see %s", output / RECONCILIATION
        )
    return outbox


def _read_task_list(output: Location, stamp: str) -> DataFrame:
    raw_tasks = scan_csv(
        output.output(TASK_LIST.file_name), TASK_LIST, line_numbers=True
    )
    normalized = raw_tasks.select("line_no", *TASK_LIST.headers).replace(
        "", None, "task_name"
    )
    tasks = eager_checkpoint(add_rejection_reasons(normalized, TASK_LIST.headers))
    _validate_run_stamp(tasks, stamp)
    return tasks


def _validate_run_stamp(tasks: DataFrame, stamp: str) -> None:
    """Raise ``PublishError`` if any task name contains the stamp of another run.

    A run that fails early leaves the previous task list in place, which must not be republished.
    """
    task_stamp = regexp_extract("task_name", TASK_NAME_PATTERN, 1)
    stale_task = tasks.filter(~task_stamp.isin("", stamp)).first()
    if stale_task:
        raise PublishError(f"{stale_task.task_name} is not a task of run {stamp}")
