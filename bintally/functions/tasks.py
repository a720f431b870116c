"""Column expressions for count task names, payloads and random ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, md5, struct, to_json

from bintally.config import TIMESTAMP_PATTERN
from bintally.vocabulary import CONTAINER_AUDIT

# Matches a task name, capturing the run timestamp and the task number.
TASK_NAME_PATTERN = rf"\AAudit_({TIMESTAMP_PATTERN})_([0-9]{{2,6}})\z"


def task_name(timestamp: str, task_no: Column | str) -> Column:
    """Format ``Audit_<timestamp>_<number>``, zero-padding the number to at least two digits."""
    return format_string("Audit_%s_%02d", lit(timestamp), task_no)


def build_task_payload(name: Column, containers: Column) -> Column:
    """Build the JSON request that creates one whole-bin audit."""
    return to_json(
        struct(
            name.alias("name"),
            lit(False).alias("separateEmpty"),
            containers.alias("containers"),
            lit(CONTAINER_AUDIT).alias("type"),
        )
    )


def random_sort_key(seed: str, name: Column | str) -> Column:
    """Return a deterministic sort key that orders names pseudo-randomly.

    Unlike ``rand``, it depends only on the seed and the name, so the order is stable across task
    retries and repartitioning.
    """
    return md5(concat(lit(f"{seed}:"), name))
