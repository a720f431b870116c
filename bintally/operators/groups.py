"""Groups of bin types. A run counts one group, whose bins are due once or twice per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, isnotnull, max_by, when


def resolve_groups(bin_groups: DataFrame) -> DataFrame:
    """Return one row per ``group_name`` and ``bin_type``, with ``cycle_number`` and ``cycles``.

    If a group is configured more than once, its types are merged and the last cycle number is used.
    ``cycles`` is the effective value: anything other than 2 is treated as 1.
    """
    cycle_number = max_by("cycle_number", "seq").over(Window.partitionBy("group_name"))
    return (
        bin_groups.withColumn("cycle_number", cycle_number)
        .select(
            "group_name", explode("descriptor_names").alias("bin_type"), "cycle_number"
        )
        .filter(isnotnull("bin_type"))
        .distinct()
        .withColumn("cycles", when(col("cycle_number") == 2, 2).otherwise(1))
    )


def resolve_group(bin_groups: DataFrame, group_name: str) -> DataFrame:
    """Return the output of ``resolve_groups`` for a single group."""
    return resolve_groups(bin_groups.filter(col("group_name") == group_name))


def bins_in_group(report: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each bin to every resolved group with an exact match on ``bin_type``.

    Adds ``group_name`` and ``cycles``.
    """
    return report.join(groups, "bin_type").select(
        "group_name", *report.columns, "cycles"
    )
