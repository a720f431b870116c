"""Data quality checks on inputs and plans. Each returns its findings without failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from bintally.functions.numbers import truncate_to_count
from bintally.functions.text import normalise_name
from bintally.operators.bins import (
    flatten_containers,
    flag_order_bins,
    site_containers,
    get_stock_type_slot_counts,
)


def input_checks(
    raw_containers: DataFrame,
    descriptors: DataFrame,
    movements: DataFrame,
    sites: Sequence[str],
) -> DataFrame:
    """Count the containers, stock bins and movements available to a run at each site."""
    containers = site_containers(flatten_containers(raw_containers), *sites)
    container_counts = (
        flag_order_bins(containers, descriptors)
        .groupBy(col("parent_name").alias("site"))
        .agg(count("*").alias("all"), count_if(~col("is_order_bin")).alias("stock"))
    )
    input_counts = (
        raw_containers.sparkSession.tvf.explode(lit(list(sites)))
        .toDF("site")
        .join(container_counts, "site", "left")
        .select(
            "site",
            truncate_to_count("all").alias("containers"),
            truncate_to_count("stock").alias("stock_bins"),
            movements.agg(count_distinct("txn_id")).scalar().alias("movements"),
        )
    )
    checks = input_counts.unpivot("site", None, "check_name", "row_count")
    return checks.withColumn("passed", col("row_count") > 0)


def find_empty_inputs(
    containers: DataFrame, bins: DataFrame, movements: DataFrame | None
) -> list[str]:
    """Return the names of a run's empty inputs. Each is read only up to its first row."""
    inputs = {"containers": containers, "stock bins": bins, "movements": movements}
    return [name for name, df in inputs.items() if df is not None and df.isEmpty()]


def bins_without_activity(report: DataFrame) -> DataFrame:
    """The bins that have no activity date. They sort last, and so may wait long for a count."""
    return report.filter(isnull("last_activity_date"))


def attach_ignored_txn_count(
    bins: DataFrame, container_txns: DataFrame, stock_touches: DataFrame
) -> DataFrame:
    """Add ``ignored_txns``, the bin's number of distinct transactions of any type in either log."""
    bin_txns = container_txns.select(
        "bin", "txn_id", lit("container").alias("log")
    ).unionByName(stock_touches.select("bin", "txn_id", lit("stock").alias("log")))
    txn_counts = (
        bin_txns.distinct().join(bins, "bin", "left_semi").groupBy("bin").count()
    )
    return bins.join(txn_counts, "bin", "left").select(
        *bins.columns, truncate_to_count("count").alias("ignored_txns")
    )


def selection_shortfall(
    bin_groups: DataFrame, pending_bins: DataFrame, bin_count: int, task_count: int
) -> DataFrame:
    """Return each group's shortfall of pending bins and the resulting task count and size."""
    requested = lit(bin_count).cast("long")
    available = truncate_to_count("count")
    returned = least(requested, available)
    return (
        bin_groups.select("group_name")
        .distinct()
        .join(pending_bins.groupBy("group_name").count(), "group_name", "left")
        .select(
            "group_name",
            requested.alias("requested"),
            available.alias("available"),
            returned.alias("returned"),
            (requested - returned).alias("shortfall"),
            least(returned, lit(task_count)).cast("int").alias("task_count"),
            ceil(returned / task_count).cast("int").alias("largest_task"),
        )
    )


def group_config_check(
    groups: DataFrame, descriptors: DataFrame, bins: DataFrame
) -> DataFrame:
    """Add ``type_class``, ``bin_count`` and ``group_count`` to each type in the resolved groups."""
    type_class = (
        when(col("is_order_bin"), "order")
        .when(isnotnull("slot_count"), "stock")
        .otherwise("unknown")
    )
    return (
        flag_order_bins(groups, descriptors)
        .join(get_stock_type_slot_counts(descriptors), "bin_type", "left")
        .join(bins.groupBy("bin_type").count(), "bin_type", "left")
        .select(
            *groups.columns,
            type_class.alias("type_class"),
            truncate_to_count("count").alias("bin_count"),
            count("*")
            .over(Window.partitionBy("bin_type"))
            .cast("int")
            .alias("group_count"),
        )
    )


def ungrouped_bins(report: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the bins whose type is not in any group and which are therefore never selected.

    ``suggested_type`` is a configured type that differs only in case or surrounding whitespace.
    """
    suggestions = groups.groupBy(normalise_name("bin_type").alias("match_name")).agg(
        F.min("bin_type").alias("suggested_type")
    )
    join_condition = isnotnull("bin_type") & (
        normalise_name("bin_type") == col("match_name")
    )
    return (
        report.join(groups, "bin_type", "left_anti")
        .join(suggestions, join_condition, "left")
        .select(*report.columns, "suggested_type")
    )


def orphan_stock(
    stock: DataFrame, raw_containers: DataFrame, descriptors: DataFrame, site: str
) -> DataFrame:
    """Return the site's per-bin stock that is outside its stock bins, with the ``reason``."""
    containers = flag_order_bins(flatten_containers(raw_containers), descriptors)
    reason = (
        when(isnull("bin"), "no_bin")
        .when(isnull("is_order_bin"), "unknown")
        .when(~col("parent_name").eqNullSafe(site), "elsewhere")
        .when(col("is_order_bin"), "order_bin")
    )
    return (
        stock.join(containers, "bin", "left")
        .select("bin", reason.alias("reason"), "line_count", "quantity")
        .filter(isnotnull("reason"))
    )
