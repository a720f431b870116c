"""Campaign progress metrics and analyses for prioritising counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from bintally.functions.numbers import sum_quantity, truncate_to_count
from bintally.functions.tasks import random_sort_key
from bintally.operators.ordering import add_row_number, add_window_columns
from bintally.operators.planning import tier
from bintally.workspace.scratch import eager_checkpoint, materialize_to_parquet

# Exclusive upper bound on idle days for each band.
IDLE_BANDS = {"under_30": 30, "30_89": 90, "90_179": 180, "180_364": 365}

# Cutoff for each class as a cumulative percentage of all touches, busiest bins first.
VELOCITY_CLASSES = {"A": 80, "B": 95}


def campaign_progress(group_bins: DataFrame) -> DataFrame:
    """Count pending and done bins per group and type. Group subtotals have a null ``bin_type``."""
    is_done = isnull("tier")
    return (
        group_bins.withColumn("tier", tier())
        .groupingSets(
            [["group_name", "bin_type"], ["group_name"]], "group_name", "bin_type"
        )
        .agg(
            count("*").alias("bin_count"),
            count_if(col("tier") == 0).alias("tier0_bins"),
            count_if(col("tier") == 1).alias("tier1_bins"),
            count_if(is_done).alias("done_bins"),
            F.sum("total_pieces").alias("total_pieces"),
            truncate_to_count(F.sum(when(is_done, col("total_pieces")))).alias(
                "done_pieces"
            ),
        )
        .withColumn("done_share", col("done_bins") / col("bin_count"))
    )


def _finish_date() -> Column:
    """Return the date of a bin's last required count in its group, or null while it is pending."""
    return when(col("cycles") == 2, col("cycle2_date")).otherwise(col("cycle1_date"))


def campaign_burndown(
    group_bins: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily finished and remaining bins per group, with a 7-day moving average pace."""
    finish_date = _finish_date().alias("report_date")
    daily_counts = eager_checkpoint(
        group_bins.groupBy("group_name", finish_date).count()
    )

    # From here on there is only one row per group and date.
    open_at_start = when(col("report_date") < start_date, 0).otherwise(col("count"))
    date_range = sequence(lit(start_date), lit(max(start_date, end_date)))
    date_window = Window.partitionBy("group_name").orderBy("report_date")
    finished_bins = truncate_to_count("count")
    return (
        daily_counts.groupBy("group_name")
        .agg(F.sum(open_at_start).alias("open_at_start"))
        .withColumn("report_date", explode(date_range))
        .join(daily_counts, ["group_name", "report_date"], "left")
        .select(
            "group_name",
            "report_date",
            finished_bins.alias("finished_bins"),
            (col("open_at_start") - F.sum(finished_bins).over(date_window)).alias(
                "remaining_bins"
            ),
            avg(finished_bins)
            .over(date_window.rowsBetween(-6, 0))
            .alias("weekly_pace"),
        )
    )


def item_count_coverage(report: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute how much stock of each owner and item is in bins that have had their first count."""
    is_counted = isnotnull("cycle1_date")
    return (
        inventory.groupBy("bin", "owner_code", "item_code")
        .agg(sum_quantity("quantity").alias("held"))
        .join(report, "bin")
        .groupBy("owner_code", "item_code")
        .agg(
            count("*").alias("bin_count"),
            count_if(is_counted).alias("counted_bins"),
            sum_quantity("held").alias("quantity"),
            sum_quantity(when(is_counted, col("held"))).alias("counted_quantity"),
        )
        .withColumn("fully_counted", col("counted_bins") == col("bin_count"))
    )


def days_since_last_activity(today: date) -> Column:
    """Return the number of days since a bin's last activity."""
    return datediff(lit(today), "last_activity_date")


def idle_stock_bands(report: DataFrame, today: date) -> DataFrame:
    """Count bins, empty bins, uncounted bins and pieces per bin type and idle band."""
    band = when(isnull("last_activity_date"), "unknown")
    for label, upper_bound in IDLE_BANDS.items():
        band = band.when(days_since_last_activity(today) < upper_bound, label)
    return report.groupBy(
        "bin_type", band.otherwise("365_plus").alias("idle_band")
    ).agg(
        count("*").alias("bin_count"),
        count_if(col("line_count") == 0).alias("empty_bins"),
        count_if(isnull("cycle1_date")).alias("uncounted_bins"),
        F.sum("total_pieces").alias("total_pieces"),
    )


def assign_velocity_classes(bins: DataFrame) -> DataFrame:
    """Assign ABC classes to bins by cumulative share of ``touch_count``, busiest first."""
    ranked = add_window_columns(
        bins.select("bin", "touch_count"),
        [],
        [desc("touch_count"), asc("bin")],
        totals={"velocity_rank": lit(1), "touches_so_far": col("touch_count")},
    )
    total_touches = ranked.agg(F.sum("touch_count")).scalar()
    touches_before = col("touches_so_far") - col("touch_count")
    class_exprs = [
        when(touches_before * 100 < total_touches * cutoff_pct, label)
        for label, cutoff_pct in VELOCITY_CLASSES.items()
    ]
    return ranked.select(
        "bin",
        "touch_count",
        "velocity_rank",
        touches_before.alias("touches_before"),
        coalesce(*class_exprs, lit("C")).alias("velocity_class"),
    )


def spot_check_sample(report: DataFrame, seed: str, one_in_n: int = 50) -> DataFrame:
    """Take a random sample of counted bins for a recount, stratified by bin type.

    Samples one in ``one_in_n`` bins of each type, rounded up so that each type has at least one.
    """
    counted_bins = report.filter(isnotnull("cycle1_date")).select(
        struct("bin_type").alias("stratum"),
        "bin",
        random_sort_key(seed, "bin").alias("ticket"),
    )
    ranked = add_row_number(counted_bins, ["stratum"], ["ticket", "bin"], "draw_no")
    stratum_sizes = ranked.groupBy("stratum").agg(count("*").alias("stratum_size"))
    sample_size = ceil(col("stratum_size") / one_in_n)
    return (
        ranked.join(materialize_to_parquet(stratum_sizes), "stratum")
        .filter(col("draw_no") <= sample_size)
        .select(
            "stratum.bin_type",
            col("draw_no").cast("int"),
            "bin",
            "stratum_size",
            (col("stratum_size") / sample_size).alias("sample_weight"),
        )
    )
