"""Daily movement forecast, used to schedule count runs on low-volume days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from bintally.functions.numbers import truncate_to_count
from bintally.functions.times import to_local_date
from bintally.workspace.scratch import materialize_to_parquet

# Weekly exponential decay factor for volume, with a half-life of two weeks.
_VOLUME_DECAY = 0.5**0.5

# Weekday seasonality changes more slowly than volume, so it has a half-life of 26 weeks.
_SEASONALITY_DECAY = 0.5 ** (1 / 26)

# Prior strength: at this many movements, a type's own and the global seasonality weigh equally.
_SEASONALITY_PRIOR = 2000


def count_daily_movements(movements: DataFrame, zone: str) -> DataFrame:
    """Return the ``count`` of distinct timestamped movements per ``txn_type`` and local ``day``."""
    day = to_local_date("ts", zone).alias("day")
    deduplicated = (
        movements.filter(isnotnull("ts")).select("txn_type", day, "txn_id").distinct()
    )
    return deduplicated.groupBy("txn_type", "day").count()


def forecast_movements(
    daily_counts: DataFrame,
    txn_types: Sequence[str],
    first_date: date,
    horizon_days: int,
) -> DataFrame:
    """Return a ``forecast_count`` per type and date, based on all days before ``first_date``.

    The expected count is a type's recent weekly volume times the weekday's share of that volume.
    The forecast is the median of a Poisson distribution with that mean, which minimizes absolute
    error. ``actual_count`` is the observed count for the date in ``daily_counts``.
    """
    daily_counts = materialize_to_parquet(daily_counts)
    weeks_back = floor((datediff(lit(first_date), "day") - 1) / 7)
    history = daily_counts.filter(weeks_back >= 0).withColumns(
        {
            "weeks_back": weeks_back,
            "weekday": weekday("day"),
            "faded": col("count") * F.pow(lit(_SEASONALITY_DECAY), weeks_back),
        }
    )

    # Weeks without movements count as zero, back to the first week on record.
    week_count = history.agg(F.max("weeks_back") + 1).scalar()
    total_weight = (1 - F.pow(lit(_VOLUME_DECAY), week_count)) / (1 - _VOLUME_DECAY)
    per_type = history.groupBy("txn_type").agg(
        F.sum(col("count") * F.pow(lit(_VOLUME_DECAY), "weeks_back")).alias("weighted"),
        F.sum("faded").alias("of_type"),
    )
    per_weekday = history.groupBy("weekday").agg(F.sum("faded").alias("on_weekday"))
    per_type_weekday = history.groupBy("txn_type", "weekday").agg(
        F.sum("faded").alias("of_both")
    )
    global_share = try_divide(
        zeroifnull("on_weekday"), history.agg(F.sum("faded")).scalar()
    )
    weekday_share = (zeroifnull("of_both") + _SEASONALITY_PRIOR * global_share) / (
        col("of_type") + _SEASONALITY_PRIOR
    )

    dates = sequence(
        lit(first_date), lit(first_date + timedelta(days=horizon_days - 1))
    )
    return (
        daily_counts.sparkSession.tvf.explode(lit(list(txn_types)))
        .select(col("col").alias("txn_type"), explode(dates).alias("day"))
        .withColumn("weekday", weekday("day"))
        .join(daily_counts, ["txn_type", "day"], "left")
        .join(per_type, "txn_type", "left")
        .join(per_weekday, "weekday", "left")
        .join(per_type_weekday, ["txn_type", "weekday"], "left")
        .withColumn("expected", col("weighted") / total_weight * weekday_share)
        .select(
            "txn_type",
            col("day").alias("forecast_date"),
            truncate_to_count("count").alias("actual_count"),
            _poisson_median(col("expected")).alias("forecast_count"),
        )
    )


def _poisson_median(mean: Column) -> Column:
    median = floor(mean + 1 / 3 - try_divide(lit(0.02), mean))
    return greatest(median, lit(0)).cast("double")
