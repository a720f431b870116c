"""Forecast the completion date of each group's campaign.

A group's backlog is the number of counts still due for its bins. Completed counts reduce it, while
newly stowed bins and open counts that are later cancelled increase it. The backlog is modelled as a
random walk whose weekly steps are estimated from recent weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from bintally.functions.times import to_local_date
from bintally.operators.audit_checks import ongoing_audits
from bintally.vocabulary import CANCELLED, MOVE, ONGOING_STATUSES
from bintally.workspace.scratch import materialize_to_parquet

# Z-score for a two-sided 80% prediction interval (10th to 90th percentile).
_INTERVAL_Z_SCORE = 1.2816


def cancellation_rate(campaign: DataFrame) -> Column:
    """Return the fraction of the campaign's closed audits that were cancelled, as a scalar."""
    status = coalesce("audit_status", lit(""))
    closed_audits = campaign.filter(~status.isin(*ONGOING_STATUSES))
    return closed_audits.agg(
        coalesce(avg((status == CANCELLED).cast("int")), lit(0.0))
    ).scalar()


def get_arrival_dates(
    container_txns: DataFrame, site: str, station_pattern: str, time_zone: str
) -> DataFrame:
    """Return ``due_since``, the date each bin arriving from outside was first stowed at the site.

    The first logged stow alone does not prove an arrival: the bin may have been at the site before
    the log began and be returning from a location that matches ``station_pattern``. An earlier
    event must therefore show the bin at an outside location, and none may show it at the site.
    """
    location = col("parent_name")

    def first_ts(condition: Column) -> Column:
        return F.min(when(condition, col("ts")))

    stowed_ts = first_ts((location == site) & (col("txn_type") == MOVE))
    offsite_ts = first_ts((location != site) & ~location.rlike(station_pattern))
    arrival_ts = when(
        (offsite_ts < stowed_ts) & (first_ts(location == site) == stowed_ts), stowed_ts
    )
    return (
        container_txns.groupBy("bin")
        .agg(to_local_date(arrival_ts, time_zone).alias("due_since"))
        .dropna()
    )


def get_due_counts(
    group_bins: DataFrame, arrivals: DataFrame, audits: DataFrame
) -> DataFrame:
    """Return one row per count that the campaign requires for a group's bin, completed or not.

    ``due_since`` is the bin's arrival date, if known, ``counted_on`` is the date of the count, and
    ``is_open`` indicates whether its audit is still in progress.
    """
    cycle_counts = arrays_zip(
        array("cycle1_date", "cycle2_date").alias("counted_on"),
        array("cycle1_audit", "cycle2_audit").alias("audit_name"),
    )
    open_audits = ongoing_audits(audits).select(
        "audit_name", lit(True).alias("is_open")
    )
    return (
        group_bins.join(arrivals, "bin", "left")
        .select("group_name", "due_since", inline(F.slice(cycle_counts, 1, "cycles")))
        .join(materialize_to_parquet(open_audits.distinct()), "audit_name", "left")
        .fillna(False, "is_open")
    )


def forecast_completion(
    due_counts: DataFrame, cancel_share: Column, today: date, weeks: int
) -> DataFrame:
    """Return each group's backlog, recent weekly rates and forecast completion dates.

    ``outlook`` is finished, on_course, or stalled if the backlog is not shrinking. The earliest and
    latest dates form an 80% prediction interval that accounts for both week-to-week variation and
    the uncertainty of a rate estimated from few weeks. Dates outside the supported range are null.
    """

    def count_in_week(date_col: str, weeks_ago: int) -> Column:
        return count_if(floor((datediff(lit(today), date_col) - 1) / 7) == weeks_ago)

    def weekly_rate(date_col: str) -> Column:
        return count_if(datediff(lit(today), date_col).between(1, 7 * weeks)) / weeks

    weekly_steps = [
        count_in_week("counted_on", weeks_ago) - count_in_week("due_since", weeks_ago)
        for weeks_ago in range(weeks)
    ]
    group_stats = due_counts.groupBy("group_name").agg(
        count("*").alias("due_counts"),
        count_if(isnull("counted_on")).alias("remaining_counts"),
        count_if(isnotnull("counted_on") & col("is_open")).alias("open_counts"),
        weekly_rate("counted_on").alias("counts_per_week"),
        weekly_rate("due_since").alias("arrivals_per_week"),
        sum(step**2 for step in weekly_steps).alias("squared_steps"),
        F.max("counted_on").alias("last_count"),
    )

    net_rate = col("counts_per_week") - col("arrivals_per_week")
    sample_variance = (col("squared_steps") - weeks * net_rate**2) / max(weeks - 1, 1)
    # A sample of a few weeks can underestimate the variance, so use Poisson variance as a floor.
    variance = greatest(
        sample_variance, col("counts_per_week") + col("arrivals_per_week")
    )
    backlog = col("remaining_counts") + col("open_counts") * col("cancel_share")
    min_weeks, max_weeks = _weeks_to_clear(backlog, net_rate, variance, weeks)

    is_finished = col("remaining_counts") == 0

    def to_finish_date(weeks_ahead: Column) -> Column:
        days = ceil(weeks_ahead * 7).try_cast("int")
        projected_date = when(
            days.between(1, (date.max - today).days), date_add(lit(today), days)
        )
        return when(is_finished, col("last_count")).otherwise(projected_date)

    expected_finish = to_finish_date(try_divide(backlog, net_rate))
    outlook = (
        when(is_finished, "finished")
        .when(net_rate > 0, "on_course")
        .otherwise("stalled")
    )
    return group_stats.withColumn("cancel_share", cancel_share).select(
        "group_name",
        "due_counts",
        "remaining_counts",
        "open_counts",
        "cancel_share",
        "counts_per_week",
        "arrivals_per_week",
        outlook.alias("outlook"),
        to_finish_date(min_weeks).alias("earliest_finish"),
        expected_finish.alias("expected_finish"),
        to_finish_date(max_weeks).alias("latest_finish"),
    )


def _weeks_to_clear(
    backlog: Column, net_rate: Column, variance: Column, weeks: int
) -> tuple[Column, Column]:
    """Return the lower and upper bounds on the number of weeks needed to clear the backlog.

    These are the roots t of (backlog - net_rate * t)^2 = z^2 * variance * (t + t^2 / weeks). A
    negative root means that the backlog is never cleared at that bound.
    """
    scaled_variance = _INTERVAL_Z_SCORE**2 * variance
    linear_coef = 2 * backlog * net_rate + scaled_variance
    sqrt_discriminant = sqrt(
        linear_coef**2 - 4 * (net_rate**2 - scaled_variance / weeks) * backlog**2
    )
    return try_divide(2 * backlog**2, linear_coef + sqrt_discriminant), try_divide(
        2 * backlog**2, linear_coef - sqrt_discriminant
    )
