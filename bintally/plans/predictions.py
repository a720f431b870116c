"""Jobs that learn from the campaign so far.

The models are fitted on what was known at a cutoff before the run, and return what happened since
beside their predictions, so that every result shows how good the model is.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from bintally.config import CampaignConfig
from bintally.models import error_risk, finish, segments, wakeup, workload
from bintally.models.classifier import Classifier
from bintally.operators import planning
from bintally.operators.activity import attach_touch_count
from bintally.operators.cycles import campaign_audits
from bintally.operators.progress import days_since_last_activity
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.workspace.scratch import resolve_work_folder


def _build_count_examples(warehouse: Warehouse) -> DataFrame:
    return error_risk.build_training_examples(
        warehouse.all_lines, warehouse.audits, warehouse.movements
    )


def count_error_risk(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
    held_out: timedelta = timedelta(days=47),
) -> DataFrame:
    """Learn which counts find a wrong record, save the model, and score later counts with it.

    Those are the counts of the ``held_out`` time before the run.
    """
    examples = _build_count_examples(Warehouse.open(spark, data_dir, config))
    earlier = col("count_ts") < config.run_time - held_out
    saved = error_risk.fit(examples.filter(earlier)).save(
        resolve_work_folder(spark, folder), "error_risk"
    )
    risk = Classifier.load(saved, error_risk.FEATURES).probability().alias("risk")
    return examples.filter(~earlier).select(
        "bin", "audit_name", "line_count", "was_wrong", risk
    )


def risk_weighted_selection(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Plan the next tasks from the bins with the most pieces at risk of being wrongly recorded.

    First counts still go before second ones, and idleness only breaks ties.
    """
    warehouse = Warehouse.open(spark, data_dir, config)
    known = _build_count_examples(warehouse).filter(col("count_ts") < config.run_time)
    pending = warehouse.with_stock(warehouse.pending(warehouse.own_group))
    handled = attach_touch_count(
        pending, warehouse.movements.filter(col("ts") < config.run_time)
    )
    scored = error_risk.attach_risk(handled, error_risk.fit(known))
    selected = planning.select_bins(
        scored, config.bin_count, first_by=[desc("pieces_at_risk")]
    )
    return planning.assign_bins_to_tasks(selected, config).select(
        "bin",
        "bin_type",
        "tier",
        "last_activity_date",
        "line_count",
        "total_pieces",
        "risk",
        "pieces_at_risk",
        "priority_rank",
        "task_name",
    )


def bin_wakeup_model(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    horizon: timedelta = timedelta(days=30),
    cutoff: datetime | None = None,
) -> DataFrame:
    """Predict which bins are handled within the horizon, by default the one before the run."""
    warehouse = Warehouse.open(spark, data_dir, config)
    cutoff = cutoff or config.run_time - horizon
    return wakeup.predict_reactivation(
        warehouse.bins, warehouse.movements, cutoff, horizon
    )


def bin_segments(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    segment_count: int = 5,
) -> DataFrame:
    """Cluster the bins by contents and handling, as a basis for groups other than by type."""
    warehouse = Warehouse.open(spark, data_dir, config)
    report = warehouse.with_activity(warehouse.with_stock(warehouse.bins))
    dated = report.withColumn(
        "idle_days", days_since_last_activity(warehouse.today)
    ).dropna(subset="idle_days")
    return segments.segment_bins(
        attach_touch_count(dated, warehouse.movements), segment_count
    )


def movement_forecast(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    days: int = 28,
    first_date: date | None = None,
) -> DataFrame:
    """Forecast the daily movements of each type, by default for the days before the run."""
    warehouse = Warehouse.open(spark, data_dir, config)
    first_date = first_date or warehouse.today - timedelta(days=days)
    daily = workload.count_daily_movements(warehouse.movements, config.zone)
    return workload.forecast_movements(daily, config.movement_types, first_date, days)


def campaign_finish_forecast(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    weeks: int = 8,
    stations: str = "^STATION",
) -> DataFrame:
    """Forecast when each group will finish, with a range, from the pace of the last weeks.

    The pattern ``stations`` matches the work places that a bin visits without leaving the site.
    """
    warehouse = Warehouse.open(spark, data_dir, config)
    weeks = max(1, min(weeks, (config.run_time - config.campaign_start).days // 7))
    campaign = campaign_audits(warehouse.feeds["audits"], config.campaign_start)
    group_bins = warehouse.group_bins(warehouse.all_groups)
    events = warehouse.feeds["container_txns"]
    arrivals = finish.get_arrival_dates(events, config.site, stations, config.zone)
    due = finish.get_due_counts(group_bins, arrivals, campaign)
    return finish.forecast_completion(
        due, finish.cancellation_rate(campaign), warehouse.today, weeks
    )
