"""Jobs that analyze the campaign's count results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode

from bintally.config import CampaignConfig
from bintally.operators import (
    count_context,
    cycles,
    misplaced_stock,
    statement,
    transfers,
    variances,
)
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.session import run_concurrently
from bintally.sources.csv_files import csv_writer
from bintally.workspace.scratch import materialize_to_parquet, resolve_work_folder
from bintally.workspace.tables import set_aside, write_table


def campaign_audit_lines(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Write the campaign's audit lines as a typed table with each line's final counted quantity.

    Unparseable values are set to null and reported separately; their rows are retained.
    """
    lines = Warehouse.open(spark, data_dir, config).audit_lines
    output = resolve_work_folder(spark, folder)
    typed_lines, _ = run_concurrently(
        spark,
        lambda: write_table(
            variances.typed_lines(lines), output, "campaign_audit_lines"
        ),
        lambda: set_aside(
            variances.find_unparseable_values(lines), output, "unreadable_audit_values"
        ),
    )
    return typed_lines


def audit_history(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List each bin's campaign counts with their cycle number and days since the previous count."""
    return cycles.audit_history(
        Warehouse.open(spark, data_dir, config).counts, config.zone
    )


def audit_accuracy(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute inventory accuracy for each audit by comparing book and counted quantities."""
    return variances.audit_accuracy(Warehouse.open(spark, data_dir, config).typed_lines)


def recount_funnel(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize each owner's recounts and how many matched the book quantity or previous count."""
    return variances.recount_funnel(Warehouse.open(spark, data_dir, config).audit_lines)


def cycle_comparison(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare first- and second-count outcomes to show whether variances were resolved."""
    warehouse = Warehouse.open(spark, data_dir, config)
    outcomes = variances.compute_count_outcomes(warehouse.all_lines)
    campaign_outcomes = cycles.lines_of_audits(outcomes, warehouse.audits)
    return variances.cycle_comparison(warehouse.bins, campaign_outcomes)


def item_shrinkage_top(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    top: int = 20,
) -> DataFrame:
    """List each owner's ``top`` items by net loss during the campaign."""
    return variances.rank_item_shrinkage(
        Warehouse.open(spark, data_dir, config).typed_lines, top
    )


def offsetting_variances(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Match shortages with equal surpluses in other bins to detect likely misplaced stock."""
    lines = Warehouse.open(spark, data_dir, config).typed_lines
    return misplaced_stock.offsetting_variances(lines, within)


def shortage_trace(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trace transfers from bins with a shortage to every bin the item could have reached."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return transfers.shortage_trace(
        warehouse.typed_lines, warehouse.feeds["inventory_txns"]
    )


def last_movement_before_count(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the last movement before each count to measure how long the bin had been idle."""
    warehouse = Warehouse.open(spark, data_dir, config)
    counts = warehouse.counts
    movements = warehouse.movements
    return count_context.last_movement_before_count(counts, movements, config.zone)


def movements_between_counts(
    spark: SparkSession, data_dir: str, config: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum each bin's inbound and outbound quantities between counts to measure count staleness."""
    warehouse = Warehouse.open(spark, data_dir, config)
    return count_context.movements_between_counts(warehouse.counts, warehouse.movements)


def campaign_count_statement(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Write the campaign's closing statement of the latest counted quantities by owner and item.

    Writes three CSV directories: ``statement``, partitioned by URL-encoded owner code;
    ``open_corrections.csv``, the lines whose variance is not fully booked; and
    ``uncounted_bins.csv``, the stock bins that the statement does not cover.
    """
    warehouse = Warehouse.open(spark, data_dir, config)
    output = resolve_work_folder(spark, folder)
    final_lines = materialize_to_parquet(
        statement.get_final_count_lines(warehouse.audit_lines, warehouse.bins)
    )
    totals = materialize_to_parquet(statement.build_owner_statement(final_lines))
    totals_by_owner = totals.withColumn("owner", url_encode("owner_code")).hint(
        "rebalance", "owner"
    )
    open_corrections = final_lines.filter(col("unbooked_qty") != 0)
    uncounted_bins = warehouse.bins.join(
        final_lines.select("bin").distinct(), "bin", "left_anti"
    )
    run_concurrently(
        spark,
        lambda: output.put(
            "statement", csv_writer(totals_by_owner).partitionBy("owner")
        ),
        lambda: output.put("open_corrections.csv", csv_writer(open_corrections)),
        lambda: output.put("uncounted_bins.csv", csv_writer(uncounted_bins)),
    )
    return totals
