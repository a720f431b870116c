"""Variances between counted quantities and book quantities.

A line is *checked* if it has both a book and a counted quantity, and *wrong* if they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    some,
    struct,
    try_divide,
    when,
)

from bintally.functions.numbers import QUANTITY_SUM_TYPE, parse_quantity, sum_quantity
from bintally.functions.times import parse_instant
from bintally.operators.cycles import (
    audits_per_bin,
    get_first_two_counts,
    value_for_cycle,
)
from bintally.operators.ordering import top_n_per_group

# The initial count and up to two recounts.
OBSERVATION_COLUMNS = ("observed_1", "observed_2", "observed_3")


def _counted_quantity() -> Column:
    return coalesce(*map(parse_quantity, reversed(OBSERVATION_COLUMNS)))


def _variance(counted_qty: Column, book_qty: Column) -> Column:
    return (counted_qty - book_qty).cast(QUANTITY_SUM_TYPE)


def typed_lines(audit_lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse each line's timestamp and quantities. The latest parseable count takes precedence."""
    return audit_lines.select(
        "line_no",
        "audit_name",
        "bin",
        "item_code",
        "owner_code",
        parse_instant(col("ts_raw")).alias("ts"),
        parse_quantity("quantity").alias("book_qty"),
        _counted_quantity().alias("counted_qty"),
        *extra_columns,
    ).withColumn("variance_qty", _variance(col("counted_qty"), col("book_qty")))


def find_unparseable_values(audit_lines: DataFrame) -> DataFrame:
    """Return one row per non-empty timestamp or quantity that fails to parse."""
    parsers = {"ts_raw": parse_instant} | dict.fromkeys(
        ("quantity", *OBSERVATION_COLUMNS), parse_quantity
    )
    unparseable_columns = [
        when(parse(col(name)).isNull(), col(name)).alias(name)
        for name, parse in parsers.items()
    ]
    unpivoted = audit_lines.select("line_no", *unparseable_columns).unpivot(
        "line_no", None, "column", "text"
    )
    return unpivoted.filter(col("text") != "")


def compute_count_outcomes(audit_lines: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate lines into counts with a ``was_wrong`` flag, null if no line was checked."""
    variance = _variance(_counted_quantity(), parse_quantity("quantity"))
    return audits_per_bin(
        audit_lines, some(variance != 0).alias("was_wrong"), *measures
    )


def audit_accuracy(lines: DataFrame) -> DataFrame:
    """Compute inventory accuracy for each audit by line, by bin and by quantity."""
    variance = col("variance_qty")
    per_bin = lines.groupBy("audit_name", "bin").agg(
        count("*").alias("lines"),
        count(variance).alias("checked"),
        count_if(variance != 0).alias("wrong"),
        sum_quantity(variance).alias("net"),
        sum_quantity(F.abs(variance)).alias("gross"),
    )
    return (
        per_bin.groupBy("audit_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("checked").alias("checked_lines"),
            F.sum("wrong").alias("wrong_lines"),
            count_if(isnotnull("bin") & (col("checked") > 0)).alias("checked_bins"),
            count_if(isnotnull("bin") & (col("wrong") > 0)).alias("wrong_bins"),
            sum_quantity("net").alias("net_variance"),
            sum_quantity("gross").alias("gross_variance"),
        )
        .withColumn("line_accuracy", 1 - try_divide("wrong_lines", "checked_lines"))
    )


def recount_funnel(audit_lines: DataFrame) -> DataFrame:
    """Count, per owner and round, the lines matching the book quantity or the previous round."""
    quantities = audit_lines.select(
        "owner_code",
        *(
            parse_quantity(name).alias(name)
            for name in ("quantity", *OBSERVATION_COLUMNS)
        ),
    )
    observations = [col(name) for name in OBSERVATION_COLUMNS]
    round_metrics = [
        struct(
            lit(round_no).alias("round_no"),
            count(current).alias("observed_lines"),
            count_if(current == col("quantity")).alias("matches_book"),
            count_if(current == previous).alias("matches_previous"),
        )
        for round_no, (previous, current) in enumerate(
            zip([lit(None), *observations], observations), start=1
        )
    ]
    per_owner = quantities.groupBy("owner_code").agg(
        array(*round_metrics).alias("steps")
    )
    return per_owner.select("owner_code", inline("steps"))


def cycle_comparison(bins: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the distribution of second-count outcomes per bin type and first-count outcome."""
    was_wrong = col("was_wrong")
    outcome = when(was_wrong, "wrong").when(~was_wrong, "right").otherwise("unchecked")
    first_outcome_window = Window.partitionBy("bin_type", "first_outcome")
    return (
        get_first_two_counts(outcomes)
        .groupBy("bin")
        .agg(
            value_for_cycle(1, outcome).alias("first_outcome"),
            value_for_cycle(2, outcome).alias("second_outcome"),
        )
        .filter(isnotnull("second_outcome"))
        .join(bins, "bin")
        .groupBy("bin_type", "first_outcome", "second_outcome")
        .agg(count("*").alias("bin_count"))
        .withColumn(
            "outcome_share",
            col("bin_count") / F.sum("bin_count").over(first_outcome_window),
        )
    )


def rank_item_shrinkage(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` items for each owner, ranked by net loss."""
    short_bin = when(col("variance_qty") < 0, col("bin"))
    losses = (
        lines.filter(isnotnull("item_code"))
        .groupBy("owner_code", "item_code")
        .agg(
            (-sum_quantity("variance_qty")).alias("net_loss"),
            count("variance_qty").alias("checked_lines"),
            count_distinct(short_bin).alias("short_bins"),
        )
        .filter(col("net_loss") > 0)
    )
    top_losses = top_n_per_group(
        losses, ["owner_code"], [desc("net_loss"), "item_code"], top_n, "loss_rank"
    )
    return top_losses.select(
        "owner_code",
        "item_code",
        col("loss_rank").cast("int"),
        "net_loss",
        "checked_lines",
        "short_bins",
    )
