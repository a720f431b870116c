"""Movement log statistics that use sketches or partial aggregation in place of a large shuffle."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
    xxhash64,
)

from bintally.functions.times import elapsed_time, to_local_date
from bintally.operators.activity import bin_touches, get_distinct_touches
from bintally.operators.ordering import add_window_columns
from bintally.workspace.scratch import materialize_to_parquet

# 2**14 registers give distinct counts a standard error of 0.8%, in 8 KB.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_active_bin_sketches(movements: DataFrame, zone: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active containers per ``month_start`` and ``txn_type``."""
    month = trunc(to_local_date("ts", zone), "month").alias("month_start")
    # Hash the bin names first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("bin"), _SKETCH_BITS).alias("sketch")
    return (
        bin_touches(movements.filter(isnotnull("ts")))
        .groupBy(month, "txn_type")
        .agg(sketch)
    )


def estimate_active_bin_totals(sketches: DataFrame) -> DataFrame:
    """Estimate active bins per month and type, with subtotals and a grand total under null keys."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("active_bins")
    keys = ["month_start", "txn_type"]
    grouped_estimates = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        estimate
    )
    return grouped_estimates.unionByName(
        sketches.agg(estimate), allowMissingColumns=True
    )


def estimate_idle_gap_quantiles(bins: DataFrame, movements: DataFrame) -> DataFrame:
    """Estimate quantiles of the hours between a bin's consecutive movements, per bin type."""
    touches = get_distinct_touches(movements.filter(isnotnull("ts")), "ts")
    touches_with_type = touches.join(bins.select("bin", "bin_type"), "bin")
    gaps = add_window_columns(
        touches_with_type, ["bin"], ["ts", "txn_id"], previous={"since": col("ts")}
    )
    gap_hours = elapsed_time("since", "ts", timedelta(hours=1))
    quantiles = percentile_approx(
        gap_hours, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        gaps.filter(isnotnull("since"))
        .groupBy("bin_type")
        .agg(
            count("*").alias("gap_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_busiest_containers(movements: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return the containers with at least ``1 / one_in`` of all touches, including duplicates.

    Map-side partial aggregation means that only one count per container and task is shuffled, and
    the resulting loads are exact.
    """
    load = count("*").alias("estimated_load")
    loads = materialize_to_parquet(bin_touches(movements).groupBy("bin").agg(load))
    return loads.withColumn(
        "total_load", loads.agg(F.sum("estimated_load")).scalar()
    ).filter(col("estimated_load") * one_in >= col("total_load"))
