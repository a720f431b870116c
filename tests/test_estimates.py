"""Check that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from bintally.operators.estimates import find_busiest_containers
from bintally.plans import handling
from bintally.plans.handling_sql import (
    CONTAINER_LOADS_SQL,
    EXACT_ACTIVE_BINS_SQL,
    IDLE_GAPS_SQL,
)
from tests.support import (
    to_multiset,
    records,
    run_sql,
    get_sample_data_dir,
    write_feeds,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_data, tmp_path) -> str:
    if request.param == "empty":
        return write_feeds(tmp_path)
    return get_sample_data_dir("sf0.1") if request.param == "sample" else awkward_data


def test_approx_active_bins_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in to_multiset(run_sql(data_dir, EXACT_ACTIVE_BINS_SQL).to_pylist())
    }
    estimates = to_multiset(handling.approx_active_bins(spark, data_dir))
    assert to_multiset(row[:2] for row in estimates.elements()) == to_multiset(
        exact_counts
    )
    for month, txn_type, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[month, txn_type], rel=0.05, abs=2)


def test_approx_gap_quantiles_within_half_percent_rank_error(spark, data_dir):
    gaps_by_bin_type = defaultdict(list)
    for row in run_sql(data_dir, f"{IDLE_GAPS_SQL} ORDER BY hours").to_pylist():
        gaps_by_bin_type[row["bin_type"]].append(row["hours"])
    estimates = records(handling.approx_idle_gap_quantiles(spark, data_dir))
    assert {row["bin_type"]: row["gap_count"] for row in estimates} == {
        bin_type: len(hours) for bin_type, hours in gaps_by_bin_type.items()
    }
    for row in estimates:
        hours = gaps_by_bin_type[row["bin_type"]]
        for column, quantile in {
            "p50_hours": 0.5,
            "p90_hours": 0.9,
            "p99_hours": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(hours))
            assert hours[min_rank - 1] <= row[column] <= hours[max_rank - 1]


def assert_busiest_within_bounds(
    result_df, exact_loads: dict[str, int], one_in: int
) -> None:
    total_load = sum(exact_loads.values())
    rows = records(result_df)
    names = [row["bin"] for row in rows]
    assert len(set(names)) == len(names)
    assert set(names) >= {
        name for name, load in exact_loads.items() if load * one_in >= total_load
    }
    for row in rows:
        assert (
            row["total_load"] == total_load
            and row["estimated_load"] * one_in >= total_load
        )
        assert (
            0
            <= row["estimated_load"] - exact_loads[row["bin"]]
            <= total_load / one_in / 4
        )


def test_finds_all_busiest_containers_with_bounded_load_error(spark, data_dir):
    exact_loads = dict(
        to_multiset(run_sql(data_dir, CONTAINER_LOADS_SQL).to_pylist()).keys()
    )
    assert_busiest_within_bounds(
        handling.approx_busiest_containers(spark, data_dir), exact_loads, 2000
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    id_col = col("id")
    bin_name = when(id_col % 3 == 0, "hot").when(id_col % 30 == 1, "just enough")
    movements_df = spark.range(0, 60_000, 1, 16).select(
        bin_name.otherwise(id_col.cast("string")).alias("src_bin"),
        lit(None).alias("dst_bin"),
    )
    exact_loads = dict(movements_df.groupBy("src_bin").count().collect())
    assert_busiest_within_bounds(
        find_busiest_containers(movements_df, one_in=30), exact_loads, 30
    )
