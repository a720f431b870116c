from __future__ import annotations

from itertools import groupby

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, every, spark_partition_id

from bintally.operators.ordering import (
    top_n_per_group,
    add_row_number,
    collapse_consecutive_duplicates,
    add_window_columns,
)
from tests.support import to_multiset, create_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

keyed_values = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "a", None]), st.sampled_from([None, None, 1, 2])
    ),
    min_size=20,
    max_size=60,
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
values_many_blocks_apart = [("hot", 1), *[("hot", None)] * 50, ("hot", 2)]


def create_rows_and_df(spark, pairs):
    rows = [(key, step, value) for step, (key, value) in enumerate(pairs)]
    return rows, create_df(spark, "key string, step int, value int", reversed(rows))


@few_examples
@given(keyed_values)
@example(values_many_blocks_apart)
@example([])
def test_blockwise_window_columns_match_full_group_window(spark, pairs):
    rows, source_df = create_rows_and_df(spark, pairs)
    expected = []
    for key, step, value in rows:
        preceding = [v for k, s, v in rows if k == key and s < step and v]
        following = [v for k, s, v in rows if k == key and s > step and v]
        neighbours = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        expected.append((key, step, value, sum(preceding) + (value or 0), *neighbours))
    value = col("value")
    window_columns = {
        "totals": {"t": value},
        "previous": {"p": value},
        "following": {"f": value},
    }
    result_df = add_window_columns(source_df, ["key"], ["step"], **window_columns)
    assert to_multiset(result_df) == to_multiset(expected)


@few_examples
@given(keyed_values)
@example(values_many_blocks_apart)
def test_collapses_consecutive_duplicates_across_block_boundaries(spark, pairs):
    rows, source_df = create_rows_and_df(spark, pairs)
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        runs = [list(run) for _, run in groupby(group_rows, lambda row: row[2])]
        next_starts = [(run[0][1],) for run in runs[1:]] + [None]
        for run_number, (run, next_start) in enumerate(zip(runs, next_starts), start=1):
            expected.append((*run[0], run_number, len(run), next_start))
    assert to_multiset(
        collapse_consecutive_duplicates(source_df, ["key"], ["step"], "value")
    ) == to_multiset(expected)


def test_add_row_number_balances_single_skewed_key_across_partitions(spark):
    df = spark.range(8000).withColumn("key", col("id") >= 0)
    ranked_df = add_row_number(df, ["key"], [desc("id")], "rank")
    partition_stats_df = ranked_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), every(col("rank") == 8000 - col("id")).alias("right")
    )
    assert all(
        stats.rows < 1600 and stats.right for stats in partition_stats_df.collect()
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_is_correct_below_and_above_window_threshold(spark, limit):
    df = spark.range(4000).withColumn("key", col("id") < 2000)
    top_n_df = top_n_per_group(df, ["key"], ["id"], limit, "rank").select("id", "rank")
    assert to_multiset(top_n_df) == to_multiset(
        (start + n, n + 1) for start in (0, 2000) for n in range(limit)
    )
