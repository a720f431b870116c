from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest

from bintally.operators import planning
from bintally.operators.progress import spot_check_sample
from bintally.plans.tasks import next_tasks_all_sites
from bintally.plans.warehouse import DEFAULT_CONFIG
from tests.support import to_multiset, read_csv_rows, records, create_df

PENDING_SCHEMA = "bin string, tier int, last_activity_date date, cycles int"


def generate_pending_rows(uncounted: int, counted: int, cycles: int = 2) -> list[tuple]:
    rng = random.Random(uncounted)
    dates = [None, *(date(2024, 1, 1) + timedelta(days=n) for n in range(5))]
    tiers = [0] * uncounted + [1] * counted
    rng.shuffle(tiers)
    return [
        (f"B{n:04d}", tier, rng.choice(dates), cycles) for n, tier in enumerate(tiers)
    ]


@pytest.mark.parametrize(
    "pending, task_count, sizes", [(900, 13, [54] * 11 + [53] * 2), (3, 5, [1, 1, 1])]
)
def test_remainder_bins_are_assigned_to_first_tasks(spark, pending, task_count, sizes):
    config = replace(DEFAULT_CONFIG, task_count=task_count)
    tasks_df = planning.plan_tasks(
        create_df(spark, PENDING_SCHEMA, generate_pending_rows(pending, 0)), config
    )
    assert to_multiset(tasks_df.select("task_no", "task_position")) == to_multiset(
        (task_no, index + 1)
        for task_no, size in enumerate(sizes, start=1)
        for index in range(size)
    )


def test_seed_determines_task_assignment_but_not_bin_selection(spark):
    pending_df = create_df(spark, PENDING_SCHEMA, generate_pending_rows(600, 300))
    tasks_df = planning.plan_tasks(pending_df, DEFAULT_CONFIG)
    reseeded_df = planning.plan_tasks(pending_df, replace(DEFAULT_CONFIG, seed="other"))
    assert to_multiset(tasks_df) == to_multiset(
        planning.plan_tasks(pending_df.repartition(7), DEFAULT_CONFIG)
    )
    assert to_multiset(tasks_df) != to_multiset(reseeded_df)
    assert to_multiset(tasks_df.select("bin", "priority_rank")) == to_multiset(
        reseeded_df.select("bin", "priority_rank")
    )
    assert abs(tasks_df.corr("priority_rank", "position")) < 0.15


@pytest.mark.parametrize(
    "uncounted, counted, cycles",
    [(23, 30, 2), (20, 5, 2), (3, 2, 2), (3, 0, 2), (0, 15, 2), (19, 0, 2), (23, 0, 1)],
)
def test_schedule_matches_sequential_simulation(
    spark, like_a_cluster, uncounted, counted, cycles
):
    rows = generate_pending_rows(uncounted, counted, cycles)
    queue, expected, run_no = (
        [(tier, day or date.max, name) for name, tier, day, _ in rows],
        [],
        0,
    )
    while queue := sorted(queue):
        run_no, run, queue = run_no + 1, queue[:10], queue[10:]
        expected += [
            (name, tier + 1, run_no, rank)
            for rank, (tier, _, name) in enumerate(run, 1)
        ]
        queue += [(1, day, name) for tier, day, name in run if tier + 1 < cycles]
    assert to_multiset(
        planning.schedule_runs(create_df(spark, PENDING_SCHEMA, rows), 10)
    ) == to_multiset(expected)


@pytest.mark.parametrize("bin_count", [4, 13, 100])
def test_task_workloads_differ_by_at_most_largest_bin_workload(spark, bin_count):
    rng = random.Random(bin_count)
    line_counts = {f"B{n}": int(rng.paretovariate(1)) - 1 for n in range(bin_count)}
    selected_df = create_df(spark, "bin string, line_count bigint", line_counts.items())
    workloads = Counter(dict.fromkeys(range(1, 14), 0))
    for row in records(planning.balance_workload(selected_df, 13)):
        workloads[row["task_no"]] += max(line_counts[row["bin"]], 1)
    assert len(workloads) == 13 and workloads.total() == sum(
        max(n, 1) for n in line_counts.values()
    )
    assert max(workloads.values()) - min(workloads.values()) <= max(
        1, *line_counts.values()
    )


def test_random_tie_breaking_is_not_biased_by_bin_name(spark):
    tied_df = create_df(
        spark, PENDING_SCHEMA, [(f"{n:04d}", 0, None, 1) for n in range(2000)]
    )
    samples = [
        {
            int(row.bin)
            for row in planning.select_bins_random_ties(tied_df, 500, seed).collect()
        }
        for seed in ("a", "b")
    ]
    assert all(
        200 < sum(bin_no < 1000 for bin_no in sample) < 300 for sample in samples
    )
    assert 80 < len(samples[0] & samples[1]) < 170


def test_spot_check_sample_is_stratified_by_bin_type_and_varies_with_seed(spark):
    sizes = {"large": 1001, "exact": 100, None: 1}
    rows = [
        (f"{bin_type}{n}", bin_type, date.min)
        for bin_type, size in sizes.items()
        for n in range(size)
    ]
    report_df = create_df(
        spark, "bin string, bin_type string, cycle1_date date", [*rows, ("x", "exact")]
    )
    sample_a, sample_b = (
        records(spot_check_sample(report_df, seed)) for seed in ("a", "b")
    )
    assert Counter(row["bin_type"] for row in sample_a) == {
        "large": 21,
        "exact": 2,
        None: 1,
    }
    assert sum(row["sample_weight"] for row in sample_a) == pytest.approx(len(rows))
    assert len({row["bin"] for row in sample_a} & {row["bin"] for row in sample_b}) < 6


def test_task_lists_are_partitioned_by_site_and_group(spark, awkward_data, tmp_path):
    tasks = records(next_tasks_all_sites(spark, awkward_data, folder=str(tmp_path)))
    task_lists = [
        read_csv_rows(partition_dir)
        for partition_dir in tmp_path.glob("task_lists/site=*/group_name=*")
    ]
    assert (
        len(task_lists)
        == len({(task["site"], task["group_name"]) for task in tasks})
        > 2
    )
    assert all(header == ["棚卸し作業名", "Bin"] for header, *_ in task_lists)
    assert to_multiset(row for _, *rows in task_lists for row in rows) == to_multiset(
        (task["task_name"], task["bin"]) for task in tasks
    )
