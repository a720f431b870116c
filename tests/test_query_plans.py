"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from bintally.operators import ordering, planning
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.sources import csv_documents, pages

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def warehouse(spark, awkward_data):
    return Warehouse.open(spark, awkward_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        plan = capsys.readouterr().out
        assert not re.search("Python|Cartesian|NestedLoop", plan)
        return plan

    return explain


def test_report_scans_movement_log_once_with_column_pruning_and_pushdown(
    warehouse, plan_of
):
    plan = plan_of(warehouse.with_status(warehouse.slotted_bins), "formatted")
    (scan,) = [node for node in plan.split("\n\n") if "inventory_txns.parquet" in node]
    assert (
        "ReadSchema: struct<txn_type:string,src_bin:string,dst_bin:string,ts:timestamp>"
        in scan
    )
    assert "PushedFilters: [In(txn_type" in scan


def test_report_shuffles_each_input_by_bin_once(warehouse, plan_of):
    plan = plan_of(warehouse.with_status(warehouse.slotted_bins))
    assert len(re.findall(r"Exchange hashpartitioning\(bin#\d+, \d+\)", plan)) == 5
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)


def test_audit_lines_are_filtered_by_campaign_before_timestamp_parsing(
    warehouse, plan_of
):
    above_join, below_join = plan_of(warehouse.counts).split("LeftSemi")
    assert (
        "min_by" in above_join
        and "min_by" not in below_join
        and "RLIKE" not in below_join
    )


def test_boundary_filter_keeps_two_groups_per_block(spark):
    blocks_df = spark.range(1000).selectExpr(
        "id div 100 as _block", "nullif(id div 3, 0) as key"
    )
    groups_df = ordering._filter_boundary_groups(blocks_df, ["key"]).distinct()
    assert (
        groups_df.count() == 20
        and groups_df.filter("key is null or key = 33").count() == 3
    )


def test_selection_uses_top_k_without_single_partition_shuffle(warehouse, plan_of):
    plan = plan_of(
        planning.plan_tasks(warehouse.pending(warehouse.own_group), DEFAULT_CONFIG)
    )
    assert "TakeOrderedAndProject(limit=700" in plan
    assert "Exchange SinglePartition" not in plan


def test_per_group_selection_applies_limit_before_shuffle(warehouse, plan_of):
    selected_df = planning.select_bins(
        warehouse.pending(warehouse.all_groups), 700, ["group_name"]
    )
    assert re.search(r"WindowGroupLimit .* 700, Partial", plan_of(selected_df))


def test_csv_document_is_split_once_without_shuffle(warehouse, plan_of):
    plan = plan_of(csv_documents.stock_lines(warehouse.feeds["csv_exports"], "ASRS-1"))
    assert plan.count("regexp_extract_all(body") == 1
    assert "Exchange" not in plan


def test_page_json_is_parsed_once(warehouse, plan_of):
    assert (
        plan_of(pages.extract_page_metadata(warehouse.feeds["api_pages"])).count(
            "from_json"
        )
        == 1
    )
