"""Check that every job expressible in SQL exactly matches its reference query."""

from __future__ import annotations

import pytest

from bintally.errors import CampaignError
from bintally.plans import (
    campaign_sql,
    checks_sql,
    findings_sql,
    handling_sql,
    incremental_sql,
    loads_sql,
    progress_sql,
    reports_sql,
    steps_sql,
    stock_sql,
    tasks_sql,
    timeline_sql,
    upkeep_sql,
    warehouse_sql,
)
from bintally.plans.catalog import JOBS
from tests.support import assert_matches_sql, get_sample_data_dir, write_feeds

JOB_SQL = {
    "campaign_first_run": campaign_sql.FIRST_RUN_TASKS_SQL,
    "campaign_incremental_run": incremental_sql.REPORT_AFTER_FETCHES_SQL,
    "bin_timeline": timeline_sql.BIN_TIMELINE_SQL,
    "selected_bin_timelines": timeline_sql.SELECTED_BIN_TIMELINES_SQL,
    "campaign_count_statement": findings_sql.COUNT_STATEMENT_SQL,
    "inventory_snapshot": reports_sql.INVENTORY_SNAPSHOT_SQL,
    "bin_list": reports_sql.BIN_LIST_SQL,
    "stock_report": reports_sql.STOCK_REPORT_SQL,
    "activity_report": reports_sql.ACTIVITY_REPORT_SQL,
    "status_report": reports_sql.STATUS_REPORT_SQL,
    "next_tasks": tasks_sql.NEXT_TASKS_SQL,
    "next_tasks_from_report": tasks_sql.NEXT_TASKS_SQL,
    "selection_reasons": tasks_sql.SELECTION_REASONS_SQL,
    "publish_tasks": tasks_sql.TASK_PAYLOADS_SQL,
    "count_queue": tasks_sql.COUNT_QUEUE_SQL,
    "next_tasks_all_sites": tasks_sql.ALL_SITES_TASKS_SQL,
    "select_bins_random_ties": tasks_sql.RANDOM_TIES_SQL,
    "workload_balanced_tasks": tasks_sql.BALANCED_TASKS_SQL,
    "campaign_schedule": tasks_sql.CAMPAIGN_SCHEDULE_SQL,
    "paged_fetch_check": loads_sql.FETCH_VALIDATION_SQL,
    "load_movement_pages": loads_sql.FETCHED_MOVEMENTS_SQL,
    "load_descriptor_pages": loads_sql.FETCHED_DESCRIPTORS_SQL,
    "merge_movement_log": upkeep_sql.MERGED_LOG_TOTALS_SQL,
    "merge_containers": upkeep_sql.MERGED_CONTAINERS_SQL,
    "merge_stow_times": upkeep_sql.MERGED_STOW_TIMES_SQL,
    "merge_audit_statuses": upkeep_sql.STATUS_HISTORY_SQL,
    "merge_activity_state": upkeep_sql.FIRST_ACTIVITY_LOAD_SQL,
    "refresh_status_report": upkeep_sql.REPORT_CHANGES_SQL,
    "merge_stock_history": upkeep_sql.STOCK_HISTORY_SQL,
    "ongoing_audits": checks_sql.ONGOING_AUDITS_SQL,
    "input_checks": checks_sql.INPUT_CHECKS_SQL,
    "bins_without_activity": checks_sql.BINS_WITHOUT_ACTIVITY_SQL,
    "selection_shortfall": checks_sql.SELECTION_SHORTFALL_SQL,
    "group_config_check": checks_sql.GROUP_CONFIG_SQL,
    "ungrouped_bins": checks_sql.UNGROUPED_BINS_SQL,
    "orphan_stock": checks_sql.ORPHAN_STOCK_SQL,
    "location_mismatches": checks_sql.LOCATION_MISMATCHES_SQL,
    "audit_link_check": checks_sql.AUDIT_LINK_PROBLEMS_SQL,
    "uploaded_run_check": checks_sql.UPLOADED_RUNS_SQL,
    "cancelled_count_backlog": checks_sql.CANCELLED_BACKLOG_SQL,
    "double_booked_bins": checks_sql.DOUBLE_BOOKED_BINS_SQL,
    "campaign_progress": progress_sql.CAMPAIGN_PROGRESS_SQL,
    "campaign_burndown": progress_sql.CAMPAIGN_BURNDOWN_SQL,
    "item_count_coverage": progress_sql.ITEM_COVERAGE_SQL,
    "idle_stock_bands": progress_sql.IDLE_BANDS_SQL,
    "spot_check_sample": progress_sql.SPOT_CHECK_SAMPLE_SQL,
    "campaign_audit_lines": warehouse_sql.TYPED_LINES_SQL,
    "audit_history": findings_sql.AUDIT_HISTORY_SQL,
    "audit_accuracy": findings_sql.AUDIT_ACCURACY_SQL,
    "recount_funnel": findings_sql.RECOUNT_FUNNEL_SQL,
    "cycle_comparison": findings_sql.CYCLE_COMPARISON_SQL,
    "item_shrinkage_top": findings_sql.ITEM_SHRINKAGE_SQL,
    "offsetting_variances": findings_sql.OFFSETTING_VARIANCES_SQL,
    "shortage_trace": findings_sql.SHORTAGE_TRACE_SQL,
    "last_movement_before_count": findings_sql.LAST_MOVEMENT_BEFORE_COUNT_SQL,
    "movements_between_counts": findings_sql.MOVEMENTS_BETWEEN_COUNTS_SQL,
    "baseline_drift": stock_sql.BASELINE_DRIFT_SQL,
    "stock_roll_forward": stock_sql.STOCK_ROLL_FORWARD_SQL,
    "slot_occupancy": stock_sql.SLOT_OCCUPANCY_SQL,
    "bin_stays": stock_sql.BIN_STAYS_SQL,
    "container_root_location": stock_sql.ROOT_LOCATIONS_SQL,
    "bin_velocity_classes": handling_sql.VELOCITY_CLASSES_SQL,
    "transfer_clusters": handling_sql.TRANSFER_CLUSTERS_SQL,
}

STEP_SQL = {
    "flatten_containers": steps_sql.FLAT_CONTAINERS_SQL,
    "site_containers": steps_sql.SITE_CONTAINERS_SQL,
    "exclude_order_bins": warehouse_sql.STOCK_BINS_SQL,
    "attach_slot_count": warehouse_sql.SLOTTED_BINS_SQL,
    "site_inventory": steps_sql.SITE_INVENTORY_SQL,
    "stock_per_bin": warehouse_sql.STOCK_PER_BIN_SQL,
    "attach_stock": steps_sql.STOCKED_BINS_SQL,
    "stow_moves": steps_sql.STOW_MOVES_SQL,
    "last_stow_per_bin": warehouse_sql.LAST_STOWS_SQL,
    "attach_stow_time": steps_sql.STOWED_BINS_SQL,
    "stock_movements": steps_sql.MOVEMENT_ROWS_SQL,
    "bin_touches": steps_sql.TOUCH_ROWS_SQL,
    "last_movement_per_bin": warehouse_sql.LAST_MOVEMENTS_SQL,
    "attach_last_movement": warehouse_sql.BIN_ACTIVITY_SQL,
    "campaign_audits": warehouse_sql.CAMPAIGN_AUDITS_SQL,
    "counted_audits": warehouse_sql.COUNTED_AUDITS_SQL,
    "lines_of_audits": warehouse_sql.CAMPAIGN_LINES_SQL,
    "audits_per_bin": warehouse_sql.COUNTS_SQL,
    "number_audits": warehouse_sql.NUMBERED_COUNTS_SQL,
    "attach_cycles": warehouse_sql.BIN_CYCLES_SQL,
    "bins_in_group": steps_sql.CONFIGURED_GROUP_BINS_SQL,
    "pending_bins": steps_sql.PENDING_BINS_SQL,
    "prioritise_bins": tasks_sql.GROUP_QUEUE_SQL,
    "select_bins": tasks_sql.SELECTED_BINS_SQL,
    "shuffle_bins": steps_sql.SHUFFLED_BINS_SQL,
    "split_into_tasks": steps_sql.SPLIT_BINS_SQL,
    "nest_task_bins": steps_sql.TASK_CONTAINERS_SQL,
}

JOBS_REQUIRING_INPUT = (
    "campaign_first_run",
    "campaign_incremental_run",
    "bin_list",
    "activity_report",
)


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_on_sample_data(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, JOB_SQL[name])


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_on_edge_case_data(spark, like_a_cluster, awkward_data, name):
    assert_matches_sql(JOBS[name](spark, awkward_data), awkward_data, JOB_SQL[name])


@pytest.mark.parametrize("name", STEP_SQL)
def test_step_on_edge_case_data(spark, awkward_data, name):
    assert_matches_sql(JOBS[name](spark, awkward_data), awkward_data, STEP_SQL[name])


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_on_empty_feeds(spark, tmp_path, name):
    data_dir = write_feeds(tmp_path)
    if name in JOBS_REQUIRING_INPUT:
        with pytest.raises(CampaignError):
            JOBS[name](spark, data_dir)
    else:
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, JOB_SQL[name])
