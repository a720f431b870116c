"""DuckDB SQL equivalents of the ``tasks`` jobs."""

from bintally.plans.reports_sql import STOCK_REPORT_SQL
from bintally.plans.warehouse_sql import (
    ALL_STOCK_BINS_SQL,
    BIN_ACTIVITY_SQL,
    GROUP_BINS_SQL,
    GROUP_TYPES_SQL,
    LAST_MOVEMENTS_SQL,
    NUMBERED_COUNTS_SQL,
    PRIORITY_ORDER,
    RUN_STAMP,
    STOCK_BINS_SQL,
    RANDOM_SORT_KEY,
    TIER,
    local_date_sql,
)

COUNT_QUEUE_SQL = f"""
SELECT group_name, bin, tier, last_activity_date,
    row_number() OVER (PARTITION BY group_name ORDER BY {PRIORITY_ORDER}) AS priority_rank
FROM ({GROUP_BINS_SQL}) JOIN ({BIN_ACTIVITY_SQL}) USING (bin) WHERE tier IS NOT NULL
"""

GROUP_QUEUE_SQL = f"""
SELECT * EXCLUDE (group_name) FROM ({COUNT_QUEUE_SQL}) WHERE group_name = '書籍'
"""

SELECTED_BINS_SQL = f"SELECT * FROM ({GROUP_QUEUE_SQL}) WHERE priority_rank <= 700"

NEXT_TASKS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY task_name ORDER BY {RANDOM_SORT_KEY}) AS INT) AS task_position
FROM (
    SELECT *, printf('Audit_{RUN_STAMP}_%02d', ntile(13) OVER (ORDER BY {RANDOM_SORT_KEY})) AS task_name
    FROM ({SELECTED_BINS_SQL})
)
"""

TASK_PAYLOADS_SQL = f"""
SELECT task_name, CAST(count(*) AS INT) AS bin_count, CAST(to_json({{
    name: task_name, separateEmpty: false,
    containers: list({{name: bin}} ORDER BY task_position), type: 'CONTAINER'
}}) AS VARCHAR) AS payload
FROM ({NEXT_TASKS_SQL}) GROUP BY task_name
"""

ALL_SITES_TASKS_SQL = f"""
WITH stows AS (
    SELECT bin, parent_name AS site, max(ts) AS stow_ts
    FROM container_txns WHERE txn_type = 'MOVE' GROUP BY ALL
), dates AS (
    SELECT bin, max(count_ts) FILTER (cycle_no = 1) AS cycle1_date,
        max(count_ts) FILTER (cycle_no = 2) AS cycle2_date
    FROM ({NUMBERED_COUNTS_SQL}) GROUP BY bin
), bins AS (
    SELECT site, group_name, bin, {TIER} AS tier,
        {local_date_sql("greatest(last_movement_ts, stow_ts)")} AS last_activity_date
    FROM ({ALL_STOCK_BINS_SQL}) JOIN ({GROUP_TYPES_SQL}) USING (bin_type)
    LEFT JOIN stows USING (bin, site) LEFT JOIN dates USING (bin)
    LEFT JOIN ({LAST_MOVEMENTS_SQL}) USING (bin)
), selected AS (
    SELECT site, group_name, bin, tier,
        row_number() OVER (PARTITION BY site, group_name ORDER BY {PRIORITY_ORDER}) AS priority_rank
    FROM bins WHERE tier IS NOT NULL AND site IN ('ASRS-1', 'ASRS-2', 'ASRS-3')
    QUALIFY priority_rank <= 700
)
SELECT *, printf(
    'Audit_{RUN_STAMP}_%02d', ntile(13) OVER (PARTITION BY site, group_name ORDER BY {RANDOM_SORT_KEY})
) AS task_name
FROM selected
"""

SELECTION_REASONS_SQL = f"""
SELECT bin, bin_descriptor.name AS bin_type, parent_name, CASE
        WHEN priority_rank <= 700 THEN 'selected' WHEN priority_rank > 700 THEN 'waiting'
        WHEN bin IN (SELECT bin FROM ({GROUP_BINS_SQL}) WHERE group_name = '書籍') THEN 'done'
        WHEN bin IN (SELECT bin FROM ({STOCK_BINS_SQL})) THEN 'other_group'
        WHEN parent_name = 'ASRS-1' THEN 'order_bin' ELSE 'elsewhere'
    END AS reason, priority_rank
FROM containers LEFT JOIN ({GROUP_QUEUE_SQL}) USING (bin)
"""

RANDOM_TIES_SQL = f"""
SELECT row_number() OVER (ORDER BY tier, last_activity_date NULLS LAST, {RANDOM_SORT_KEY}) AS priority_rank,
    bin, tier, last_activity_date,
    count(*) OVER (PARTITION BY tier, last_activity_date) AS tied_bins
FROM ({GROUP_QUEUE_SQL}) ORDER BY 1 LIMIT 700
"""

BALANCED_TASKS_SQL = f"""
SELECT *, CAST(sum(workload) OVER (PARTITION BY task_no) AS BIGINT) AS task_workload
FROM (
    SELECT bin, greatest(line_count, 1) AS workload, CAST(
        list_concat(range(1, 14), range(13, 0, -1))[
            1 + (row_number() OVER (ORDER BY workload DESC, bin) - 1) % 26
        ] AS INT) AS task_no
    FROM ({SELECTED_BINS_SQL}) JOIN ({STOCK_REPORT_SQL}) USING (bin)
)
"""

CAMPAIGN_SCHEDULE_SQL = f"""
WITH RECURSIVE queue AS (
    SELECT bin, tier, last_activity_date, 1 AS run_no, priority_rank AS run_rank,
        (SELECT max(cycles) FROM ({GROUP_TYPES_SQL}) WHERE group_name = '書籍') AS cycles
    FROM ({GROUP_QUEUE_SQL})
    UNION ALL
    SELECT bin, tier, last_activity_date, run_no + 1,
        row_number() OVER (ORDER BY {PRIORITY_ORDER}), cycles
    FROM (SELECT * REPLACE (if(run_rank <= 700, tier + 1, tier) AS tier) FROM queue)
    WHERE tier < cycles
)
SELECT bin, tier + 1 AS cycle_no, run_no, CAST(run_rank AS INT) AS run_rank
FROM queue WHERE run_rank <= 700
"""
