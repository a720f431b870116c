"""DuckDB SQL equivalents of the ``steps`` jobs not already covered by other modules."""

from bintally.plans.reports_sql import STOCK_REPORT_SQL
from bintally.plans.tasks_sql import GROUP_QUEUE_SQL, NEXT_TASKS_SQL, SELECTED_BINS_SQL
from bintally.plans.warehouse_sql import (
    IS_AT_SITE,
    GROUP_BINS_SQL,
    IS_MOVEMENT,
    IS_STOW,
    LAST_STOWS_SQL,
    STOCK_BINS_SQL,
    RANDOM_SORT_KEY,
)

FLAT_CONTAINERS_SQL = (
    "SELECT bin, bin_descriptor.name AS bin_type, parent_name FROM containers"
)

SITE_CONTAINERS_SQL = f"{FLAT_CONTAINERS_SQL} WHERE parent_name = 'ASRS-1'"

SITE_INVENTORY_SQL = f"SELECT * FROM inventory WHERE {IS_AT_SITE}"

STOCKED_BINS_SQL = f"SELECT * EXCLUDE (slot_count) FROM ({STOCK_REPORT_SQL})"

STOW_MOVES_SQL = f"SELECT * FROM container_txns WHERE {IS_STOW}"

STOWED_BINS_SQL = (
    f"SELECT * FROM ({STOCK_BINS_SQL}) LEFT JOIN ({LAST_STOWS_SQL}) USING (bin)"
)

MOVEMENT_ROWS_SQL = f"SELECT * FROM inventory_txns WHERE {IS_MOVEMENT}"

TOUCH_ROWS_SQL = f"""
SELECT unnest(list_distinct([src_bin, dst_bin])) AS bin, txn_id, txn_type, ts
FROM ({MOVEMENT_ROWS_SQL})
"""

CONFIGURED_GROUP_BINS_SQL = f"""
SELECT group_name, bin, bin_type, cycles FROM ({GROUP_BINS_SQL}) WHERE group_name = '書籍'
"""

PENDING_BINS_SQL = f"SELECT bin, tier, last_activity_date FROM ({GROUP_QUEUE_SQL})"

SHUFFLED_BINS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY {RANDOM_SORT_KEY}) AS INT) AS position FROM ({SELECTED_BINS_SQL})
"""

SPLIT_BINS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY task_no ORDER BY position) AS INT) AS task_position
FROM (
    SELECT *, CAST(ntile(13) OVER (ORDER BY position) AS INT) AS task_no FROM ({SHUFFLED_BINS_SQL})
)
"""

TASK_CONTAINERS_SQL = f"""
SELECT task_name, CAST(to_json(list({{name: bin}} ORDER BY task_position)) AS VARCHAR) AS containers
FROM ({NEXT_TASKS_SQL}) GROUP BY task_name
"""
