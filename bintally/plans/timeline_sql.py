"""DuckDB SQL equivalents of the ``timeline`` jobs."""

from bintally.plans.tasks_sql import SELECTED_BINS_SQL
from bintally.plans.warehouse_sql import COUNTS_SQL, TOUCHES_SQL

BIN_TIMELINE_SQL = f"""
WITH events(bin, kind_no, event_kind, event_ts, event_id, detail) AS (
    SELECT bin, 1, 'move', ts, txn_id, parent_name
    FROM container_txns WHERE txn_type = 'MOVE' AND bin IS NOT NULL
    UNION SELECT bin, 2, 'movement', ts, txn_id, txn_type FROM ({TOUCHES_SQL})
    UNION SELECT bin, 3, 'count', count_ts, first_line_no, audit_name FROM ({COUNTS_SQL})
), numbered AS (
    SELECT *, row_number() OVER in_time AS event_no,
        count(*) FILTER (event_kind = 'move') OVER in_time AS moves_so_far
    FROM events WINDOW in_time AS (PARTITION BY bin ORDER BY event_ts NULLS LAST, kind_no, event_id)
)
SELECT bin, event_no, event_kind, event_ts, event_id, detail,
    CASE WHEN event_ts IS NOT NULL THEN
        max(detail) FILTER (event_kind = 'move') OVER (PARTITION BY bin, moves_so_far)
    END AS place
FROM numbered
"""

SELECTED_BIN_TIMELINES_SQL = f"""
SELECT events.*, priority_rank
FROM ({BIN_TIMELINE_SQL}) events JOIN ({SELECTED_BINS_SQL}) USING (bin)
"""
