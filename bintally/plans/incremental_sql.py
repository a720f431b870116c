"""DuckDB reference SQL for the ``incremental`` job after all pages are applied."""

from bintally.plans.loads_sql import FETCHED_MOVEMENTS_SQL, FETCHED_RECORDS_SQL
from bintally.plans.reports_sql import STATUS_REPORT_SQL
from bintally.plans.tasks_sql import SELECTED_BINS_SQL
from bintally.plans.upkeep_sql import MERGED_CONTAINERS_SQL, MERGED_STOW_TIMES_SQL
from bintally.plans.warehouse_sql import parse_timestamp_sql

REPORT_AFTER_FETCHES_SQL = f"""
WITH containers AS (
    SELECT bin, {{name: bin_type}} AS bin_descriptor, parent_name FROM ({MERGED_CONTAINERS_SQL})
), container_txns AS (
    SELECT 'MOVE' AS txn_type, bin, 'ASRS-1' AS parent_name, stow_ts AS ts
    FROM ({MERGED_STOW_TIMES_SQL})
), inventory_txns AS (
    SELECT * FROM (SELECT * FROM inventory_txns UNION ALL BY NAME FROM ({FETCHED_MOVEMENTS_SQL}))
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY fetch_id NULLS FIRST, seq) = 1
), audits AS (
    SELECT * FROM (
        SELECT *, NULL AS fetch_id, NULL AS seq FROM audits
        UNION ALL
        SELECT item ->> 'id', item ->> 'name', item ->> 'status', item ->> 'type',
            {parse_timestamp_sql("(item ->> 'createTime')")}, fetch_id, seq
        FROM ({FETCHED_RECORDS_SQL}) WHERE endpoint = 'audits'
    ) WHERE audit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY fetch_id DESC, seq DESC) = 1
)
SELECT report.*, priority_rank
FROM ({STATUS_REPORT_SQL}) report LEFT JOIN ({SELECTED_BINS_SQL}) USING (bin)
"""
