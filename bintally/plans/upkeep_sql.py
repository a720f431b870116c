"""DuckDB SQL for the expected results of running ``upkeep`` on a new folder."""

from bintally.plans.loads_sql import (
    FETCHED_MOVEMENTS_SQL,
    FETCHED_RECORDS_SQL,
    FETCHED_TRANSACTIONS_SQL,
)
from bintally.plans.reports_sql import STATUS_REPORT_SQL
from bintally.plans.warehouse_sql import (
    IS_AT_SITE,
    IS_STOW,
    LAST_MOVEMENTS_SQL,
    LAST_STOWS_SQL,
    PREVIOUS_RUN,
    RUN_TIME,
    local_date_sql,
    total,
)

MERGED_LOG_TOTALS_SQL = f"""
SELECT {local_date_sql("ts")} AS txn_date, count(*) AS txn_count,
    count(*) FILTER (added) AS added_count, {total("quantity")} AS total_quantity
FROM (
    SELECT DISTINCT txn_id, ts, quantity, false AS added FROM inventory_txns
    UNION ALL
    SELECT txn_id, ts, quantity, true FROM ({FETCHED_MOVEMENTS_SQL})
    WHERE txn_id IS NOT NULL AND txn_id NOT IN (SELECT txn_id FROM inventory_txns)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY fetch_id, seq) = 1
) GROUP BY 1
"""

MERGED_CONTAINERS_SQL = f"""
WITH stored AS (SELECT bin, bin_descriptor.name AS bin_type, parent_name FROM containers),
fetched AS (
    SELECT item ->> 'name' AS bin, item ->> '$.descriptor.name' AS bin_type,
        item ->> 'parentName' AS parent_name
    FROM ({FETCHED_RECORDS_SQL}) WHERE endpoint = 'containers' AND bin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bin ORDER BY fetch_id DESC, seq DESC) = 1
), changed AS (SELECT * FROM fetched EXCEPT SELECT * FROM stored)
SELECT *, if(bin IN (SELECT bin FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored WHERE bin NOT IN (SELECT bin FROM changed)
"""

MERGED_STOW_TIMES_SQL = f"""
WITH moves AS (
    SELECT item ->> 'type' AS txn_type, item ->> 'parentContainer' AS parent_name,
        item ->> 'containerName' AS bin, ts
    FROM ({FETCHED_TRANSACTIONS_SQL}) WHERE endpoint = 'containerTransactions'
)
SELECT bin, stow_ts AS previous_ts, greatest(stow_ts, fetched_ts) AS stow_ts
FROM ({LAST_STOWS_SQL})
FULL JOIN (SELECT bin, max(ts) AS fetched_ts FROM moves WHERE {IS_STOW} GROUP BY bin) USING (bin)
"""

STATUS_HISTORY_SQL = f"""
WITH observed AS (
    SELECT audit_id, audit_status, NULL AS fetch_id, NULL AS seq FROM audits
    UNION ALL
    SELECT item ->> 'id', item ->> 'status', fetch_id, seq FROM ({FETCHED_RECORDS_SQL})
    WHERE endpoint = 'audits' AND (item ->> 'id') IS NOT NULL
), changes AS (
    SELECT * FROM observed WINDOW w AS (PARTITION BY audit_id ORDER BY fetch_id NULLS FIRST, seq)
    QUALIFY row_number() OVER w = 1 OR audit_status IS DISTINCT FROM lag(audit_status) OVER w
)
SELECT audit_id, CAST(row_number() OVER w AS INT) AS version_no, audit_status,
    fetch_id AS from_fetch_id, lead(fetch_id) OVER w AS to_fetch_id,
    to_fetch_id IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY audit_id ORDER BY fetch_id NULLS FIRST, seq)
"""

FIRST_ACTIVITY_LOAD_SQL = f"""
SELECT *, 1 AS changed_in_load
FROM ({LAST_MOVEMENTS_SQL}) FULL JOIN ({LAST_STOWS_SQL}) USING (bin)
WHERE coalesce(last_movement_ts, stow_ts) IS NOT NULL
"""

EARLIER_REPORT_SQL = f"""
WITH inventory AS (
    SELECT * FROM past_inventory WHERE exported_at = (SELECT max(exported_at) FROM past_inventory)
),
container_txns AS (SELECT * FROM container_txns WHERE landed_at <= {PREVIOUS_RUN}),
inventory_txns AS (SELECT * FROM inventory_txns WHERE landed_at <= {PREVIOUS_RUN}),
audits AS (SELECT * FROM audits WHERE created_ts <= {PREVIOUS_RUN})
{STATUS_REPORT_SQL}
"""

REPORT_CHANGES_SQL = f"""
SELECT new.*,
    (new.line_count, new.total_pieces) <> (old.line_count, old.total_pieces) AS stock_changed,
    new.last_activity_date IS DISTINCT FROM old.last_activity_date AS activity_changed,
    (new.cycle1_date, new.cycle1_audit, new.cycle2_date, new.cycle2_audit) IS DISTINCT FROM
        (old.cycle1_date, old.cycle1_audit, old.cycle2_date, old.cycle2_audit) AS cycles_changed
FROM ({STATUS_REPORT_SQL}) new JOIN ({EARLIER_REPORT_SQL}) old USING (bin)
WHERE stock_changed OR activity_changed OR cycles_changed
"""

STOCK_HISTORY_SQL = f"""
WITH lines AS (
    SELECT * FROM past_inventory WHERE exported_at < {RUN_TIME}
    UNION ALL BY NAME SELECT {RUN_TIME} AS exported_at, * FROM inventory
), exports AS (
    SELECT exported_at, row_number() OVER w AS export_no, lead(exported_at) OVER w AS next_at
    FROM (SELECT exported_at FROM lines UNION SELECT {RUN_TIME}) WINDOW w AS (ORDER BY exported_at)
), held AS (
    SELECT bin, item_code, exported_at, {total("quantity")} AS quantity FROM lines
    WHERE {IS_AT_SITE} AND bin IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, export_no - row_number() OVER (
        PARTITION BY bin, item_code, quantity ORDER BY export_no) AS island
    FROM held JOIN exports USING (exported_at)
)
SELECT bin, item_code, min(exported_at) AS valid_from,
    last(next_at ORDER BY export_no) AS valid_to, quantity
FROM islands GROUP BY bin, item_code, quantity, island
"""
