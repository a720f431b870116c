"""DuckDB reference queries for the jobs in ``checks``."""

from bintally.plans.reports_sql import ACTIVITY_REPORT_SQL, STOCK_REPORT_SQL
from bintally.plans.warehouse_sql import (
    ALL_STOCK_BINS_SQL,
    CAMPAIGN_AUDITS_SQL,
    COUNTED_AUDITS_SQL,
    COUNTS_SQL,
    GROUP_BINS_SQL,
    GROUP_TYPES_SQL,
    IS_ONGOING,
    MOVEMENTS_SQL,
    ORDER_TYPE_NAMES_SQL,
    STOCK_BINS_SQL,
    STOCK_PER_BIN_SQL,
    normalize_sql,
)

_BIN_COUNT = (
    "(SELECT count(DISTINCT bin) FROM audit_lines l WHERE l.audit_name = a.audit_name)"
)

INPUT_CHECKS_SQL = f"""
WITH sites AS (SELECT unnest(['ASRS-1', 'ASRS-2', 'ASRS-3', 'ASRS-4']) AS site)
SELECT *, row_count > 0 AS passed FROM (
    SELECT site, 'containers' AS check_name,
        (SELECT count(*) FROM containers WHERE parent_name = site) AS row_count
    FROM sites
    UNION ALL SELECT site, 'stock_bins',
        (SELECT count(*) FROM ({ALL_STOCK_BINS_SQL}) b WHERE b.site = sites.site)
    FROM sites
    UNION ALL SELECT site, 'movements', (SELECT count(*) FROM ({MOVEMENTS_SQL})) FROM sites
)
"""

ONGOING_AUDITS_SQL = f"""
SELECT audit_id, audit_name, audit_status, created_ts, {_BIN_COUNT} AS bin_count
FROM audits a WHERE {IS_ONGOING}
"""

BINS_WITHOUT_ACTIVITY_SQL = f"""
WITH mentions AS (
    SELECT bin, txn_id, 'container' FROM container_txns
    UNION SELECT unnest([src_bin, dst_bin]), txn_id, 'stock' FROM inventory_txns
)
SELECT bin, bin_type, line_count, total_pieces,
    (SELECT count(*) FROM mentions WHERE mentions.bin = report.bin) AS ignored_txns
FROM ({ACTIVITY_REPORT_SQL}) report WHERE last_activity_date IS NULL
"""

SELECTION_SHORTFALL_SQL = f"""
SELECT group_name, CAST(700 AS BIGINT) AS requested, count(tier) AS available,
    least(available, 700) AS returned, 700 - returned AS shortfall,
    CAST(least(returned, 13) AS INT) AS task_count, CAST(ceil(returned / 13) AS INT) AS largest_task
FROM (SELECT DISTINCT group_name FROM bin_groups) LEFT JOIN ({GROUP_BINS_SQL}) USING (group_name)
GROUP BY group_name
"""

GROUP_CONFIG_SQL = f"""
SELECT *, CASE
        WHEN {normalize_sql("bin_type")} IN ({ORDER_TYPE_NAMES_SQL}) THEN 'order'
        WHEN bin_type IN (SELECT type_name FROM descriptors WHERE holds_items AND NOT for_orders)
        THEN 'stock' ELSE 'unknown'
    END AS type_class,
    (SELECT count(*) FROM ({STOCK_BINS_SQL}) b WHERE b.bin_type = listed.bin_type) AS bin_count,
    CAST(count(*) OVER (PARTITION BY bin_type) AS INT) AS group_count
FROM ({GROUP_TYPES_SQL}) listed
"""

UNGROUPED_BINS_SQL = f"""
WITH listed AS (SELECT bin_type AS name FROM ({GROUP_TYPES_SQL}))
SELECT bin, bin_type, line_count, total_pieces, (
    SELECT min(name) FROM listed
    WHERE bin_type IS NOT NULL AND {normalize_sql("name")} = {normalize_sql("bin_type")}
) AS suggested_type
FROM ({STOCK_REPORT_SQL}) WHERE bin_type IS NULL OR bin_type NOT IN (SELECT name FROM listed)
"""

ORPHAN_STOCK_SQL = f"""
SELECT stock.bin, CASE
        WHEN stock.bin IS NULL THEN 'no_bin' WHEN containers.bin IS NULL THEN 'unknown'
        WHEN parent_name IS DISTINCT FROM 'ASRS-1' THEN 'elsewhere' ELSE 'order_bin'
    END AS reason, line_count, quantity
FROM ({STOCK_PER_BIN_SQL}) stock LEFT JOIN containers ON containers.bin = stock.bin
WHERE stock.bin IS NULL OR stock.bin NOT IN (SELECT bin FROM ({STOCK_BINS_SQL}))
"""

LOCATION_MISMATCHES_SQL = """
SELECT bin, parent_name AS recorded_parent, moved_to, moved_ts, txn_id
FROM containers JOIN (
    SELECT bin, parent_name AS moved_to, ts AS moved_ts, txn_id
    FROM container_txns WHERE txn_type = 'MOVE' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bin ORDER BY ts DESC, txn_id DESC) = 1
) USING (bin)
WHERE parent_name IS DISTINCT FROM moved_to
"""

AUDIT_LINK_PROBLEMS_SQL = """
SELECT audit_name, CASE WHEN audit_count = 0 THEN 'no_audit' WHEN audit_count > 1 THEN 'shared_name'
    WHEN line_count = 0 THEN 'no_lines' END AS problem, audit_count, cancelled_count, line_count
FROM (
    SELECT audit_name, count(audit_id) AS audit_count, count(line_no) AS line_count,
        count(*) FILTER (audit_status = 'CANCELLED') AS cancelled_count
    FROM (SELECT * FROM audits UNION ALL BY NAME SELECT * FROM audit_lines)
    WHERE audit_name IS NOT NULL GROUP BY audit_name
) WHERE problem IS NOT NULL
"""

UPLOADED_RUNS_SQL = f"""
WITH tasks AS (
    SELECT audit_name[7:21] AS run_stamp, TRY_CAST(audit_name[23:] AS BIGINT) AS task_no,
        bool_and(audit_status IS NOT DISTINCT FROM 'CANCELLED') AS cancelled, {_BIN_COUNT} AS bins
    FROM audits a WHERE regexp_full_match(audit_name, 'Audit_[0-9]{{8}}_[0-9]{{6}}_[0-9]{{2,6}}')
    GROUP BY audit_name
)
SELECT run_stamp, count(*) AS task_count,
    max(task_no) - count(DISTINCT task_no) FILTER (task_no > 0) AS missing_tasks,
    count(*) FILTER (cancelled) AS cancelled_tasks, min(bins) AS smallest_task,
    max(bins) AS largest_task, largest_task - smallest_task <= 1 AS balanced
FROM tasks GROUP BY run_stamp
"""

DOUBLE_BOOKED_BINS_SQL = f"""
SELECT bin, count(DISTINCT audit_name) AS open_audits, min(audit_name) AS first_audit,
    max(audit_name) AS last_audit, count(*) AS line_count
FROM audit_lines
WHERE bin IS NOT NULL AND audit_name IN (SELECT audit_name FROM audits WHERE {IS_ONGOING})
GROUP BY bin HAVING open_audits > 1
"""

CANCELLED_BACKLOG_SQL = f"""
WITH cancelled AS (
    SELECT bin, count(DISTINCT audit_id) AS cancelled_count, max(created_ts) AS cancelled_ts,
        first(audit_name ORDER BY created_ts DESC, audit_name) AS cancelled_audit
    FROM ({CAMPAIGN_AUDITS_SQL}) ANTI JOIN ({COUNTED_AUDITS_SQL}) USING (audit_name)
    JOIN audit_lines USING (audit_name) JOIN ({STOCK_BINS_SQL}) USING (bin) GROUP BY bin
)
SELECT * FROM cancelled WHERE NOT EXISTS (
    SELECT 1 FROM ({COUNTS_SQL}) c WHERE c.bin = cancelled.bin AND count_ts > cancelled_ts
)
"""
