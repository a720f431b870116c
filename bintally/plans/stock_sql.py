"""DuckDB SQL equivalents of the ``stock`` jobs."""

from bintally.plans.warehouse_sql import (
    IS_AT_SITE,
    MOVEMENTS_SQL,
    SLOTTED_BINS_SQL,
    STOCK_BINS_SQL,
    total,
)

_EARLIEST_EXPORT_TS = "(SELECT min(exported_at) FROM past_inventory)"

BASELINE_DRIFT_SQL = f"""
WITH lines AS (
    SELECT *, exported_at IS NULL AS is_current FROM (
        SELECT * FROM past_inventory WHERE exported_at = {_EARLIEST_EXPORT_TS}
        UNION ALL BY NAME SELECT * FROM inventory
    ) WHERE {IS_AT_SITE} AND bin IS NOT NULL
), changed AS (
    SELECT bin FROM lines GROUP BY bin, item_code HAVING sum(if(is_current, 1, -1) * quantity) <> 0
)
SELECT bin, count(*) FILTER (NOT is_current) AS baseline_lines,
    count(*) FILTER (is_current) AS current_lines,
    {total("quantity", "NOT is_current")} AS baseline_qty,
    {total("quantity", "is_current")} AS current_qty,
    CASE WHEN baseline_lines = 0 THEN 'stowed' WHEN current_lines = 0 THEN 'unloaded'
        WHEN bin IN (SELECT bin FROM changed) THEN 'changed' ELSE 'same' END AS drift
FROM lines GROUP BY bin
"""

STOCK_ROLL_FORWARD_SQL = f"""
WITH since AS (SELECT * FROM ({MOVEMENTS_SQL}) WHERE ts > {_EARLIEST_EXPORT_TS}), entries AS (
    SELECT 'opening' AS kind, bin, item_code, quantity
    FROM past_inventory WHERE exported_at = {_EARLIEST_EXPORT_TS}
    UNION ALL SELECT 'in', dst_bin, item_code, quantity FROM since
    UNION ALL SELECT 'out', src_bin, item_code, quantity FROM since
    UNION ALL SELECT 'closing', bin, item_code, quantity FROM inventory
)
SELECT bin, item_code, {total("quantity", "kind = 'opening'")} AS opening_qty,
    {total("quantity", "kind = 'in'")} AS in_qty, {total("quantity", "kind = 'out'")} AS out_qty,
    {total("quantity", "kind = 'closing'")} AS closing_qty,
    CAST(closing_qty - opening_qty - in_qty + out_qty AS DECIMAL(28,3)) AS unexplained_qty
FROM entries JOIN ({STOCK_BINS_SQL}) USING (bin) WHERE item_code IS NOT NULL GROUP BY bin, item_code
"""

SLOT_OCCUPANCY_SQL = f"""
WITH bins AS ({SLOTTED_BINS_SQL}), slots AS (
    SELECT bin, coalesce(slot_no BETWEEN 1 AND slot_count, false) AS placed, count(*) AS lines,
        count(DISTINCT item_code) AS items
    FROM inventory JOIN bins USING (bin) WHERE {IS_AT_SITE} GROUP BY bin, slot_no, slot_count
)
SELECT bin, slot_count, count(*) FILTER (placed) AS used_slots,
    count(*) FILTER (placed AND items > 1) AS mixed_slots,
    CAST(coalesce(sum(lines) FILTER (NOT placed), 0) AS BIGINT) AS stray_lines,
    CASE WHEN slot_count > 0 THEN used_slots / slot_count END AS fill_share
FROM bins LEFT JOIN slots USING (bin) GROUP BY bin, slot_count
"""

BIN_STAYS_SQL = """
WITH moves AS (
    SELECT *, row_number() OVER (PARTITION BY bin ORDER BY ts, txn_id) AS move_no,
        move_no - row_number() OVER (PARTITION BY bin, parent_name ORDER BY ts, txn_id) AS island
    FROM (SELECT DISTINCT * FROM container_txns)
    WHERE txn_type = 'MOVE' AND bin IS NOT NULL AND ts IS NOT NULL
)
SELECT bin, CAST(row_number() OVER w AS INT) AS stay_no, parent_name, min(ts) AS from_ts,
    lead(min(ts)) OVER w AS to_ts, count(*) AS move_count
FROM moves GROUP BY bin, parent_name, island WINDOW w AS (PARTITION BY bin ORDER BY min(move_no))
"""

ROOT_LOCATIONS_SQL = """
WITH RECURSIVE rooted AS (
    SELECT bin, bin AS root_bin, parent_name AS root_place, 0 AS nesting_depth FROM containers
    WHERE parent_name IS NULL OR parent_name NOT IN (SELECT bin FROM containers)
    UNION ALL
    SELECT containers.bin, root_bin, root_place, nesting_depth + 1
    FROM containers JOIN rooted ON parent_name = rooted.bin
)
SELECT bin, root_bin, root_place, nesting_depth, root_bin IS NULL AS in_loop
FROM containers LEFT JOIN rooted USING (bin)
"""
