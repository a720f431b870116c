"""DuckDB reference SQL for the ``reports`` jobs."""

from bintally.plans.warehouse_sql import (
    IS_AT_SITE,
    BIN_ACTIVITY_SQL,
    BIN_CYCLES_SQL,
    LAST_STOWS_SQL,
    SLOTTED_BINS_SQL,
    STOCK_PER_BIN_SQL,
)

BIN_LIST_SQL = f"""
SELECT bin, bin_type, slot_count, timezone('Asia/Tokyo', stow_ts) AS stow_ts
FROM ({SLOTTED_BINS_SQL}) LEFT JOIN ({LAST_STOWS_SQL}) USING (bin)
"""

STOCK_REPORT_SQL = f"""
SELECT bin, bin_type, slot_count, coalesce(line_count, 0) AS line_count,
    CAST(trunc(coalesce(quantity, 0)) AS BIGINT) AS total_pieces
FROM ({SLOTTED_BINS_SQL}) LEFT JOIN ({STOCK_PER_BIN_SQL}) USING (bin)
"""

ACTIVITY_REPORT_SQL = f"""
SELECT report.*, last_activity_date
FROM ({STOCK_REPORT_SQL}) report JOIN ({BIN_ACTIVITY_SQL}) USING (bin)
"""

STATUS_REPORT_SQL = f"""
SELECT report.*, cycle1_date, cycle1_audit, cycle2_date, cycle2_audit
FROM ({ACTIVITY_REPORT_SQL}) report JOIN ({BIN_CYCLES_SQL}) USING (bin)
"""

_STOCK_LINE_COLUMNS = """site, nullif(bin, '') AS bin, slot_no, nullif(item_code, '') AS item_code,
    nullif(owner_code, '') AS owner_code, nullif(lot_number, '') AS lot_number, quantity"""

INVENTORY_SNAPSHOT_SQL = f"""
SELECT 'baseline' AS snapshot_kind,
    strftime(timezone('Asia/Tokyo', exported_at), '%Y%m%d_%H%M%S') AS stamp,
    {_STOCK_LINE_COLUMNS}, 'Initial' AS line_status
FROM past_inventory WHERE {IS_AT_SITE} AND exported_at = (SELECT min(exported_at) FROM past_inventory)
UNION ALL
SELECT 'current', NULL, {_STOCK_LINE_COLUMNS}, NULL FROM inventory WHERE {IS_AT_SITE}
"""
