"""DuckDB reference SQL for the exact results of the ``handling`` jobs."""

from bintally.plans.warehouse_sql import (
    IS_MOVEMENT,
    IS_TRANSFER,
    STOCK_BINS_SQL,
    TOUCHES_SQL,
    local_date_sql,
)

VELOCITY_CLASSES_SQL = f"""
SELECT bin, touch_count, row_number() OVER w AS velocity_rank,
    CAST(sum(touch_count) OVER w - touch_count AS BIGINT) AS touches_before,
    CASE WHEN touch_count = 0 THEN 'C' WHEN touches_before < 0.8 * sum(touch_count) OVER () THEN 'A'
        WHEN touches_before < 0.95 * sum(touch_count) OVER () THEN 'B' ELSE 'C'
    END AS velocity_class
FROM (
    SELECT bin, count(txn_id) AS touch_count
    FROM ({STOCK_BINS_SQL}) LEFT JOIN ({TOUCHES_SQL}) USING (bin) GROUP BY bin
) WINDOW w AS (ORDER BY touch_count DESC, bin)
"""

TRANSFER_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT src_bin AS bin, dst_bin AS other FROM inventory_txns WHERE {IS_TRANSFER}
    UNION SELECT dst_bin, src_bin FROM inventory_txns WHERE {IS_TRANSFER}
), reached AS (
    SELECT bin, bin AS origin FROM links
    UNION SELECT other, origin FROM reached JOIN links USING (bin) WHERE origin < other
)
SELECT bin, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, neighbour_count
FROM (SELECT bin, min(origin) AS cluster_id FROM reached GROUP BY bin)
JOIN (SELECT bin, count(*) AS neighbour_count FROM links GROUP BY bin) USING (bin)
"""

CONTAINER_LOADS_SQL = f"""
SELECT bin, count(*) AS load
FROM (
    SELECT unnest(list_distinct([src_bin, dst_bin])) AS bin FROM inventory_txns WHERE {IS_MOVEMENT}
) GROUP BY bin
"""

EXACT_ACTIVE_BINS_SQL = f"""
SELECT CAST(date_trunc('month', {local_date_sql("ts")}) AS DATE) AS month_start, txn_type,
    count(DISTINCT bin) AS active_bins
FROM ({TOUCHES_SQL}) WHERE ts IS NOT NULL GROUP BY CUBE (month_start, txn_type)
"""

IDLE_GAPS_SQL = f"""
SELECT bin_type,
    (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY bin ORDER BY ts)) / 3600000000 AS hours
FROM ({TOUCHES_SQL}) JOIN ({STOCK_BINS_SQL}) USING (bin)
WHERE ts IS NOT NULL QUALIFY hours IS NOT NULL
"""
