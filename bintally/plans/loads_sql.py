"""DuckDB reference SQL for the API page load jobs."""

from bintally.plans.warehouse_sql import normalize_sql, parse_timestamp_sql

DEDUPLICATED_PAGES_SQL = """
SELECT fetch_id, endpoint, page_no,
    CASE WHEN json_type(page, '$.items') = 'ARRAY'
        THEN json_extract(page, '$.items[*]') END AS items,
    CASE WHEN items IS NOT NULL AND json_type(page, '$.pages') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(page ->> '$.pages' AS INT) END AS pages,
    max(pages) FILTER (page_no = 1) OVER (PARTITION BY fetch_id, endpoint) AS pages_declared,
    page_no BETWEEN 1 AND greatest(pages_declared, 1) AS needed
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM api_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, endpoint, page_no)
)
"""

FETCH_VALIDATION_SQL = f"""
SELECT fetch_id, endpoint, pages_declared,
    CAST(greatest(pages_declared, 1) - count(*) FILTER (needed) AS INT) AS pages_missing,
    CAST(count(*) FILTER (needed AND items IS NULL) AS INT) AS pages_bad,
    pages_declared IS NOT NULL AND pages_missing = 0 AND pages_bad = 0 AS complete,
    CAST(CASE WHEN complete THEN sum(len(items)) FILTER (needed) END AS BIGINT) AS record_count
FROM ({DEDUPLICATED_PAGES_SQL}) GROUP BY fetch_id, endpoint, pages_declared
"""

FETCHED_RECORDS_SQL = f"""
SELECT fetch_id, endpoint, item,
    row_number() OVER (PARTITION BY fetch_id, endpoint ORDER BY page_no, place) - 1 AS seq
FROM (
    SELECT fetch_id, endpoint, page_no, unnest(items) AS item,
        generate_subscripts(items, 1) AS place
    FROM ({DEDUPLICATED_PAGES_SQL}) JOIN ({FETCH_VALIDATION_SQL}) USING (fetch_id, endpoint)
    WHERE needed AND complete
)
"""

FETCHED_TRANSACTIONS_SQL = f"""
SELECT *, {parse_timestamp_sql("(item ->> 'insertTime')")} AS ts FROM ({FETCHED_RECORDS_SQL})
QUALIFY bool_and(ts IS NOT NULL OR (item ->> 'insertTime') IS NULL)
    OVER (PARTITION BY fetch_id, endpoint)
"""

FETCHED_MOVEMENTS_SQL = f"""
SELECT fetch_id, seq, CAST(item ->> 'id' AS BIGINT) AS txn_id, item ->> 'type' AS txn_type,
    item ->> 'sourceContainerName' AS src_bin, item ->> 'destinationContainerName' AS dst_bin,
    item ->> 'itemCode' AS item_code, CAST(item ->> 'quantity' AS DECIMAL(18,3)) AS quantity, ts
FROM ({FETCHED_TRANSACTIONS_SQL}) WHERE endpoint = 'inventoryTransactions'
"""

FETCHED_DESCRIPTORS_SQL = f"""
SELECT fetch_id, seq, item ->> 'name' AS type_name,
    coalesce(CAST(item ->> 'isUsableForOrders' AS BOOLEAN),
        NOT json_exists(item, 'isUsableForOrders')) AS for_orders,
    coalesce(CAST(item ->> 'isItemContainable' AS BOOLEAN), false) AS holds_items,
    CASE WHEN for_orders THEN 'order' WHEN holds_items THEN 'stock' ELSE 'neither' END
        AS type_class,
    coalesce(CAST(item ->> 'subDivisionLength' AS INT), 1)
        * coalesce(CAST(item ->> 'subDivisionWidth' AS INT), 1) AS slot_count,
    CASE WHEN type_name <> '' THEN {normalize_sql("type_name")} END AS match_name
FROM ({FETCHED_RECORDS_SQL}) WHERE endpoint = 'containerDescriptors'
"""
