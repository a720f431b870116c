"""DuckDB reference SQL for the tables shared by the jobs, using the default configuration.

Each feed is exposed as a view of the same name. The queries use ordinary window functions and
joins, favoring obvious correctness over scalability.
"""

from bintally.vocabulary import MOVEMENT_TYPES, ONGOING_STATUSES, TRANSFER_TYPES

CAMPAIGN_START = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"
PREVIOUS_RUN = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"
RUN_TIME = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
RUN_STAMP = "20240701_090000"

IS_MOVEMENT = f"txn_type IN {MOVEMENT_TYPES}"
IS_TRANSFER = f"txn_type IN {TRANSFER_TYPES} AND src_bin <> dst_bin"
IS_ONGOING = f"audit_status IN {ONGOING_STATUSES}"
IS_STOW = "txn_type = 'MOVE' AND parent_name = 'ASRS-1' AND bin IS NOT NULL AND ts IS NOT NULL"
RANDOM_SORT_KEY = f"md5('{RUN_STAMP}:' || bin)"
PRIORITY_ORDER = "tier, last_activity_date NULLS LAST, bin"

_WHITESPACE_PATTERN = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"
_DATETIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_sql(expr: str) -> str:
    return f"""replace(lower({strip_sql(f"coalesce({expr}, '')")}), 'ß', 'ss')"""


def parse_timestamp_sql(expr: str) -> str:
    return f"""TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '{_DATETIME_PATTERN}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{_DATETIME_PATTERN}(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN {expr}
    END AS TIMESTAMPTZ)"""


def number(expr: str) -> str:
    return rf"""TRY_CAST(
        regexp_extract({strip_sql(expr)}, '^-?[0-9]{{1,15}}(\.[0-9]{{1,3}})?$') AS DECIMAL(18,3))"""


def local_date_sql(ts: str) -> str:
    return f"CAST(timezone('Asia/Tokyo', {ts}) AS DATE)"


def total(quantity: str, where: str = "true") -> str:
    return f"CAST(coalesce(sum({quantity}) FILTER ({where}), 0) AS DECIMAL(28,3))"


IS_AT_SITE = f"{strip_sql('site')} = 'ASRS-1'"

ORDER_TYPE_NAMES_SQL = f"""
SELECT DISTINCT {normalize_sql("type_name")} AS match_name
FROM descriptors WHERE coalesce(for_orders, true) AND type_name <> ''
"""

ALL_STOCK_BINS_SQL = f"""
SELECT parent_name AS site, bin, nullif(bin_descriptor.name, '') AS bin_type
FROM containers WHERE {normalize_sql("bin_descriptor.name")} NOT IN ({ORDER_TYPE_NAMES_SQL})
"""

STOCK_BINS_SQL = (
    f"SELECT bin, bin_type FROM ({ALL_STOCK_BINS_SQL}) WHERE site = 'ASRS-1'"
)

SLOTTED_BINS_SQL = f"""
SELECT bin, bin_type, coalesce((
    SELECT coalesce(div_length, 1) * coalesce(div_width, 1) FROM descriptors
    WHERE type_name = bin_type AND holds_items AND NOT for_orders ORDER BY seq DESC LIMIT 1
), 1) AS slot_count
FROM ({STOCK_BINS_SQL})
"""

STOCK_PER_BIN_SQL = f"""
SELECT bin, count(*) AS line_count, {total("quantity")} AS quantity
FROM inventory WHERE {IS_AT_SITE} GROUP BY bin
"""

MOVEMENTS_SQL = f"SELECT DISTINCT * FROM inventory_txns WHERE {IS_MOVEMENT}"

TOUCHES_SQL = f"""
SELECT src_bin AS bin, * FROM ({MOVEMENTS_SQL}) WHERE src_bin IS NOT NULL
UNION SELECT dst_bin, * FROM ({MOVEMENTS_SQL}) WHERE dst_bin IS NOT NULL
"""

LAST_MOVEMENTS_SQL = (
    f"SELECT bin, max(ts) AS last_movement_ts FROM ({TOUCHES_SQL}) GROUP BY bin"
)

LAST_STOWS_SQL = (
    f"SELECT bin, max(ts) AS stow_ts FROM container_txns WHERE {IS_STOW} GROUP BY bin"
)

CAMPAIGN_AUDITS_SQL = f"""
SELECT * FROM audits WHERE audit_type = 'CONTAINER' AND created_ts > {CAMPAIGN_START}
"""

COUNTED_AUDITS_SQL = f"""
SELECT * FROM ({CAMPAIGN_AUDITS_SQL}) WHERE audit_status IS DISTINCT FROM 'CANCELLED'
"""

CAMPAIGN_LINES_SQL = f"""
SELECT * FROM audit_lines WHERE audit_name IN (SELECT audit_name FROM ({COUNTED_AUDITS_SQL}))
"""

TYPED_LINES_SQL = f"""
SELECT line_no, audit_name, bin, item_code, owner_code, {parse_timestamp_sql("ts_raw")} AS ts,
    {number("quantity")} AS book_qty,
    coalesce({number("observed_3")}, {number("observed_2")}, {number("observed_1")}) AS counted_qty,
    CAST(CAST(counted_qty AS DECIMAL(20,3)) - book_qty AS DECIMAL(28,3)) AS variance_qty
FROM ({CAMPAIGN_LINES_SQL})
"""

COUNTS_SQL = f"""
SELECT bin, audit_name, first(ts ORDER BY line_no) AS count_ts, min(line_no) AS first_line_no,
    count(*) AS line_count
FROM ({TYPED_LINES_SQL}) WHERE bin IS NOT NULL GROUP BY bin, audit_name
"""

NUMBERED_COUNTS_SQL = f"""
SELECT *, CAST(row_number() OVER in_time AS INT) AS cycle_no,
    lag(count_ts IGNORE NULLS) OVER in_time AS previous_count_ts,
    lead(count_ts) OVER in_time AS next_count_ts
FROM ({COUNTS_SQL}) WINDOW in_time AS (PARTITION BY bin ORDER BY count_ts NULLS LAST, first_line_no)
"""

BIN_CYCLES_SQL = f"""
WITH counts AS ({NUMBERED_COUNTS_SQL})
SELECT bins.bin, bin_type,
    {local_date_sql("one.count_ts")} AS cycle1_date, one.audit_name AS cycle1_audit,
    {local_date_sql("two.count_ts")} AS cycle2_date, two.audit_name AS cycle2_audit
FROM ({STOCK_BINS_SQL}) bins
LEFT JOIN counts one ON one.bin = bins.bin AND one.cycle_no = 1
LEFT JOIN counts two ON two.bin = bins.bin AND two.cycle_no = 2
"""

BIN_ACTIVITY_SQL = f"""
SELECT bin, last_movement_ts, stow_ts,
    {local_date_sql("greatest(last_movement_ts, stow_ts)")} AS last_activity_date
FROM ({STOCK_BINS_SQL})
LEFT JOIN ({LAST_MOVEMENTS_SQL}) USING (bin) LEFT JOIN ({LAST_STOWS_SQL}) USING (bin)
"""

GROUP_TYPES_SQL = """
SELECT DISTINCT group_name, bin_type, cycle_number, if(cycle_number = 2, 2, 1) AS cycles
FROM (SELECT group_name, unnest(descriptor_names) AS bin_type FROM bin_groups)
JOIN (
    SELECT group_name, last(cycle_number ORDER BY seq) AS cycle_number FROM bin_groups GROUP BY 1
) USING (group_name)
WHERE bin_type IS NOT NULL
"""

TIER = "CASE WHEN cycle1_date IS NULL THEN 0 WHEN cycles = 2 AND cycle2_date IS NULL THEN 1 END"

GROUP_BINS_SQL = f"""
SELECT *, {TIER} AS tier FROM ({BIN_CYCLES_SQL}) JOIN ({GROUP_TYPES_SQL}) USING (bin_type)
"""
