"""DuckDB reference queries for the jobs in ``findings``."""

from bintally.plans.warehouse_sql import (
    BIN_CYCLES_SQL,
    CAMPAIGN_LINES_SQL,
    COUNTS_SQL,
    IS_TRANSFER,
    NUMBERED_COUNTS_SQL,
    STOCK_BINS_SQL,
    TOUCHES_SQL,
    TYPED_LINES_SQL,
    local_date_sql,
    number,
    total,
)

AUDIT_HISTORY_SQL = f"""
SELECT bin, audit_name, cycle_no, count_ts, line_count,
    CAST({local_date_sql("count_ts")} - {local_date_sql("previous_count_ts")} AS INT) AS days_since_previous
FROM ({NUMBERED_COUNTS_SQL})
"""

AUDIT_ACCURACY_SQL = f"""
SELECT audit_name, count(*) AS line_count, count(variance_qty) AS checked_lines,
    count(*) FILTER (variance_qty <> 0) AS wrong_lines,
    count(DISTINCT bin) FILTER (variance_qty IS NOT NULL) AS checked_bins,
    count(DISTINCT bin) FILTER (variance_qty <> 0) AS wrong_bins,
    {total("variance_qty")} AS net_variance, {total("abs(variance_qty)")} AS gross_variance,
    1 - wrong_lines / nullif(checked_lines, 0) AS line_accuracy
FROM ({TYPED_LINES_SQL}) GROUP BY audit_name
"""

RECOUNT_FUNNEL_SQL = f"""
SELECT owner_code, round_no, count(seen[round_no]) AS observed_lines,
    count(*) FILTER (seen[round_no] = book) AS matches_book,
    count(*) FILTER (round_no > 1 AND seen[round_no] = seen[round_no - 1]) AS matches_previous
FROM (
    SELECT owner_code, unnest([1, 2, 3]) AS round_no, {number("quantity")} AS book,
        [{number("observed_1")}, {number("observed_2")}, {number("observed_3")}] AS seen
    FROM ({CAMPAIGN_LINES_SQL})
) GROUP BY owner_code, round_no
"""

CYCLE_COMPARISON_SQL = f"""
WITH outcomes AS (
    SELECT bin, audit_name, CASE WHEN bool_or(variance_qty <> 0) THEN 'wrong'
        WHEN bool_or(variance_qty = 0) THEN 'right' ELSE 'unchecked' END AS outcome
    FROM ({TYPED_LINES_SQL}) GROUP BY bin, audit_name
)
SELECT bin_type, one.outcome AS first_outcome, two.outcome AS second_outcome, count(*) AS bin_count,
    bin_count / sum(bin_count) OVER (PARTITION BY bin_type, first_outcome) AS outcome_share
FROM ({BIN_CYCLES_SQL}) bins
JOIN outcomes one ON one.bin = bins.bin AND one.audit_name = cycle1_audit
JOIN outcomes two ON two.bin = bins.bin AND two.audit_name = cycle2_audit
GROUP BY bin_type, first_outcome, second_outcome
"""

ITEM_SHRINKAGE_SQL = f"""
SELECT owner_code, item_code, CAST(
        row_number() OVER (PARTITION BY owner_code ORDER BY sum(variance_qty), item_code) AS INT
    ) AS loss_rank,
    {total("-variance_qty")} AS net_loss, count(*) AS checked_lines,
    count(DISTINCT bin) FILTER (variance_qty < 0) AS short_bins
FROM ({TYPED_LINES_SQL}) WHERE variance_qty IS NOT NULL AND item_code IS NOT NULL
GROUP BY owner_code, item_code HAVING net_loss > 0 QUALIFY loss_rank <= 20
"""

OFFSETTING_VARIANCES_SQL = f"""
WITH lines AS (
    SELECT *, epoch_us(ts) AS us FROM ({TYPED_LINES_SQL})
    WHERE bin IS NOT NULL AND item_code IS NOT NULL AND ts IS NOT NULL
)
SELECT s.line_no, s.bin, s.item_code, -s.variance_qty AS missing_qty,
    count(o.line_no) AS candidate_count,
    first(o.line_no ORDER BY abs(o.us - s.us), o.line_no) AS match_line_no,
    first(o.bin ORDER BY abs(o.us - s.us), o.line_no) AS match_bin
FROM lines s LEFT JOIN lines o ON o.item_code = s.item_code AND o.variance_qty = -s.variance_qty
    AND o.bin <> s.bin AND abs(o.us - s.us) <= 720 * 3600000000
WHERE s.variance_qty < 0 GROUP BY s.line_no, s.bin, s.item_code, s.variance_qty
"""

SHORTAGE_TRACE_SQL = f"""
WITH RECURSIVE origins AS (
    SELECT DISTINCT item_code, bin FROM ({TYPED_LINES_SQL}) WHERE variance_qty < 0
), legs AS (SELECT * FROM inventory_txns WHERE {IS_TRANSFER} AND ts IS NOT NULL),
chains AS (
    SELECT legs.item_code, dst_bin AS bin, ts, 1 AS hops
    FROM origins JOIN legs ON legs.item_code = origins.item_code AND src_bin = origins.bin
    UNION
    SELECT legs.item_code, dst_bin, legs.ts, hops + 1 FROM chains
    JOIN legs ON legs.item_code = chains.item_code AND src_bin = chains.bin AND legs.ts > chains.ts
)
SELECT item_code, bin, min(ts) AS earliest_ts, min(hops) AS fewest_hops
FROM chains ANTI JOIN origins USING (item_code, bin) GROUP BY item_code, bin
"""

LAST_MOVEMENT_BEFORE_COUNT_SQL = f"""
SELECT c.bin, audit_name, count_ts, txn_id, txn_type, ts AS movement_ts,
    CAST({local_date_sql("count_ts")} - {local_date_sql("ts")} AS INT) AS idle_days
FROM ({COUNTS_SQL}) c LEFT JOIN ({TOUCHES_SQL}) t ON t.bin = c.bin AND ts <= count_ts
WHERE count_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.bin, audit_name ORDER BY ts DESC, txn_id DESC) = 1
"""

MOVEMENTS_BETWEEN_COUNTS_SQL = f"""
SELECT c.bin, cycle_no, count_ts, next_count_ts, count(txn_id) AS movement_count,
    {total("quantity", "dst_bin = c.bin")} AS pieces_in,
    {total("quantity", "src_bin = c.bin")} AS pieces_out
FROM ({NUMBERED_COUNTS_SQL}) c LEFT JOIN ({TOUCHES_SQL}) t
    ON t.bin = c.bin AND ts > count_ts AND ts <= coalesce(next_count_ts, 'infinity')
WHERE count_ts IS NOT NULL GROUP BY c.bin, cycle_no, count_ts, next_count_ts
"""

COUNT_STATEMENT_SQL = f"""
WITH final AS (
    SELECT *, variance_qty - coalesce(adjusted, 0) AS unbooked
    FROM ({TYPED_LINES_SQL}) JOIN ({NUMBERED_COUNTS_SQL}) USING (bin, audit_name)
    JOIN ({STOCK_BINS_SQL}) USING (bin)
    JOIN (
        SELECT line_no, {number("adjusted")} AS adjusted, {number("damaged")} AS damaged,
            {number("expired")} AS expired
        FROM audit_lines
    ) USING (line_no)
    WHERE count_ts IS NOT NULL AND variance_qty IS NOT NULL
    QUALIFY cycle_no = max(cycle_no) OVER (PARTITION BY bin)
)
SELECT owner_code, item_code, count(DISTINCT bin) AS bin_count, {total("book_qty")} AS book_qty,
    {total("counted_qty")} AS counted_qty, {total("adjusted")} AS adjusted_qty,
    {total("damaged")} AS damaged_qty, {total("expired")} AS expired_qty,
    {total("unbooked")} AS unbooked_qty, count(*) FILTER (unbooked <> 0) AS unbooked_lines
FROM final WHERE item_code IS NOT NULL GROUP BY owner_code, item_code
"""
