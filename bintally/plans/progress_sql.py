"""DuckDB reference SQL for the ``progress`` jobs."""

from bintally.plans.reports_sql import STATUS_REPORT_SQL, STOCK_REPORT_SQL
from bintally.plans.warehouse_sql import (
    IS_AT_SITE,
    BIN_CYCLES_SQL,
    GROUP_BINS_SQL,
    RANDOM_SORT_KEY,
    total,
)

CAMPAIGN_PROGRESS_SQL = f"""
SELECT group_name, bin_type, count(*) AS bin_count, count(*) FILTER (tier = 0) AS tier0_bins,
    count(*) FILTER (tier = 1) AS tier1_bins, count(*) FILTER (tier IS NULL) AS done_bins,
    CAST(sum(total_pieces) AS BIGINT) AS total_pieces,
    CAST(sum(if(tier IS NULL, total_pieces, 0)) AS BIGINT) AS done_pieces,
    done_bins / bin_count AS done_share
FROM ({GROUP_BINS_SQL}) JOIN ({STOCK_REPORT_SQL}) USING (bin, bin_type)
GROUP BY group_name, ROLLUP (bin_type)
"""

CAMPAIGN_BURNDOWN_SQL = f"""
SELECT group_name, report_date, count(*) FILTER (finish = report_date) AS finished_bins,
    count(*) FILTER (finish IS NULL OR finish > report_date) AS remaining_bins,
    avg(finished_bins) OVER (PARTITION BY group_name ORDER BY report_date ROWS 6 PRECEDING)
        AS weekly_pace
FROM (
    SELECT group_name, if(cycles = 2, cycle2_date, cycle1_date) AS finish, CAST(
        unnest(generate_series(DATE '2024-03-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE
    ) AS report_date
    FROM ({GROUP_BINS_SQL})
) GROUP BY group_name, report_date
"""

ITEM_COVERAGE_SQL = f"""
SELECT owner_code, item_code, count(DISTINCT bin) AS bin_count,
    count(DISTINCT bin) FILTER (cycle1_date IS NOT NULL) AS counted_bins,
    {total("quantity")} AS quantity,
    {total("quantity", "cycle1_date IS NOT NULL")} AS counted_quantity,
    counted_bins = bin_count AS fully_counted
FROM inventory JOIN ({BIN_CYCLES_SQL}) USING (bin) WHERE {IS_AT_SITE} GROUP BY owner_code, item_code
"""

IDLE_BANDS_SQL = f"""
SELECT bin_type, CASE WHEN days < 30 THEN 'under_30' WHEN days <= 89 THEN '30_89'
        WHEN days <= 179 THEN '90_179' WHEN days <= 364 THEN '180_364'
        WHEN days >= 365 THEN '365_plus' ELSE 'unknown' END AS idle_band,
    count(*) AS bin_count, count(*) FILTER (line_count = 0) AS empty_bins,
    count(*) FILTER (cycle1_date IS NULL) AS uncounted_bins,
    CAST(sum(total_pieces) AS BIGINT) AS total_pieces
FROM (SELECT *, DATE '2024-07-01' - last_activity_date AS days FROM ({STATUS_REPORT_SQL}))
GROUP BY bin_type, idle_band
"""

SPOT_CHECK_SAMPLE_SQL = f"""
SELECT bin_type, CAST(row_number() OVER (stratum ORDER BY {RANDOM_SORT_KEY}) AS INT) AS draw_no, bin,
    count(*) OVER stratum AS stratum_size, stratum_size / ceil(stratum_size / 50) AS sample_weight
FROM ({BIN_CYCLES_SQL}) WHERE cycle1_date IS NOT NULL
WINDOW stratum AS (PARTITION BY bin_type) QUALIFY draw_no <= ceil(stratum_size / 50)
"""
