"""DuckDB reference query for a campaign's first run."""

from bintally.plans.reports_sql import STOCK_REPORT_SQL
from bintally.plans.tasks_sql import COUNT_QUEUE_SQL
from bintally.plans.warehouse_sql import (
    RUN_TIME,
    RUN_STAMP,
    CAMPAIGN_START,
    RANDOM_SORT_KEY,
)

FIRST_RUN_TASKS_SQL = f"""
SELECT bin, printf('Audit_{RUN_STAMP}_%02d', ntile(13) OVER (ORDER BY {RANDOM_SORT_KEY})) AS task_name,
    line_count, total_pieces, last_activity_date
FROM ({COUNT_QUEUE_SQL.replace(CAMPAIGN_START, RUN_TIME)}) JOIN ({STOCK_REPORT_SQL}) USING (bin)
WHERE group_name = 'STD' AND priority_rank <= 700
"""
