"""DuckDB query for the per-company summary after a nightly run."""

from closebell.plans.company_run_sql import SYNCED_COMPANIES
from closebell.plans.price_run_sql import loaded_bars_sql
from closebell.sql_fragments import REFRESH_PLAN, upsert_sql

COMPANIES_AFTER_NIGHTLY_RUN = f"""
WITH synced AS ({SYNCED_COMPANIES}),
written AS ({loaded_bars_sql(REFRESH_PLAN.replace("FROM company", "FROM synced"))})
SELECT ticker, is_active, count(*) FILTER (is_new) AS rows_written, count(trade_date) AS price_rows,
    max(trade_date) AS last_trade_date, last(adj_close_price ORDER BY trade_date) AS last_adj_close,
    last(ma20 ORDER BY trade_date) AS last_ma20
FROM synced LEFT JOIN {upsert_sql("written")} USING (ticker)
GROUP BY ticker, is_active"""
