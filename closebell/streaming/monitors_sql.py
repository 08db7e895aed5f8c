"""DuckDB reference queries for the output of the streaming monitors after all input is processed."""

from closebell.sql_fragments import (
    TICKER_WINDOW_SQL,
    DATED_BARS,
    LANDED_BARS,
    QUALIFY_LATEST_DELIVERY,
    format_price_columns,
)

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS raw_rows,
    count(*) FILTER (NOT complete) AS dropped_rows, count(*) FILTER (complete AND NOT ohlc_valid) AS flagged_rows,
    count(*) FILTER (complete AND high_price < low_price) AS inverted_rows
FROM ({LANDED_BARS}) GROUP BY hour_start"""

LATEST_PRICES = f"""
SELECT ticker, trade_date, ingest_seq, adj_close_price, lag(trade_date) OVER w AS previous_date,
    adj_close_price / nullif(lag(adj_close_price) OVER w, 0) - 1 AS daily_return
FROM (SELECT * FROM ({DATED_BARS}) WHERE isfinite(volume) AND {format_price_columns("isfinite({0})", " AND ")} {QUALIFY_LATEST_DELIVERY})
WINDOW w AS ({TICKER_WINDOW_SQL}) QUALIFY lead(trade_date) OVER w IS NULL"""

ERROR_BURST_SESSIONS = """
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY job_id ORDER BY sent_at) + INTERVAL 5 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM pending_errors) WHERE job_id IS NOT NULL)
SELECT job_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS error_count,
    count(DISTINCT ticker) AS ticker_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY job_id ORDER BY sent_at) AS burst FROM marked)
GROUP BY job_id, burst"""
