"""DuckDB queries for the gap and freshness reports."""

from closebell.sql_fragments import TICKER_WINDOW_SQL

_MARKET_DAYS = "(SELECT DISTINCT trade_date AS market_day FROM daily_stock_price)"

GAPS = f"""
SELECT ticker, before_date, after_date, count(*)::INTEGER AS missing_days
FROM (SELECT ticker, lag(trade_date) OVER ({TICKER_WINDOW_SQL}) AS before_date, trade_date AS after_date FROM daily_stock_price)
JOIN {_MARKET_DAYS} ON market_day > before_date AND market_day < after_date
GROUP BY ALL"""

FRESHNESS = f"""
SELECT ticker, last_trade_date,
    CASE WHEN last_trade_date IS NOT NULL
         THEN (SELECT count(*) FROM {_MARKET_DAYS} WHERE market_day > last_trade_date)::INTEGER END AS days_behind,
    error_type AS last_error_type, occurred_at AS last_error_at
FROM company
LEFT JOIN (SELECT ticker, max(trade_date) AS last_trade_date FROM daily_stock_price GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM etl_error_log ORDER BY occurred_at DESC, error_id DESC) USING (ticker)
WHERE is_active"""
