"""DuckDB queries for corrections outside the refresh window and for the reloaded series."""

from closebell.sql_fragments import (
    INDICATOR_LIST,
    LATEST_VALID_BARS,
    REFRESH_PLAN,
    upsert_sql,
    with_indicators,
)

MISSED_CORRECTIONS = f"""
SELECT ticker, trade_date, s.adj_close_price AS stored_adj_close, d.adj_close_price AS delivered_adj_close,
    s.volume AS stored_volume, d.volume AS delivered_volume,
    (s.open_price, s.high_price, s.low_price, s.close_price, s.volume)
        = (d.open_price, d.high_price, d.low_price, d.close_price, d.volume) AS adjustment_only
FROM daily_stock_price s JOIN ({LATEST_VALID_BARS}) d USING (ticker, trade_date) JOIN ({REFRESH_PLAN}) USING (ticker)
WHERE trade_date < refresh_start_date AND (stored_adj_close != delivered_adj_close OR NOT adjustment_only)"""

RELOADED_SERIES = f"""
WITH delivered AS (SELECT * FROM ({LATEST_VALID_BARS}) WHERE trade_date >= DATE '2015-01-01')
SELECT ticker, trade_date, adj_close_price, volume, {INDICATOR_LIST} FROM ({with_indicators(upsert_sql("delivered"))})
WHERE ticker IN (SELECT ticker FROM ({MISSED_CORRECTIONS}) WHERE stored_adj_close != delivered_adj_close)"""
