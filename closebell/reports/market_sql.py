"""DuckDB queries for the exact (non-approximate) market-wide reports."""

from closebell.sql_fragments import (
    BARS_WITH_RETURNS,
    TICKER_WINDOW_SQL,
    RETURNS,
    with_indicators,
)

_INDICATORS = with_indicators("daily_stock_price")

SECTOR_RETURNS = f"""
SELECT sector, trade_date, count(*) AS bar_count, count(bar_return) AS return_count, avg(bar_return) AS mean_return,
    sum(close_price::DECIMAL(19,4) * volume)::DECIMAL(38,4) AS traded_value
FROM ({BARS_WITH_RETURNS}) LEFT JOIN company USING (ticker) GROUP BY ALL"""

MARKET_BREADTH = f"""
SELECT trade_date, count(*) FILTER (change > 0) AS advancers, count(*) FILTER (change < 0) AS decliners,
    count(*) FILTER (change = 0) AS unchanged, count(ma120) AS with_ma120,
    count(*) FILTER (adj_close_price > ma120) AS above_ma120,
    sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line
FROM (SELECT *, adj_close_price - lag(adj_close_price) OVER ({TICKER_WINDOW_SQL}) AS change FROM ({_INDICATORS}))
GROUP BY trade_date"""

TOP_MOVERS = f"""
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, ticker)::INTEGER AS move_rank,
    ticker, daily_return
FROM ({_INDICATORS}) WHERE daily_return != 0 QUALIFY move_rank <= 10"""

BETAS = f"""
SELECT ticker, count(*) AS return_count,
    if(count(DISTINCT market) > 1, regr_slope(bar_return, market), NULL) AS beta,
    if(count(DISTINCT market) > 1 AND count(DISTINCT bar_return) > 1, corr(bar_return, market), NULL) AS correlation
FROM (SELECT *, avg(bar_return) OVER (PARTITION BY trade_date) AS market FROM ({RETURNS}))
GROUP BY ticker HAVING return_count >= 60"""
