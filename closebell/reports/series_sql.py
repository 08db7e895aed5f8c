"""DuckDB queries for the per-ticker time series signals and summaries."""

from closebell.sql_fragments import TICKER_WINDOW_SQL, INDICATOR_LIST, with_indicators

_INDICATORS = with_indicators("daily_stock_price")

LATEST_BARS = f"""
SELECT ticker, company_name, sector, trade_date, adj_close_price, volume, {INDICATOR_LIST}
FROM company LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM ({_INDICATORS}) ORDER BY trade_date DESC) USING (ticker)
WHERE is_active"""

CROSSOVERS = f"WITH averages AS ({_INDICATORS}) " + " UNION ALL ".join(
    f"""(SELECT ticker, trade_date, {short} AS short_rows, {long} AS long_rows,
        CASE WHEN ma{short} > ma{long} AND lag(ma{short} <= ma{long}) OVER ({TICKER_WINDOW_SQL}) THEN 'up'
             WHEN ma{short} < ma{long} AND lag(ma{short} >= ma{long}) OVER ({TICKER_WINDOW_SQL}) THEN 'down' END AS direction,
        ma{short} AS short_ma, ma{long} AS long_ma
    FROM averages QUALIFY direction IS NOT NULL)"""
    for short, long in [(5, 20), (20, 60), (60, 120)]
)

VOLUME_SPIKES = f"""
SELECT ticker, trade_date, volume, sum(volume) OVER w / 20 AS usual_volume, volume / usual_volume AS spike_ratio
FROM daily_stock_price WINDOW w AS ({TICKER_WINDOW_SQL} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND usual_volume > 0 AND volume::HUGEINT * 20 >= 3 * sum(volume) OVER w"""

PERIOD_BARS = """
SELECT ticker, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
    arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, trade_date) AS close_price, arg_max(adj_close_price, trade_date) AS adj_close_price,
    try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count, count(*) FILTER (NOT ohlc_valid) AS flagged_bars
FROM daily_stock_price, (VALUES ('week'), ('month')) kinds(period_kind) GROUP BY ALL"""

YEARLY_RISK = """
SELECT ticker, trade_year, count(*) AS bar_count,
    arg_max(price, trade_date) / arg_min(price, trade_date) - 1 AS total_return,
    stddev_samp(ratio) AS volatility, max(1 - price / peak) AS max_drawdown
FROM (SELECT *, price / lag(price) OVER w AS ratio, max(price) OVER w AS peak
      FROM (SELECT *, adj_close_price::DOUBLE AS price, year(trade_date)::INTEGER AS trade_year FROM daily_stock_price)
      WHERE price > 0 WINDOW w AS (PARTITION BY ticker, trade_year ORDER BY trade_date))
GROUP BY ALL"""

_EMA_EXPRS = ", ".join(
    f"list_reduce(closes, lambda mean, price: 2 / {span + 1} * price + (1 - 2 / {span + 1}) * mean) AS ema{span}"
    for span in (5, 20, 60, 120)
)

EXPONENTIAL_AVERAGES = f"""
SELECT ticker, trade_date, {_EMA_EXPRS}
FROM (SELECT *, list(adj_close_price::DOUBLE) OVER ({TICKER_WINDOW_SQL}) AS closes FROM daily_stock_price)"""
