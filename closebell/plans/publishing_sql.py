"""DuckDB queries for the contents of the published files and the exported database."""

PUBLISHED_RANGE = """
SELECT ticker, trade_date, year(trade_date)::INTEGER AS trade_year, adj_close_price, volume, created_at
FROM daily_stock_price JOIN company USING (ticker)
WHERE is_active AND trade_date BETWEEN DATE '2016-07-01' AND DATE '2016-12-31'"""

EXPORTED_ROW_COUNTS = """
SELECT ticker, company_name, is_active, count(trade_date) AS price_rows, max(trade_date) AS last_date,
    count(trade_date) AS indicator_rows
FROM company LEFT JOIN daily_stock_price USING (ticker) GROUP BY ALL"""
