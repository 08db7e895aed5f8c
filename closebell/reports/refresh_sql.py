"""DuckDB queries for the dry-run reports of a price run."""

from closebell.plans.price_run_sql import TICKER_OUTCOMES, build_batch_ctes
from closebell.sql_fragments import (
    BAR_VALUE_LIST,
    TICKER_WINDOW_SQL,
    DATED_BARS,
    INDICATOR_LIST,
    QUALIFY_LATEST_DELIVERY,
    LATEST_VALID_BARS,
    REFRESH_PLAN,
    format_price_columns,
)

FETCH_PLAN = REFRESH_PLAN

HISTORY_TAIL = f"""
SELECT ticker, trade_date, row_number() OVER ({TICKER_WINDOW_SQL})::INTEGER AS series_pos, adj_close_price, volume
FROM (SELECT * FROM daily_stock_price JOIN ({REFRESH_PLAN}) USING (ticker) WHERE stored_rows >= 2
      QUALIFY row_number() OVER ({TICKER_WINDOW_SQL} DESC) <= 121)"""

CHANGE_SET = f"""
SELECT ticker, trade_date,
    CASE WHEN s.volume IS NULL THEN 'insert'
         WHEN s.volume != d.volume OR {format_price_columns("s.{0} != d.{0}", " OR ")} THEN 'update'
         ELSE 'unchanged' END AS change_kind,
    s.adj_close_price AS old_adj_close, d.adj_close_price AS new_adj_close,
    s.volume AS old_volume, d.volume AS new_volume
FROM ({LATEST_VALID_BARS}) d JOIN ({REFRESH_PLAN}) USING (ticker)
LEFT JOIN daily_stock_price s USING (ticker, trade_date)
WHERE trade_date >= start_date"""

BARS_TO_REFRESH = f"""
SELECT ticker, trade_date, ingest_seq, {BAR_VALUE_LIST}
FROM ({DATED_BARS}) JOIN ({REFRESH_PLAN}) USING (ticker) WHERE trade_date >= start_date {QUALIFY_LATEST_DELIVERY}"""

BATCH_COUNTS = f"""
SELECT load_mode, count(*) AS planned_tickers, count(*) FILTER (delivered > 0) AS extracted_tickers,
    count(*) FILTER (loadable > 0) AS loaded_tickers, sum(loadable)::BIGINT AS loaded_bars
FROM ({TICKER_OUTCOMES}) GROUP BY load_mode"""

BATCH_INDICATORS = f"{build_batch_ctes()} SELECT ticker, trade_date, {INDICATOR_LIST}, ratio_overflow FROM batch"
