"""DuckDB reference query for the bars written by the price stream after all input is processed."""

from closebell.sql_fragments import (
    INDICATOR_LIST,
    LATEST_VALID_BARS,
    REFRESH_PLAN,
    upsert_sql,
    with_indicators,
)

STREAMED_SERIES = f"""
WITH kept AS (SELECT * FROM ({LATEST_VALID_BARS}) JOIN ({REFRESH_PLAN}) USING (ticker) WHERE trade_date >= start_date)
SELECT ticker, trade_date, adj_close_price, volume, {INDICATOR_LIST}
FROM ({with_indicators(upsert_sql("kept"))}) WHERE is_new"""
