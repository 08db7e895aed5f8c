"""DuckDB queries for the results of downloads replayed from recorded responses."""

from closebell.plans.ingestion_sql import RESPONSE_LINES, FLATTENED_RESPONSES
from closebell.plans.price_run_sql import loaded_bars_sql, with_created_at
from closebell.sql_fragments import LANDED_BARS

DOWNLOAD_OUTCOMES = f"""
WITH answers AS (
    SELECT ticker, fetch_id, error_type, len(bar_lines) AS bars,
        row_number() OVER (PARTITION BY ticker ORDER BY fetch_id) AS attempt
    FROM ({RESPONSE_LINES})),
accepted AS (
    SELECT * FROM answers WHERE attempt <= 3 AND bars > 0 QUALIFY attempt = min(attempt) OVER (PARTITION BY ticker))
SELECT ticker, coalesce(accepted.attempt, 3)::INTEGER AS attempts, accepted.attempt IS NOT NULL AS succeeded,
    accepted.fetch_id, coalesce(accepted.bars, 0)::INTEGER AS bar_lines,
    if(succeeded, NULL, coalesce(third.error_type, 'NoDataReturned')) AS error_type
FROM company LEFT JOIN accepted USING (ticker) LEFT JOIN (FROM answers WHERE attempt = 3) third USING (ticker)
WHERE is_active"""

_DOWNLOADED_BARS = f"""
WITH raw_bars AS (
    SELECT bar_no AS ingest_seq, ticker, bar_date, open_price AS raw_open, high_price AS raw_high,
        low_price AS raw_low, close_price AS raw_close, adj_close_price AS raw_adj_close, volume AS raw_volume,
        NULL AS landed_at
    FROM ({FLATTENED_RESPONSES}) SEMI JOIN ({DOWNLOAD_OUTCOMES}) USING (fetch_id))
{LANDED_BARS}"""

BARS_REFRESHED_FROM_RESPONSES = with_created_at(
    loaded_bars_sql(landed=_DOWNLOADED_BARS)
)
