"""DuckDB queries for the exact (non-approximate) feed health reports."""

from closebell.sql_fragments import BAR_VALUE_LIST, DATED_BARS, LANDED_BARS, utc_day

QUALITY_COUNTS = f"""
SELECT ticker, count(*) AS raw_rows, count(*) FILTER (NOT complete) AS dropped_rows,
    count(*) FILTER (complete AND NOT ohlc_valid) AS flagged_rows,
    count(*) FILTER (complete AND trade_date IS NULL) AS bad_date_rows,
    count(DISTINCT trade_date) FILTER (complete) AS trade_days
FROM ({LANDED_BARS}) GROUP BY ticker"""

REVISIONS = f"""
SELECT ingest_seq, ticker, trade_date,
    row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingest_seq)::INTEGER AS revision_no,
    earlier[5] AS old_adj_close, adj_close_price AS new_adj_close, earlier[6] AS old_volume, volume AS new_volume,
    ({utc_day("landed_at")} - trade_date)::INTEGER AS days_late
FROM (SELECT *, lag([{BAR_VALUE_LIST}]) OVER (PARTITION BY ticker, trade_date ORDER BY ingest_seq) AS earlier
      FROM ({DATED_BARS}))
WHERE earlier != [{BAR_VALUE_LIST}]"""
