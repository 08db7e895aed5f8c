"""DuckDB queries for the cleaned, compacted and quarantined bars."""

from closebell.sql_fragments import (
    BAR_VALUE_LIST,
    DATED_BARS,
    LANDED_BARS,
    QUALIFY_LATEST_DELIVERY,
    ROUNDED_PRICES,
    format_price_columns,
)

CLEANED_BARS = f"""
SELECT ingest_seq, ticker, trade_date, {format_price_columns("{0}")}, try_cast(trunc(volume) AS BIGINT) AS volume, ohlc_valid
FROM ({DATED_BARS}) WHERE try_cast(trunc(volume) AS BIGINT) IS NOT NULL"""

COMPACTED_FEED = f"""
SELECT ticker, trade_date, ingest_seq, {BAR_VALUE_LIST}, count(*) OVER (PARTITION BY ticker, trade_date) AS deliveries
FROM ({DATED_BARS}) {QUALIFY_LATEST_DELIVERY}"""

QUARANTINED_BARS = f"""
SELECT ingest_seq, ticker, bar_date,
    CASE WHEN NOT complete THEN 'missing_value'
         WHEN trade_date IS NULL THEN 'bad_date'
         WHEN {format_price_columns("{0} IS NULL", " OR ")} OR abs(volume) >= pow(2, 63) THEN 'out_of_range'
         WHEN {format_price_columns("{0} < 0", " OR ")} OR trunc(volume) < 0 THEN 'negative_value'
         WHEN high_price < low_price THEN 'high_below_low'
         WHEN ticker NOT IN (SELECT ticker FROM company) THEN 'unknown_ticker' END AS reason
FROM (SELECT * REPLACE ({ROUNDED_PRICES}) FROM ({LANDED_BARS})) WHERE reason IS NOT NULL"""
