"""DuckDB queries for staged load validation results and the resulting price and indicator rows."""

from closebell.sql_fragments import (
    BAR_VALUE_LIST,
    INDICATOR_LIST,
    ROUNDED_STAGED_PRICES,
    IS_VALID_BAR,
    TRIAL_TIMESTAMP,
    upsert_sql,
    with_indicators,
)

_VALIDATED_ROWS = f"""
SELECT *, bool_or(bad) OVER (PARTITION BY load_id) AS rejected
FROM (
    SELECT *, (
        trade_date IS NOT NULL AND ticker IN (SELECT ticker FROM company) AND {IS_VALID_BAR}
        AND (NOT ohlc_valid
             OR open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price)
    ) IS NOT TRUE AS bad
    FROM ({ROUNDED_STAGED_PRICES}))
LEFT JOIN (SELECT ticker, trade_date, created_at FROM daily_stock_price) USING (ticker, trade_date)"""

LOAD_VALIDATION_RESULTS = f"""
SELECT load_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows, if(rejected, 'rejected', 'loaded') AS outcome,
    count(DISTINCT (ticker, trade_date)) FILTER (NOT rejected AND created_at IS NULL) AS inserted_keys,
    count(DISTINCT (ticker, trade_date)) FILTER (NOT rejected AND created_at IS NOT NULL) AS updated_keys
FROM ({_VALIDATED_ROWS}) GROUP BY load_id, rejected"""

MERGED_PRICES = f"""
WITH winners AS (
    SELECT ticker, trade_date, {BAR_VALUE_LIST}, ohlc_valid, coalesce(created_at, {TRIAL_TIMESTAMP}) AS created_at
    FROM ({_VALIDATED_ROWS}) WHERE NOT rejected
    QUALIFY stage_seq = max(stage_seq) OVER (PARTITION BY ticker, trade_date))
SELECT * EXCLUDE (is_new) FROM {upsert_sql("winners")}"""

INDICATORS_CHANGED_BY_LOADS = f"""
SELECT ticker, trade_date, {INDICATOR_LIST} FROM ({with_indicators(f"({MERGED_PRICES})")})
EXCEPT
SELECT ticker, trade_date, {INDICATOR_LIST} FROM ({with_indicators("daily_stock_price")})"""
