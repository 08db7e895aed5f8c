"""DuckDB queries for the rebuilt, merged and repaired indicator rows."""

from closebell.sql_fragments import (
    INDICATOR_LIST,
    ROUNDED_STAGED_PRICES,
    TRIAL_TIMESTAMP,
    upsert_sql,
    with_indicators,
)

_CORRECTION_CTES = f"""
WITH corrections AS (
    SELECT ticker, trade_date, adj_close_price, volume FROM ({ROUNDED_STAGED_PRICES}) SEMI JOIN company USING (ticker)
    WHERE trade_date IS NOT NULL AND volume >= 0 AND adj_close_price >= 0
    QUALIFY stage_seq = max(stage_seq) OVER (PARTITION BY ticker, trade_date)),
earlier AS ({with_indicators("daily_stock_price")}),
later AS ({with_indicators(upsert_sql("corrections"))})"""

REBUILT_INDICATORS = f"SELECT ticker, trade_date, {INDICATOR_LIST} FROM ({with_indicators('daily_stock_price')})"

MERGED_INDICATORS = f"""{_CORRECTION_CTES},
merged AS (
    SELECT ticker, trade_date, {INDICATOR_LIST} FROM later WHERE is_new
    UNION ALL
    SELECT ticker, trade_date, {INDICATOR_LIST} FROM earlier ANTI JOIN corrections USING (ticker, trade_date))
SELECT merged.*, coalesce(created_at, {TRIAL_TIMESTAMP}) AS created_at
FROM merged LEFT JOIN daily_stock_price USING (ticker, trade_date)"""

REPAIRED_INDICATORS = f"""{_CORRECTION_CTES},
changed AS (
    SELECT ticker, trade_date, {INDICATOR_LIST} FROM later
    EXCEPT
    SELECT ticker, trade_date, {INDICATOR_LIST} FROM earlier)
SELECT changed.*, is_new AS is_corrected FROM changed JOIN later USING (ticker, trade_date)"""

_MISMATCH_COUNT_EXPR = " + ".join(
    f"(due.{name} IS DISTINCT FROM held.{name})::INTEGER"
    for name in INDICATOR_LIST.split(", ")
)

INDICATOR_MISMATCHES = f"""
SELECT ticker, trade_date,
    CASE WHEN held.ticker IS NULL THEN 'missing' WHEN due.ticker IS NULL THEN 'orphan'
         WHEN {_MISMATCH_COUNT_EXPR} > 0 THEN 'stale' END AS finding,
    if(finding = 'stale', {_MISMATCH_COUNT_EXPR}, NULL) AS stale_values,
    due.* EXCLUDE (ticker, trade_date), coalesce(created_at, {TRIAL_TIMESTAMP}) AS created_at
FROM ({REBUILT_INDICATORS}) due FULL JOIN daily_stock_indicator held USING (ticker, trade_date)
WHERE finding IS NOT NULL"""
