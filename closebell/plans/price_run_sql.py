"""DuckDB queries for the price run's output and audit records."""

from closebell.sql_fragments import (
    BAR_VALUE_LIST,
    INDICATOR_LIST,
    LANDED_BARS,
    QUALIFY_LATEST_DELIVERY,
    REFRESH_PLAN,
    IS_VALID_BAR,
    STORAGE_CASTS,
    TRIAL_TIMESTAMP,
    upsert_sql,
    with_indicators,
)

_BATCH_IS_REJECTED = f"""(EXISTS (FROM taken WHERE trade_date IS NULL)
    OR EXISTS (FROM batch WHERE ratio_overflow OR ({IS_VALID_BAR}) IS NOT TRUE))"""


def build_batch_ctes(plan: str = REFRESH_PLAN, landed: str = LANDED_BARS) -> str:
    """Build a WITH clause whose final CTE, `batch`, holds a run's deduplicated, rounded bars with indicators."""
    return f"""
    WITH planned AS ({plan}),
    taken AS (SELECT * FROM ({landed}) JOIN planned USING (ticker) WHERE complete),
    winners AS (
        SELECT ticker, trade_date, ohlc_valid, try_cast(adj_close_price::VARCHAR AS DECIMAL(28,20)) AS exact,
            {STORAGE_CASTS}
        FROM taken WHERE trade_date >= start_date {QUALIFY_LATEST_DELIVERY}),
    history AS (
        SELECT ticker, trade_date, volume, adj_close_price::DECIMAL(28,20) AS exact
        FROM daily_stock_price JOIN planned USING (ticker) WHERE load_mode = 'incremental'),
    batch AS (SELECT * FROM ({with_indicators(upsert_sql("winners", "history"), "exact")}) WHERE is_new)"""


def loaded_bars_sql(plan: str = REFRESH_PLAN, landed: str = LANDED_BARS) -> str:
    """Build a query for the bars a run loads. It returns no rows if the batch fails validation."""
    return f"""{build_batch_ctes(plan, landed)}
    SELECT ticker, trade_date, {BAR_VALUE_LIST}, ohlc_valid, {INDICATOR_LIST} FROM batch
    WHERE NOT {_BATCH_IS_REJECTED}"""


def with_created_at(bars_sql: str) -> str:
    return f"""
    SELECT bars.*, coalesce(stored.created_at, {TRIAL_TIMESTAMP}) AS created_at
    FROM ({bars_sql}) bars LEFT JOIN daily_stock_price stored USING (ticker, trade_date)"""


REFRESHED_BARS = with_created_at(loaded_bars_sql())

BACKFILLED_BARS = loaded_bars_sql(
    "SELECT ticker, 'backfill' AS load_mode, DATE '2015-01-01' AS start_date FROM company WHERE is_active"
)

TICKER_OUTCOMES = f"""
SELECT planned.ticker, load_mode, count(trade_date) AS delivered,
    count(DISTINCT trade_date) FILTER (complete) AS loadable
FROM ({REFRESH_PLAN}) planned
LEFT JOIN ({LANDED_BARS}) bars ON bars.ticker = planned.ticker AND trade_date >= start_date
GROUP BY ALL"""

EXTRACT_AUDIT = f"""
WITH outcomes AS ({TICKER_OUTCOMES}),
counts AS (
    SELECT count(*)::INTEGER AS total_record, count(*) FILTER (loadable > 0)::INTEGER AS success_record,
        count(*) FILTER (delivered = 0)::INTEGER AS failed_record
    FROM outcomes),
errors AS (
    SELECT ticker, 'extract' AS pipeline_step, 'extract_daily_stock_info' AS task_name, 'NoDataReturned' AS error_type
    FROM outcomes WHERE delivered = 0)
SELECT (SELECT coalesce(max(job_id), 0) + 1 FROM etl_job_history) AS job_id,
    if(failed_record > 0, 'partial_success', 'success') AS job_status, *
FROM counts LEFT JOIN errors ON true"""

PRICE_RUN_OUTCOME = f"""{build_batch_ctes()},
audit AS (SELECT DISTINCT job_id, job_status, total_record, success_record, failed_record FROM ({EXTRACT_AUDIT}))
SELECT * FROM audit WHERE NOT {_BATCH_IS_REJECTED}
UNION ALL
SELECT job_id, 'failed', NULL, NULL, NULL FROM audit WHERE {_BATCH_IS_REJECTED}"""

BAR_RECONCILIATION = f"""
WITH extracted AS (
    SELECT planned.ticker, count(ingest_seq) AS extracted_rows, count(*) FILTER (NOT complete) AS dropped_rows,
        count(*) FILTER (complete AND NOT ohlc_valid) AS flagged_rows
    FROM ({REFRESH_PLAN}) planned
    LEFT JOIN ({LANDED_BARS}) bars ON bars.ticker = planned.ticker AND coalesce(trade_date >= start_date, true)
    GROUP BY ALL)
SELECT ticker, job_id, job_status, extracted_rows, dropped_rows, flagged_rows,
    count(trade_date) AS loaded_rows, count(*) FILTER (NOT ohlc_valid) AS loaded_flagged_rows
FROM ({PRICE_RUN_OUTCOME}), extracted LEFT JOIN ({loaded_bars_sql()}) USING (ticker)
GROUP BY ALL"""
