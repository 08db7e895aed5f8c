"""DuckDB query for the outcome of each daily delivery run."""

from closebell.sql_fragments import LANDED_BARS, IS_VALID_BAR, STORAGE_CASTS, utc_day

DELIVERY_OUTCOMES = f"""
WITH days AS (
    SELECT {utc_day("landed_at")} AS run_day, count(DISTINCT ticker)::INTEGER AS total,
        count(DISTINCT ticker) FILTER (complete)::INTEGER AS successes,
        CASE WHEN bool_or(complete AND trade_date IS NULL) THEN 'transform'
             WHEN bool_or(complete AND ({IS_VALID_BAR}) IS NOT TRUE) THEN 'load' END AS pipeline_step
    FROM (SELECT * REPLACE ({STORAGE_CASTS}) FROM ({LANDED_BARS})) SEMI JOIN company USING (ticker)
    GROUP BY run_day)
SELECT run_day, if(pipeline_step IS NULL, 'success', 'failed') AS job_status,
    if(pipeline_step IS NULL, total, NULL) AS total_record,
    if(pipeline_step IS NULL, successes, NULL) AS success_record,
    if(pipeline_step IS NULL, 0, NULL) AS failed_record,
    pipeline_step,
    CASE pipeline_step WHEN 'transform' THEN 'transform_daily_stock_price' WHEN 'load' THEN 'load_stock_info' END
        AS task_name
FROM days"""
