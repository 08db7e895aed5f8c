"""DuckDB queries for the job health reports."""

from closebell.sql_fragments import utc_day

DAILY_HEALTH = f"""
SELECT job_name, {utc_day("started_at")} AS run_day, count(*) AS run_count,
    count(*) FILTER (job_status = 'success') AS success_runs,
    count(*) FILTER (job_status = 'partial_success') AS partial_runs,
    count(*) FILTER (job_status = 'failed') AS failed_runs,
    count(*) FILTER (job_status = 'running') AS open_runs,
    sum(coalesce(total_record, 0))::BIGINT AS total_tickers, sum(coalesce(failed_record, 0))::BIGINT AS failed_tickers,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds FROM etl_job_history) GROUP BY ALL"""

ERROR_SUMMARY = """
SELECT job_name, pipeline_step, task_name, error_type, count(*) AS error_count, count(DISTINCT job_id) AS run_count,
    count(DISTINCT ticker) AS ticker_count, count(*) - count(ticker) AS fatal_count,
    min(occurred_at) AS first_at, max(occurred_at) AS last_at,
    last(error_msg ORDER BY occurred_at, error_id) AS last_msg
FROM etl_error_log LEFT JOIN etl_job_history USING (job_id) GROUP BY ALL"""

FAILURE_STREAKS = f"""
WITH errors AS (
    SELECT ticker, task_name, {utc_day("occurred_at")} AS failing_day
    FROM etl_error_log WHERE ticker IS NOT NULL AND pipeline_step = 'extract')
SELECT ticker, task_name, min(failing_day) AS first_day, max(failing_day) AS last_day,
    count(DISTINCT failing_day)::INTEGER AS day_count, count(*) AS error_count
FROM (SELECT *, failing_day - dense_rank() OVER (PARTITION BY ticker, task_name ORDER BY failing_day)::INTEGER AS streak
      FROM errors)
GROUP BY ticker, task_name, streak HAVING day_count >= 2"""

JOB_HISTORY_FINDINGS = """
WITH runs AS (
    SELECT run.*, count(ticker) AS ticker_errors, count(error_id) - count(ticker) AS fatal_errors
    FROM etl_job_history run LEFT JOIN etl_error_log USING (job_id) GROUP BY ALL)
""" + " UNION ALL ".join(
    f"SELECT job_id, '{finding}' AS finding, job_status, ticker_errors, fatal_errors FROM runs WHERE {condition}"
    for finding, condition in {
        "abandoned": "job_status = 'running' AND started_at + INTERVAL 24 HOUR < (SELECT max(started_at) FROM runs)",
        "failed_without_cause": "job_status = 'failed' AND fatal_errors = 0",
        "error_count_mismatch": "failed_record != ticker_errors",
        "uncounted_tickers": "total_record != success_record::BIGINT + failed_record",
    }.items()
)
