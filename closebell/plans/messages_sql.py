"""DuckDB queries for the job history and error log after pending messages are applied."""

JOB_HISTORY_AFTER_STARTS = """
SELECT * FROM etl_job_history
UNION ALL BY NAME
SELECT (SELECT coalesce(max(job_id), 0) FROM etl_job_history) + row_number() OVER (ORDER BY msg_id) AS job_id,
    job_name, sent_at AS started_at, 'running' AS job_status
FROM (SELECT DISTINCT * FROM run_messages) WHERE msg_kind = 'start' AND length(job_name) <= 100"""

JOB_HISTORY_AFTER_FINISHES = """
WITH closed AS (
    SELECT job_id, run.job_name, started_at, sent_at AS ended_at,
        m.job_status, m.total_record, m.success_record, m.failed_record
    FROM run_messages m JOIN etl_job_history run USING (job_id)
    WHERE msg_kind = 'finish' AND sent_at >= started_at
      AND m.job_status IN ('running', 'success', 'failed', 'partial_success')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY sent_at DESC, msg_id DESC) = 1)
SELECT * FROM closed UNION ALL SELECT * FROM etl_job_history ANTI JOIN closed USING (job_id)"""

ERROR_LOG_AFTER_REPORTS = """
SELECT * FROM etl_error_log
UNION ALL
SELECT (SELECT coalesce(max(error_id), 0) FROM etl_error_log) + row_number() OVER (ORDER BY msg_id),
    job_id, ticker, pipeline_step, task_name, error_type, error_msg, sent_at
FROM (SELECT DISTINCT * FROM pending_errors) SEMI JOIN etl_job_history USING (job_id)
WHERE pipeline_step IN ('extract', 'transform', 'load') AND length(task_name) <= 100 AND length(error_type) <= 100
  AND error_msg IS NOT NULL AND coalesce(length(ticker), 0) <= 10"""
