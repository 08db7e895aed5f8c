"""DuckDB query for the job history after a company run overlaps a price run."""

from closebell.plans.company_run_sql import COMPANY_RUN_RECORD, SYNCED_COMPANIES
from closebell.plans.price_run_sql import PRICE_RUN_OUTCOME, loaded_bars_sql
from closebell.sql_fragments import upsert_sql

_OUTCOME_COLUMNS = "job_status, total_record, success_record, failed_record"

JOB_HISTORY_AFTER_OVERLAP = f"""
WITH prices AS ({PRICE_RUN_OUTCOME}), written AS ({loaded_bars_sql()}),
companies AS (SELECT DISTINCT {_OUTCOME_COLUMNS} FROM ({COMPANY_RUN_RECORD})),
synced AS (SELECT count(*) AS active_companies FROM ({SYNCED_COMPANIES}) WHERE is_active)
SELECT job_id, 'stock_etl' AS job_name, {_OUTCOME_COLUMNS}, failed_record::BIGINT AS ticker_errors, active_companies,
    (SELECT count(*) FROM {upsert_sql("written")}) AS price_rows
FROM prices, synced
UNION ALL
SELECT (SELECT job_id + 1 FROM prices), 'company_etl', {_OUTCOME_COLUMNS}, failed_record, active_companies,
    (SELECT count(*) FROM daily_stock_price)
FROM companies, synced
UNION ALL
SELECT job_id, job_name, {_OUTCOME_COLUMNS}, if(job_status = 'failed', NULL, count(ticker)), NULL, NULL
FROM etl_job_history LEFT JOIN etl_error_log USING (job_id) GROUP BY job_id, job_name, {_OUTCOME_COLUMNS}"""
