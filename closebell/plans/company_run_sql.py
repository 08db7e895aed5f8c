"""DuckDB queries for the company sync job's output and audit records."""

from closebell.sql_fragments import (
    ATTRIBUTE_LIST,
    COMPANY_IS_OVERLONG,
    LATEST_ROSTER_ENTRIES,
    PROFILE_REQUESTS,
    ROSTER_IS_UNREADABLE,
)

_COMPANY_RUN_CTES = f"""
WITH latest AS (SELECT * FROM ({PROFILE_REQUESTS}) QUALIFY round_no = max(round_no) OVER (PARTITION BY ticker)),
entries AS (SELECT * FROM ({LATEST_ROSTER_ENTRIES}) LEFT JOIN latest USING (ticker)),
profiles AS (SELECT DISTINCT ticker, {ATTRIBUTE_LIST}, true AS is_active FROM entries WHERE succeeded),
run AS (
    SELECT {ROSTER_IS_UNREADABLE} AS broken, EXISTS (FROM entries WHERE {COMPANY_IS_OVERLONG}) AS overlong,
        count(*)::INTEGER AS total, count(*) FILTER (succeeded)::INTEGER AS successes
    FROM entries)"""

SYNCED_COMPANIES = f"""{_COMPANY_RUN_CTES},
merged AS (
    SELECT * FROM profiles
    UNION ALL
    SELECT * REPLACE (is_active AND ticker IN (SELECT ticker FROM entries) AS is_active)
    FROM company ANTI JOIN profiles USING (ticker))
SELECT merged.* FROM merged, run WHERE NOT (broken OR overlong OR successes = 0)
UNION ALL
SELECT company.* FROM company, run WHERE broken OR overlong OR successes = 0"""

COMPANY_RUN_RECORD = f"""{_COMPANY_RUN_CTES},
errors AS (
    SELECT ticker, 'extract' AS pipeline_step, 'extract_company_info' AS task_name, error_type AS fetch_error
    FROM entries WHERE succeeded IS NOT TRUE)
SELECT if(total > successes, 'partial_success', 'success') AS job_status,
    total AS total_record, successes AS success_record, total - successes AS failed_record, errors.*
FROM run LEFT JOIN errors ON true WHERE NOT (broken OR overlong)
UNION ALL
SELECT 'failed', NULL, NULL, NULL, NULL,
    if(broken, 'extract', 'load'), if(broken, 'get_company_list', 'load_company_info'), NULL
FROM run WHERE broken OR overlong"""

ROSTER_CHANGES = f"""
WITH listed AS (SELECT ticker, count(DISTINCT url) AS list_count FROM ({LATEST_ROSTER_ENTRIES}) GROUP BY ticker)
SELECT * FROM (
    SELECT ticker, 'add' AS change_kind, list_count FROM listed ANTI JOIN company USING (ticker)
    UNION ALL SELECT ticker, 'reactivate', list_count FROM listed JOIN company USING (ticker) WHERE NOT is_active
    UNION ALL SELECT ticker, 'deactivate', 0 FROM company ANTI JOIN listed USING (ticker) WHERE is_active)
WHERE EXISTS (FROM listed) AND NOT {ROSTER_IS_UNREADABLE}"""
