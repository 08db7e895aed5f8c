"""DuckDB reference query for the company table after the profile stream has processed all input."""

from closebell.sql_fragments import ATTRIBUTE_LIST, COMPANY_IS_OVERLONG, PARSED_FETCHES

STREAMED_COMPANIES = f"""
WITH profiles AS (
    SELECT ticker, {ATTRIBUTE_LIST}, true AS is_active FROM ({PARSED_FETCHES})
    WHERE succeeded AND NOT {COMPANY_IS_OVERLONG} QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ticker))
SELECT * FROM profiles UNION ALL SELECT * FROM company ANTI JOIN profiles USING (ticker)"""
