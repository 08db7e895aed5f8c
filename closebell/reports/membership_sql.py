"""DuckDB queries for index membership, profile history and index returns."""

from closebell.sql_fragments import (
    ATTRIBUTE_LIST,
    PROFILE_REQUESTS,
    RETURNS,
    ROSTER_ENTRIES,
    utc_day,
)

_MEMBERS = f"SELECT DISTINCT url, page_id, fetched_at, ticker FROM ({ROSTER_ENTRIES})"

MEMBERSHIP_PERIODS = f"""
WITH members AS ({_MEMBERS}),
snapshots AS (
    SELECT page_id, lag(page_id) OVER w AS page_before, lead(fetched_at) OVER w AS next_fetched_at
    FROM (SELECT DISTINCT url, page_id, fetched_at FROM members) WINDOW w AS (PARTITION BY url ORDER BY page_id)),
marked AS (
    SELECT *, coalesce(lag(page_id) OVER (PARTITION BY url, ticker ORDER BY page_id) != page_before, true) AS joins
    FROM members JOIN snapshots USING (page_id))
SELECT url, ticker, min(page_id) AS first_page_id, first(fetched_at ORDER BY page_id) AS joined_at,
    last(next_fetched_at ORDER BY page_id) AS left_at, count(*) AS page_count
FROM (SELECT *, sum(joins::INTEGER) OVER (PARTITION BY url, ticker ORDER BY page_id) AS spell FROM marked)
GROUP BY url, ticker, spell"""

PROFILE_VERSIONS = f"""
SELECT ticker, round_no AS from_round, lead(round_no) OVER (PARTITION BY ticker ORDER BY round_no) AS to_round,
    {ATTRIBUTE_LIST}
FROM (SELECT * FROM ({PROFILE_REQUESTS}) WHERE succeeded
      QUALIFY [{ATTRIBUTE_LIST}]
          IS DISTINCT FROM lag([{ATTRIBUTE_LIST}]) OVER (PARTITION BY ticker ORDER BY round_no))"""

INDEX_RETURNS = f"""
WITH members AS ({_MEMBERS}),
in_force AS (
    SELECT url, trade_date, max(page_id) AS page_id
    FROM (SELECT DISTINCT url, page_id, fetched_at FROM members)
    JOIN (SELECT DISTINCT trade_date FROM daily_stock_price) ON {utc_day("fetched_at")} < trade_date
    GROUP BY ALL)
SELECT url, trade_date, count(*) AS member_count, count(bar_return) AS return_count, avg(bar_return) AS mean_return
FROM in_force JOIN members USING (url, page_id) LEFT JOIN ({RETURNS}) USING (ticker, trade_date)
GROUP BY ALL HAVING return_count > 0"""
