"""Brute-force DuckDB queries for peer correlations and co-movement groups, intended for small tables."""

from closebell.sql_fragments import RETURNS

_CORRELATIONS = f"""
WITH moves AS (SELECT * FROM ({RETURNS}) JOIN company USING (ticker))
SELECT a.ticker, b.ticker AS peer_ticker, count(*) AS common_days, corr(a.bar_return, b.bar_return) AS correlation
FROM moves a JOIN moves b USING (industry, trade_date) WHERE a.ticker != b.ticker
GROUP BY ALL
HAVING common_days >= 60 AND min(a.bar_return) < max(a.bar_return) AND min(b.bar_return) < max(b.bar_return)"""

BEST_PEERS = f"""
SELECT ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer_ticker)::INTEGER AS peer_rank,
    peer_ticker, common_days, correlation
FROM ({_CORRELATIONS}) QUALIFY peer_rank <= 5"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS (SELECT ticker, peer_ticker FROM ({_CORRELATIONS}) WHERE correlation >= 0.6),
reach AS (
    SELECT ticker, ticker AS reached FROM links
    UNION
    SELECT reach.ticker, peer_ticker FROM reach JOIN links ON links.ticker = reached)
SELECT *
FROM (SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker)
JOIN (SELECT ticker, count(*) AS link_count FROM links GROUP BY ticker) USING (ticker)"""
