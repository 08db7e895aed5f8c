"""DuckDB queries for the tables parsed from raw roster pages and provider responses."""

from closebell.sql_fragments import PROFILE_REQUESTS, ROSTER_ENTRIES

_NUMERIC_FIELDS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close_price",
    "Volume": "volume",
}

_NUMERIC_EXPRS = ", ".join(
    f"[n FOR n IN [try_cast(cells[list_position(header, '{field}')] AS DOUBLE)] IF isfinite(n)][1] AS {name}"
    for field, name in _NUMERIC_FIELDS.items()
)

PAGE_MEMBERS = f"SELECT page_id, row_no, url, symbol, ticker FROM ({ROSTER_ENTRIES})"

PROFILE_OUTCOMES = PROFILE_REQUESTS

RESPONSE_LINES = r"""
SELECT *, string_split(lines[1], ',') AS header, [l FOR l IN lines[2:] IF l != '' AND l[1] != ','] AS bar_lines
FROM (SELECT *, regexp_split_to_array(payload, '\r?\n') AS lines FROM bar_fetches)"""

FLATTENED_RESPONSES = f"""
SELECT fetch_id, bar_no::INTEGER AS bar_no, ticker, cells[list_position(header, 'Date')] AS bar_date, {_NUMERIC_EXPRS}
FROM (SELECT *, string_split(line, ',') AS cells
      FROM ({RESPONSE_LINES}), unnest(bar_lines) WITH ORDINALITY AS bars(line, bar_no))
WHERE list_has_all(header, {["Date", *_NUMERIC_FIELDS]})"""
