"""Shared fragments for the `*_sql` modules, which provide a DuckDB reference query for each Spark query.

The reference queries use none of the library's logic and are not designed to scale. Tests compare
the Spark results against them. Each table must be registered as a view under its own name.
"""

PRICE_NAMES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
)
BAR_VALUE_LIST = ", ".join([*PRICE_NAMES, "volume"])
INDICATOR_LIST = "daily_return, volume_change_rate, ma5, ma20, ma60, ma120"
ATTRIBUTE_LIST = "company_name, sector, industry, country, exchange"
TRIAL_TIMESTAMP = "TIMESTAMPTZ '2017-01-13 00:00:00+00'"
TICKER_WINDOW_SQL = "PARTITION BY ticker ORDER BY trade_date"

# Parquet statistics omit NaN, and DuckDB relies on them to constant-fold isnan. A string check avoids this.
IS_NAN = "contains({0}::VARCHAR, 'nan')"


def utc_day(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def format_price_columns(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in PRICE_NAMES)


def _rounded_quotient(dividend: str, divisor: str, unit: str, result_type: str) -> str:
    rounded_units = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"try_cast(try_cast(sign({dividend}) * sign({divisor}) * ({rounded_units}) AS DECIMAL(24,0)) * {unit} AS {result_type})"


def with_indicators(series: str, price: str = "adj_close_price") -> str:
    """Build SQL that adds six indicators to `series`, using integer arithmetic in units of 10^-20."""
    moving_averages = ", ".join(
        f"CASE WHEN row_number() OVER w >= {n} THEN "
        + _rounded_quotient(
            f"sum(units) OVER (w ROWS {n - 1} PRECEDING)",
            f"{n * 10**16}",
            "0.0001",
            "DECIMAL(12,4)",
        )
        + f" END AS ma{n}"
        for n in (5, 20, 60, 120)
    )
    price_change = "(units - lag(units) OVER w) * 1000000"
    volume_change = "(volume::HUGEINT - lag(volume) OVER w) * 10000"
    return f"""
    SELECT *,
        {_rounded_quotient(price_change, "lag(units) OVER w", "0.000001", "DECIMAL(10,6)")} AS daily_return,
        {_rounded_quotient(volume_change, "lag(volume::HUGEINT) OVER w", "0.0001", "DECIMAL(12,4)")}
            AS volume_change_rate,
        {moving_averages},
        coalesce(lag(units) OVER w != 0 AND daily_return IS NULL
                 OR lag(volume) OVER w != 0 AND volume_change_rate IS NULL, false) AS ratio_overflow
    FROM (SELECT *, replace({price}::DECIMAL(28,20)::VARCHAR, '.', '')::HUGEINT AS units FROM {series})
    WINDOW w AS ({TICKER_WINDOW_SQL})"""


def upsert_sql(batch: str, stored: str = "daily_stock_price") -> str:
    """Build SQL that upserts `batch` into `stored` by ticker and trade date, flagging batch rows with `is_new`."""
    return f"""(
    SELECT *, true AS is_new FROM {batch}
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM {stored} ANTI JOIN {batch} USING (ticker, trade_date))"""


ROUNDED_PRICES = format_price_columns("try_cast({0}::VARCHAR AS DECIMAL(12,4)) AS {0}")
STORAGE_CASTS = f"{ROUNDED_PRICES}, try_cast(trunc(volume) AS BIGINT) AS volume"
QUALIFY_LATEST_DELIVERY = (
    "QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY ticker, trade_date)"
)
IS_VALID_BAR = f"{format_price_columns('{0} >= 0', ' AND ')} AND volume >= 0 AND high_price >= low_price"

LANDED_BARS = f"""
SELECT *,
    CASE WHEN regexp_matches(bar_date, '^\\d{{4}}-\\d\\d-\\d\\d') AND bar_date[:4] != '0000'
         THEN try_cast(bar_date[:10] AS DATE) END AS trade_date,
    coalesce(ticker IS NOT NULL AND bar_date IS NOT NULL AND NOT {IS_NAN.format("volume")}
             AND NOT ({format_price_columns(IS_NAN, " OR ")}), false) AS complete,
    open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price AS ohlc_valid
FROM (SELECT ingest_seq, ticker, bar_date, raw_open AS open_price, raw_high AS high_price, raw_low AS low_price,
             raw_close AS close_price, raw_adj_close AS adj_close_price, raw_volume AS volume, landed_at
      FROM raw_bars)"""

DATED_BARS = f"SELECT * FROM ({LANDED_BARS}) WHERE complete AND trade_date IS NOT NULL"

LATEST_VALID_BARS = f"""
SELECT * FROM (SELECT * REPLACE ({STORAGE_CASTS}) FROM ({DATED_BARS})) WHERE {IS_VALID_BAR} {QUALIFY_LATEST_DELIVERY}"""

REFRESH_PLAN = """
SELECT ticker, count(trade_date) AS stored_rows,
    list(trade_date ORDER BY trade_date DESC)[2] AS refresh_start_date,
    if(refresh_start_date IS NULL, 'backfill', 'incremental') AS load_mode,
    coalesce(refresh_start_date, DATE '2015-01-01') AS start_date
FROM company LEFT JOIN daily_stock_price USING (ticker) WHERE is_active GROUP BY ticker"""

BARS_WITH_RETURNS = f"""
SELECT *, (adj_close_price * 10000)::BIGINT / nullif((lag(adj_close_price) OVER ({TICKER_WINDOW_SQL}) * 10000)::BIGINT, 0) - 1
    AS bar_return
FROM daily_stock_price"""

RETURNS = f"SELECT ticker, trade_date, bar_return FROM ({BARS_WITH_RETURNS}) WHERE bar_return IS NOT NULL"

HTML_TABLE_ROWS = r"""
SELECT page_id, url, fetched_at, (position - 1)::INTEGER AS row_no,
    [regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')
     FOR cell IN regexp_extract_all(markup, '(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]\s*>', 1)] AS cells
FROM roster_pages,
    unnest(regexp_extract_all(regexp_extract(html, '(?is)<table(?:\s[^>]*)?>(.*?)</table\s*>', 1),
                              '(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>', 1)) WITH ORDINALITY AS listed(markup, position)"""

SYMBOL_COLUMNS = f"""
SELECT page_id, list_position(cells, 'Symbol') AS place FROM ({HTML_TABLE_ROWS}) WHERE row_no = 0 AND place > 0"""

ROSTER_ENTRIES = f"""
SELECT page_id, row_no, url, fetched_at, cells[place] AS symbol, replace(symbol, '.', '-') AS ticker
FROM ({HTML_TABLE_ROWS}) JOIN ({SYMBOL_COLUMNS}) USING (page_id) WHERE row_no > 0 AND symbol != ''"""

LATEST_PAGES = "SELECT max(page_id) AS page_id FROM roster_pages GROUP BY url"
LATEST_ROSTER_ENTRIES = (
    f"SELECT * FROM ({ROSTER_ENTRIES}) WHERE page_id IN ({LATEST_PAGES})"
)
ROSTER_IS_UNREADABLE = (
    f"EXISTS (FROM ({LATEST_PAGES}) ANTI JOIN ({SYMBOL_COLUMNS}) USING (page_id))"
)

PARSED_FETCHES = """
SELECT *, profile IS NOT NULL AS succeeded,
    CASE WHEN profile IS NOT NULL
         THEN coalesce(nullif(profile ->> 'longName', ''), nullif(profile ->> 'shortName', ''), ticker)
    END AS company_name,
    profile ->> 'sector' AS sector, profile ->> 'industry' AS industry,
    profile ->> 'country' AS country, profile ->> 'exchange' AS exchange
FROM (SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{]') THEN payload END AS profile
      FROM profile_fetches)"""

PROFILE_REQUESTS = f"""
SELECT ticker, round_no, attempts, succeeded, {ATTRIBUTE_LIST},
    if(succeeded, NULL, error_type) AS error_type, if(succeeded, NULL, error_msg) AS error_msg
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, round_no ORDER BY fetch_id)::INTEGER AS attempts
      FROM ({PARSED_FETCHES}))
WHERE attempts <= 3
WINDOW request AS (PARTITION BY ticker, round_no)
QUALIFY attempts = coalesce(min(attempts) FILTER (succeeded) OVER request, max(attempts) OVER request)"""

COMPANY_IS_OVERLONG = """coalesce(length(ticker) > 10 OR length(company_name) > 200 OR length(sector) > 100
    OR length(industry) > 100 OR length(country) > 50 OR length(exchange) > 50, false)"""

ROUNDED_STAGED_PRICES = f"SELECT * REPLACE ({ROUNDED_PRICES}, coalesce(ohlc_valid, true) AS ohlc_valid) FROM staged_prices"
