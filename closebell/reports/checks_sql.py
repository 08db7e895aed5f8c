"""DuckDB queries for the data quality checks."""

from closebell.sql_fragments import (
    IS_NAN,
    PARSED_FETCHES,
    PRICE_NAMES,
    ROUNDED_STAGED_PRICES,
)

PRICE_RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT stage_seq, '{rule_name}' AS rule_name, load_id FROM ({ROUNDED_STAGED_PRICES}) WHERE {condition}"
    for rule_name, condition in {
        "negative_open": "open_price < 0",
        "negative_high": "high_price < 0",
        "negative_low": "low_price < 0",
        "negative_close": "close_price < 0",
        "negative_adj_close": "adj_close_price < 0",
        "negative_volume": "volume < 0",
        "high_below_low": "high_price < low_price",
        "flag_mismatch": """ohlc_valid AND (low_price > open_price OR low_price > high_price OR low_price > close_price
                                            OR high_price < open_price OR high_price < close_price)""",
    }.items()
)


def _build_column_checks(
    table: str,
    id_col: str,
    rule_name: str,
    conditions: dict[str, str],
    subquery: str = "",
) -> list[str]:
    return [
        f"""SELECT '{table}' AS source_table, {id_col} AS row_id, '{column}' AS column_name, '{rule_name}' AS rule_name
        FROM {subquery or table} WHERE {condition}"""
        for column, condition in conditions.items()
    ]


def _null_checks(*columns: str) -> dict[str, str]:
    return {column: f"{column} IS NULL" for column in columns}


def _length_checks(expr_template: str = "{}", **max_lengths: int) -> dict[str, str]:
    return {
        column: f"length({expr_template.format(column)}) > {max_length}"
        for column, max_length in max_lengths.items()
    }


_PRICE_NULL_CHECKS = {
    column: f"{column} IS NULL OR {IS_NAN.format(column)}" for column in PRICE_NAMES
}
_PRICE_OVERFLOW_CHECKS = {
    column: f"NOT {IS_NAN.format(column)} AND try_cast({column}::VARCHAR AS DECIMAL(12,4)) IS NULL"
    for column in PRICE_NAMES
}
_REPORT_NULL_CHECKS = _null_checks(
    "job_id", "pipeline_step", "task_name", "error_type", "error_msg"
)
_REPORT_LENGTH_CHECKS = _length_checks(
    ticker=10, pipeline_step=20, task_name=100, error_type=100
)
_MESSAGE_NULL_CHECKS = {
    "job_name": "msg_kind = 'start' AND job_name IS NULL",
    "job_status": "msg_kind = 'finish' AND job_status IS NULL",
}
_PROFILE_LENGTH_CHECKS = _length_checks(ticker=10) | _length_checks(
    "profile ->> '{}'",
    longName=200,
    shortName=200,
    sector=100,
    industry=100,
    country=50,
    exchange=50,
)

COLUMN_VIOLATIONS = " UNION ".join(
    [
        *_build_column_checks(
            "staged_prices",
            "stage_seq",
            "not_null",
            _null_checks("ticker", "trade_date", "volume"),
        ),
        *_build_column_checks(
            "staged_prices", "stage_seq", "not_null", _PRICE_NULL_CHECKS
        ),
        *_build_column_checks(
            "staged_prices", "stage_seq", "out_of_range", _PRICE_OVERFLOW_CHECKS
        ),
        *_build_column_checks(
            "staged_prices", "stage_seq", "too_long", _length_checks(ticker=10)
        ),
        *_build_column_checks(
            "pending_errors", "msg_id", "not_null", _REPORT_NULL_CHECKS
        ),
        *_build_column_checks(
            "pending_errors", "msg_id", "too_long", _REPORT_LENGTH_CHECKS
        ),
        *_build_column_checks(
            "run_messages", "msg_id", "not_null", _MESSAGE_NULL_CHECKS
        ),
        *_build_column_checks(
            "run_messages",
            "msg_id",
            "too_long",
            _length_checks(job_status=20, job_name=100),
        ),
        *_build_column_checks(
            "profile_fetches",
            "fetch_id",
            "too_long",
            _PROFILE_LENGTH_CHECKS,
            f"({PARSED_FETCHES})",
        ),
    ]
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, ({key_expr})::VARCHAR AS row_key, count(*) AS copies
    FROM {table} WHERE row_key IS NOT NULL GROUP BY row_key HAVING copies > 1"""
    for table, key_expr in {
        "company": "ticker",
        "daily_stock_price": "ticker || '|' || trade_date",
        "staged_prices": "ticker || '|' || trade_date",
        "etl_job_history": "job_id",
        "etl_error_log": "error_id",
        "run_messages": "msg_id",
        "pending_errors": "msg_id",
    }.items()
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, {key}::VARCHAR AS missing_key, '{parent}' AS parent_table,
        count(*) AS orphan_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for parent, key, children in [
        ("company", "ticker", ["raw_bars", "staged_prices", "daily_stock_price"]),
        (
            "etl_job_history",
            "job_id",
            ["etl_error_log", "pending_errors", "run_messages"],
        ),
    ]
    for child in children
)

AUDIT_RULE_VIOLATIONS = """
SELECT 'run_messages' AS source_table, msg_id, 'bad_status' AS rule_name, job_id FROM run_messages
WHERE msg_kind = 'finish' AND job_status NOT IN ('running', 'success', 'failed', 'partial_success')
UNION
SELECT 'run_messages', msg_id, 'ends_before_start', job_id FROM run_messages JOIN etl_job_history USING (job_id)
WHERE msg_kind = 'finish' AND sent_at < started_at
UNION
SELECT 'pending_errors', msg_id, 'bad_step', job_id FROM pending_errors
WHERE pipeline_step NOT IN ('extract', 'transform', 'load')"""
