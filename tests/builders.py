"""Builders for small test datasets. All tickers, companies, pages and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from closebell import tables
from closebell.tables import PRICE_FIELDS, Table

NOW = datetime(2020, 6, 1, 12, tzinfo=UTC)
PAST_TIMESTAMP = datetime(2016, 1, 1, tzinfo=UTC)

TABLES = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(10,6)": pa.decimal128(10, 6),
}


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 2016-01-01."""
    return date(2015, 12, 31) + timedelta(days=day_number)


def company(ticker: str, is_active: bool = True, **values) -> dict:
    return {
        "ticker": ticker,
        "company_name": f"{ticker} Works",
        "is_active": is_active,
    } | values


def stored_bar(
    ticker: str, day_number: int, price: object = 10, volume: int = 100, **values
) -> dict:
    prices = dict.fromkeys(PRICE_FIELDS, Decimal(str(price)))
    defaults = {"volume": volume, "ohlc_valid": True, "created_at": PAST_TIMESTAMP}
    return (
        {"ticker": ticker, "trade_date": day(day_number)} | prices | defaults | values
    )


def raw_bar(ticker: str | None, day_number: int, price: float = 10.0, **values) -> dict:
    prices = dict.fromkeys(
        ("raw_open", "raw_high", "raw_low", "raw_close", "raw_adj_close"), float(price)
    )
    return (
        {
            "ticker": ticker,
            "bar_date": str(day(day_number)),
            "raw_volume": 100.0,
            "landed_at": NOW,
        }
        | prices
        | values
    )


def staged_bar(
    load_id: int, ticker: str | None, day_number: int, price: float = 10.0, **values
) -> dict:
    prices = dict.fromkeys(PRICE_FIELDS, float(price))
    return (
        {
            "load_id": load_id,
            "ticker": ticker,
            "trade_date": day(day_number),
            "volume": 100,
        }
        | prices
        | values
    )


def roster_page(url: str, symbols: Iterable[str], **values) -> dict:
    body = "".join(
        f"<tr><td>Some name</td><td>{symbol}</td></tr>" for symbol in symbols
    )
    html = f"<html><table><tr><th>Name</th><th>Symbol</th></tr>{body}</table></html>"
    return {"url": url, "fetched_at": PAST_TIMESTAMP, "html": html} | values


def fetch_row(ticker: str, payload: dict | str | None, **values) -> dict:
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "ticker": ticker,
        "round_no": 1,
        "fetched_at": PAST_TIMESTAMP,
        "payload": payload_text,
    } | values


def ledger_row(job_id: int, job_status: str = "success", **values) -> dict:
    return {
        "job_id": job_id,
        "job_name": "stock_etl",
        "started_at": PAST_TIMESTAMP,
        "job_status": job_status,
    } | values


def add_row_numbers(table: Table, rows: Iterable[dict]) -> list[dict]:
    """Fill the table's first column with the 1-based row number in rows that do not set it."""
    return [
        {next(iter(table.columns)): row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]


def create_df(spark, table: Table, rows: Iterable[dict]) -> DataFrame:
    return table.rows(spark, add_row_numbers(table, rows))


def write_rows(path: Path, table: Table, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(add_row_numbers(table, rows), schema), path)


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    for name, rows in rows_by_table.items():
        write_rows(data_dir / TABLES[name].file_name, TABLES[name], rows)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples sorted with nulls first, or as scalars for a single column."""
    arrow_table = df.select(*columns).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return (
        [row[0] for row in sorted_rows] if arrow_table.num_columns == 1 else sorted_rows
    )
