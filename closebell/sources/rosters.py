"""Parse index constituents from landed snapshots of the web pages that list them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.companies import normalize_ticker
from closebell.functions.markup import (
    cell_text,
    extract_first_table_rows,
    extract_row_cells,
)
from closebell.session import materialize

# Header of the HTML table column that lists the constituents.
SYMBOL_HEADER = "Symbol"


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest snapshot of each URL, selected by `page_id` without reading the HTML."""
    latest_ids_df = pages.groupBy("url").agg(F.max("page_id").alias("page_id"))
    return pages.join(latest_ids_df, "page_id", "left_semi")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with `symbols`, the values in the Symbol column of the page's first table.

    A page without that table or header gets null `symbols` and a `reason`. Parsing is expensive
    and greatly reduces the data size, so the result is materialized for downstream steps.
    """
    header = F.transform(extract_row_cells(F.get("table_rows", 0)), cell_text)
    tables_df = pages.withColumn(
        "table_rows", extract_first_table_rows(F.col("html"))
    ).withColumn("position", F.array_position(header, SYMBOL_HEADER).cast("int"))
    body_rows = F.expr("slice(table_rows, 2, size(table_rows))")
    symbols = F.transform(
        body_rows,
        lambda row: cell_text(F.get(extract_row_cells(row), F.col("position") - 1)),
    )
    reason = F.expr(
        "CASE WHEN position IS NULL THEN 'no_table' WHEN position = 0 THEN 'no_symbol_header' END"
    )
    parsed_pages = tables_df.withColumns(
        {"symbols": F.when(F.col("position") > 0, symbols), "reason": reason}
    )
    return materialize(parsed_pages.drop("html", "table_rows", "position"))


def get_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter("reason IS NOT NULL").drop("symbols")


def extract_roster_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per non-empty symbol, including duplicates. `row_no` also counts empty table rows."""
    symbols_df = parsed_pages.select(
        "page_id", "url", F.posexplode("symbols").alias("index", "symbol")
    ).filter("symbol != ''")
    ticker = normalize_ticker(F.col("symbol")).alias("ticker")
    return symbols_df.select(
        "page_id", F.expr("index + 1 AS row_no"), "url", "symbol", ticker
    )


def extract_page_members(parsed_pages: DataFrame) -> DataFrame:
    """Return each page that has at least one symbol, with its distinct tickers as `members`."""
    tickers = F.transform(
        F.expr("filter(symbols, symbol -> symbol != '')"), normalize_ticker
    )
    non_empty_pages = parsed_pages.filter("exists(symbols, symbol -> symbol != '')")
    return non_empty_pages.select(
        "page_id", "url", "fetched_at", F.array_distinct(tickers).alias("members")
    )
