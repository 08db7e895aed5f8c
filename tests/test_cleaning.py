"""Tests for cleaning, deduplicating and quarantining the price feed."""

import math

import pytest

from closebell.errors import MissingColumn
from closebell.operators.cleaning import (
    PROVIDER_FIELDS,
    clean_bars,
    get_latest_deliveries,
    unpivot_tickers,
)
from closebell.plans.feed import (
    VALIDATED_BARS,
    UNCONVERTIBLE_BARS,
    clean_feed,
    quarantine_bars,
)
from closebell.tables import PRICES, RAW_BARS
from tests.builders import company, day, create_df, raw_bar, values

CLEAN_COLUMNS = [name for name in PRICES.columns if name != "created_at"]


def create_provider_df(spark, **first_bar_overrides):
    """Create two bars (low 40, high 44) with the provider's column names and an extra null column."""
    defaults = dict(zip(PROVIDER_FIELDS[1:], (41.0, 44.0, 40.0, 43.0, 21.5, 700.0)))
    rows = [
        ("ACME", str(day(1)), *(defaults | first_bar_overrides).values(), None),
        ("ACME", str(day(2)), *defaults.values(), None),
    ]
    numeric_ddl = ", ".join(f"`{name}` double" for name in defaults)
    return spark.createDataFrame(
        rows, f"ticker string, Date string, {numeric_ddl}, `Repaired?` boolean"
    )


def test_consistent_bars_are_renamed_cast_and_marked_valid(spark):
    cleaned_df = clean_bars(
        create_provider_df(spark, Open=40.0, Close=44.0, Volume=700.9)
    ).bars
    assert cleaned_df.columns == CLEAN_COLUMNS
    assert {("trade_date", "date"), ("volume", "bigint")} <= set(cleaned_df.dtypes)
    assert values(cleaned_df, "trade_date", "volume", "ohlc_valid") == [
        (day(1), 700, True),
        (day(2), 700, True),
    ]


@pytest.mark.parametrize(
    "field, column, price",
    [("Open", "open_price", 39.99999), ("Close", "close_price", 50.0)],
)
def test_out_of_range_price_is_flagged_but_kept(spark, field, column, price):
    first_row = values(
        clean_bars(create_provider_df(spark, **{field: price})).bars,
        "trade_date",
        column,
        "ohlc_valid",
    )[0]
    assert first_row == (day(1), price, False)


@pytest.mark.parametrize("missing", [{"Volume": math.nan}, {"Adj Close": None}])
def test_incomplete_bar_is_dropped(spark, missing):
    assert values(
        clean_bars(create_provider_df(spark, **missing)).bars, "trade_date"
    ) == [day(2)]


def test_input_without_rows_or_columns_returns_expected_columns(spark):
    cleaned_df = clean_bars(spark.range(0).drop("id")).bars
    assert cleaned_df.isEmpty() and cleaned_df.columns == CLEAN_COLUMNS


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumn, match="Adj Close"):
        clean_bars(create_provider_df(spark).drop("Adj Close"))


def test_ticker_struct_columns_are_unpivoted(spark):
    bar_struct = (
        "struct(" + ", ".join(f"`{name}`" for name in PROVIDER_FIELDS[1:]) + ")"
    )
    wide_df = create_provider_df(spark).selectExpr(
        "Date",
        f"{bar_struct} AS ACME",
        f"if(Date = '{day(2)}', {bar_struct}, NULL) AS `B.C`",
    )
    long_df = clean_bars(unpivot_tickers(wide_df)).bars
    assert values(long_df, "ticker", "trade_date") == [
        ("ACME", day(1)),
        ("ACME", day(2)),
        ("B.C", day(2)),
    ]


def test_deduplication_keeps_latest_complete_delivery(spark):
    raw_df = create_df(
        spark,
        RAW_BARS,
        [raw_bar("A", 1, 10), raw_bar("A", 1, 11), raw_bar("A", 1, 12, raw_low=None)],
    )
    assert values(get_latest_deliveries(raw_df), "close_price", "deliveries") == [
        (11.0, 2)
    ]


def test_clean_feed_reports_dropped_flagged_and_unconvertible_bars(
    spark, make_store, caplog
):
    overrides = [
        {},
        {"raw_low": None},
        {"raw_open": 99.0},
        {"bar_date": "soon"},
        {"raw_volume": math.inf},
    ]
    store = make_store()
    cleaned_df = clean_feed(
        store,
        create_df(
            spark, RAW_BARS, [raw_bar("A", 1, **override) for override in overrides]
        ),
    )
    assert values(cleaned_df, "ingest_seq") == [1, 3]
    unconvertible_rows = values(store.read(UNCONVERTIBLE_BARS), "ingest_seq", "reason")
    assert unconvertible_rows == [(4, "bad_date"), (5, "volume_out_of_range")]
    assert "of 5 bars, 1 were dropped as incomplete and 1 flagged" in caplog.text
    assert "bad_date, volume_out_of_range" in caplog.text


def test_quarantine_preserves_all_rows_and_columns(spark, make_store):
    store = make_store(company=[company("A", is_active=False)])
    raw_df = create_df(
        spark,
        RAW_BARS,
        [raw_bar("A", 1), raw_bar("A", 1, -1, repaired=True), raw_bar("B", 1)],
    )
    quarantine_bars(store, raw_df)
    assert values(store.read(VALIDATED_BARS), *raw_df.columns) == values(
        raw_df, *raw_df.columns
    )
    assert values(store.read(VALIDATED_BARS, ["accepted"]), "ingest_seq") == [1]
    assert values(store.read(VALIDATED_BARS, ["rejected"]), "reason") == [
        "negative_value",
        "unknown_ticker",
    ]
