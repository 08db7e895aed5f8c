"""Tests for month-filtered reads of a seed price table whose files are not partitioned by month."""

from datetime import date

import pytest
from closebell.plans.upkeep import compact_tables
from closebell.tables import PRICES
from tests.builders import stored_bar, values
from tests.shuffles import count_scanned_rows

# Synthetic bars as (ticker, trade date, month partition), including out-of-range dates, null keys and a duplicate key.
EDGE_CASE_BARS = [
    ("A", date(1900, 1, 1), 197001),
    ("A", date(1970, 1, 31), 197001),
    ("A", date(2015, 12, 31), 201512),
    (None, date(2016, 1, 1), 201601),
    ("A", date(2016, 2, 29), 201602),
    ("A", date(2016, 2, 29), 201602),
    ("A", date(2016, 3, 1), 201603),
    ("A", date(2099, 11, 30), 209911),
    ("A", date(9999, 1, 1), 209912),
    ("A", None, 209912),
]


def test_seed_files_outside_requested_months_are_skipped(make_store):
    store = make_store(
        daily_stock_price=[stored_bar("A", day_index) for day_index in range(1, 32)]
    )
    assert count_scanned_rows(store.read(PRICES, [201512, 201602])) == 0


@pytest.mark.parametrize(
    "months",
    [[196912, 201513], [197001, 201602, 209911], [201512, 201601, 201603, 209912]],
)
def test_edge_case_bars_are_read_and_replaced_with_their_partition(
    spark, make_store, months
):
    stored_bars = [
        stored_bar(ticker, 1, volume=month, trade_date=trade_date)
        for ticker, trade_date, month in EDGE_CASE_BARS
    ]
    store = make_store(daily_stock_price=stored_bars)
    assert values(store.read(PRICES, months), "volume") == [
        month for *_, month in EDGE_CASE_BARS if month in months
    ]
    with store.changes() as changes:
        changes.replace(PRICES, PRICES.empty(spark), months)
    assert values(store.read(PRICES), "volume") == [
        month for *_, month in EDGE_CASE_BARS if month not in months
    ]
