"""Tests for range-pruned joins, where the key set is too large to broadcast but covers a small part of the table."""

import pytest

from closebell.operators import key_ranges, lookup
from closebell.tables import BAR_KEY, PRICES
from tests.builders import day, create_df, stored_bar, values
from tests.shuffles import count_shuffled_rows

STORED_BARS = [
    stored_bar(ticker, number, number, volume=number)
    for ticker in "AB"
    for number in range(1, 501)
]


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, session_settings):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("buckets", [1, key_ranges.BUCKETS])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_range_pruned_join_matches_plain_join_with_null_and_duplicate_keys(
    spark, monkeypatch, how, buckets
):
    monkeypatch.setattr(key_ranges, "BUCKETS", buckets)
    left_df = spark.range(200).selectExpr(
        "string(nullif(id % 5, 0)) AS ticker", "nullif(id % 19, 0) AS trade_date", "id"
    )
    right_df = left_df.filter("id % 95 BETWEEN 16 AND 22").withColumnRenamed(
        "id", "found"
    )
    actual_df = key_ranges.range_pruned_join(left_df, right_df, BAR_KEY, how)
    expected_df = left_df.join(right_df, list(BAR_KEY), how)
    assert actual_df.columns == expected_df.columns and values(
        actual_df, "*"
    ) == values(expected_df, "*")


def test_patches_are_merged_on_read_without_shuffling_base_table(spark, make_store):
    store = make_store(daily_stock_price=STORED_BARS)
    with store.changes() as changes:
        changes.upsert(
            PRICES,
            create_df(
                spark, PRICES, [stored_bar("A", 498, 0), stored_bar("A", 500, 0)]
            ),
        )
    prices_df = store.read(PRICES)
    assert count_shuffled_rows(prices_df) < 20
    assert prices_df.count() == len(STORED_BARS)
    assert values(prices_df.filter("close_price = 0"), *BAR_KEY) == [
        ("A", day(498)),
        ("A", day(500)),
    ]
