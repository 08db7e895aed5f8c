"""Tests that revision detection shuffles typical bars once and spreads hot keys (heavily polled bars) across partitions."""

import math

import pytest
from pyspark.sql import functions as F

from closebell.operators.ordering import hot_group_condition, with_lag
from closebell.reports import feed_health
from closebell.session import materialize
from tests.builders import raw_bar, values, write_tables
from tests.shuffles import count_shuffled_rows


@pytest.mark.parametrize("polls", [3, 250])
def test_revision_detection_shuffles_rows_once(spark, tmp_path, monkeypatch, polls):
    shuffled_row_counts = []

    def spy_materialize(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(feed_health, "materialize", spy_materialize)
    polled_bars = [raw_bar("POLLED", 1, price) for price in range(polls)]
    feed = [
        *(raw_bar("A", day_index) for day_index in range(1_000)),
        *polled_bars,
        raw_bar("A", 1, 11),
    ]
    revisions_df = feed_health.bar_revisions(
        spark, write_tables(tmp_path, raw_bars=feed)
    )
    expected = [("A", 1, 10, 11), *(("POLLED", n, n - 1, n) for n in range(1, polls))]
    assert (
        values(revisions_df, "ticker", "revision_no", "old_adj_close", "new_adj_close")
        == expected
    )
    assert len(feed) <= sum(shuffled_row_counts) < 1.05 * len(feed)


def test_incomplete_and_duplicate_rows_are_not_revisions(spark, tmp_path):
    # Synthetic data: bars missing a ticker, date or price, plus one row that was ingested twice.
    invalid_fields = [
        {"ticker": None},
        {"bar_date": None},
        {"bar_date": ""},
        {"raw_open": math.nan},
    ]
    incomplete_bars = [
        raw_bar("A", 1, price) | override
        for override in invalid_fields
        for price in (20, 30)
    ]
    duplicate_bars = [raw_bar("A", 1, 11, ingest_seq=5_000)] * 2
    feeds = {
        "empty": [],
        "odd": incomplete_bars,
        "mixed": [
            *(raw_bar("A", day_index) for day_index in range(500)),
            *incomplete_bars,
            *duplicate_bars,
        ],
    }
    for name, feed in feeds.items():
        revisions_df = feed_health.bar_revisions(
            spark, write_tables(tmp_path / name, raw_bars=feed)
        )
        assert values(revisions_df, "ingest_seq", "revision_no") == (
            [(5_000, 1)] if name == "mixed" else []
        )


@pytest.mark.parametrize("owner", ["'HOT'", "NULL"])
def test_hot_key_among_small_groups_is_detected_and_spread_across_partitions(
    spark, session_settings, owner
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).selectExpr(
        f"if(id < 4000, {owner}, string(id)) AS owner", "id * 1000000007 AS at", "id"
    )
    lagged_df = with_lag(
        df, ["owner"], "at", "id", "before", hot_group_condition(df, ["owner"])
    )
    partition_counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("before = id - 1")).alias("right")
    )
    counts = values(partition_counts_df, "right")
    assert sum(counts) == 3_999 and max(counts) < 2_100
