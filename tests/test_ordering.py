"""Tests for block-wise row numbers, lags and running aggregates, checked against plain Python."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from closebell.operators.ordering import (
    with_group_row_number,
    with_lag,
    with_running_aggregates,
    with_global_row_number,
)
from closebell.tables import Table
from tests.builders import values

EVENTS = Table("events", {"owner": "string", "position": "bigint", "value": "int"})


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(5)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(-3, 3),
        *range(2**16 - 3, 2**16 + 3),
        *rng.sample(range(10**6), 300),
    }
    return sorted(
        (rng.choice("AAAB"), position, rng.choice([None, 1, 2, 3]))
        for position in positions
    )


def create_shuffled_events_df(spark, events):
    rows = [dict(zip(EVENTS.columns, event)) for event in events]
    return EVENTS.rows(spark, random.Random(6).sample(rows, len(rows)))


def test_group_row_numbers_continue_across_blocks(spark, events):
    groups = groupby(events, key=lambda event: event[0])
    expected = [
        (*event, row_number)
        for _, group in groups
        for row_number, event in enumerate(group, 1)
    ]
    assert (
        values(
            with_group_row_number(
                create_shuffled_events_df(spark, events),
                ["owner"],
                "position",
                "number",
            ),
            "*",
        )
        == expected
    )


def test_lag_crosses_block_boundaries_including_nulls(spark, events):
    pairs = zip([("", 0, 0), *events], events)
    expected = [
        (*event, previous[2] if previous[0] == event[0] else None)
        for previous, event in pairs
    ]
    assert (
        values(
            with_lag(
                create_shuffled_events_df(spark, events),
                ["owner"],
                "position",
                "value",
                "before",
            ),
            "*",
        )
        == expected
    )


@pytest.mark.parametrize("count_is_known", [False, True])
def test_global_row_numbers_have_no_gaps(
    spark, session_settings, events, count_is_known
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_count = len(events) if count_is_known else None
    numbered_df = with_global_row_number(
        create_shuffled_events_df(spark, events),
        ["owner", "position"],
        "id",
        after=2**40,
        count=row_count,
    )
    assert values(numbered_df, "*") == [
        (*event, row_number) for row_number, event in enumerate(events, 2**40 + 1)
    ]


def test_hot_key_with_sparse_positions_is_spread_across_partitions(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4_000).selectExpr(
        "'HOT' AS owner", "id * 1000000007 AS position", "int(id) AS value"
    )
    lagged_df = with_lag(df, ["owner"], "position", "value", "before").withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts_df = lagged_df.groupBy("task").agg(
        F.count_if(F.expr("before = value - 1")).alias("right")
    )
    counts = values(partition_counts_df, "right")
    assert sum(counts) == 3_999 and max(counts) < 2_100


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_running_aggregates_are_independent_of_partitioning(
    spark, session_settings, events, rows_per_task
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = []
    for _, group in groupby(events, key=lambda event: event[0]):
        group_events = list(group)
        running_sums = accumulate(value or 0 for *_, value in group_events)
        expected += [
            (*event, total, group_events[0][1])
            for event, total in zip(group_events, running_sums)
        ]
    aggregates = {"total": ("sum", "coalesce(value, 0)"), "first": ("min", "position")}
    result_df = with_running_aggregates(
        create_shuffled_events_df(spark, events),
        ["owner"],
        ["position"],
        aggregates,
        rows_per_task,
    )
    assert values(result_df, "*") == expected
