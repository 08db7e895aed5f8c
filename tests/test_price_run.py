"""Tests for the price run and the jobs built on it: cursors, atomic loads, audit rows and restarts."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from closebell.operators.incremental import extract_bars, plan_refresh
from closebell.plans.deliveries import CLEANED_DELIVERIES, load_deliveries
from closebell.plans.replay import replay_missed_days, scheduled_refresh_replay
from closebell.plans.restatements import reload_restated
from closebell.plans.runs import Failure, RunSummary
from closebell.settings import RefreshPolicy
from closebell.sinks.store import Store
from closebell.tables import (
    COMPANY,
    ERROR_LOG,
    INDICATORS,
    JOB_HISTORY,
    PRICES,
    RAW_BARS,
)
from tests import brute_force
from tests.builders import NOW, company, day, create_df, raw_bar, stored_bar, values
from tests.faults import SimulatedCrash, inject_write_failure


def with_landing_day(day_offset: int, *bars: dict) -> list[dict]:
    return [bar | {"landed_at": NOW + timedelta(days=day_offset)} for bar in bars]


@pytest.mark.parametrize(
    "refresh_rows, starts",
    [(1, [-5, 10, 20, 30]), (2, [-5, -5, 10, 20]), (3, [-5, -5, -5, 10])],
)
def test_refresh_starts_at_nth_latest_bar_or_backfill_date(spark, refresh_rows, starts):
    companies_df = create_df(
        spark,
        COMPANY,
        [*(company(f"T{bar_count}") for bar_count in range(4)), company("OFF", False)],
    )
    prices_df = create_df(
        spark,
        PRICES,
        [
            stored_bar(f"T{bar_count}", 10 * (n + 1))
            for bar_count in range(4)
            for n in range(bar_count)
        ],
    )
    plan_df = plan_refresh(
        companies_df, prices_df, RefreshPolicy(day(-5), refresh_rows)
    )
    assert values(plan_df, "ticker", "start_date") == [
        (f"T{bar_count}", day(start)) for bar_count, start in enumerate(starts)
    ]


def test_deduplication_without_ingest_seq_keeps_one_whole_row_deterministically(spark):
    plan_df = plan_refresh(
        create_df(spark, COMPANY, [company("A")]), PRICES.empty(spark)
    )
    bars = [raw_bar("A", 1, price) for price in (1, 2, 3, 3)]
    feed_dfs = (
        create_df(spark, RAW_BARS, rows).drop("ingest_seq")
        for rows in (bars, bars[::-1])
    )
    forward_result, reversed_result = (
        values(extract_bars(feed_df, plan_df), "open_price", "close_price")
        for feed_df in feed_dfs
    )
    assert forward_result == reversed_result and forward_result in (
        [(1, 1)],
        [(2, 2)],
        [(3, 3)],
    )


def test_replay_advances_cursors_skips_failed_day_and_resumes_after_crash(
    spark, make_store
):
    bars = [
        *with_landing_day(0, *(raw_bar("A", n) for n in (1, 2, 3))),
        *with_landing_day(1, raw_bar("A", 4), raw_bar("A", 5, -1)),
        *with_landing_day(
            2, raw_bar("A", 1, 99), raw_bar("A", 2, 12), raw_bar("A", 6, 13)
        ),
    ]
    store = make_store(company=[company("A")])
    raw_df = create_df(spark, RAW_BARS, bars)
    inject_write_failure(store, INDICATORS, SimulatedCrash(), after=1)
    with pytest.raises(SimulatedCrash):
        replay_missed_days(store, raw_df)

    restarted_store = Store(spark, store.folder.root)
    assert list(replay_missed_days(restarted_store, raw_df)) == [
        NOW.date() + timedelta(days=2)
    ]
    assert replay_missed_days(restarted_store, raw_df) == {}
    stored_prices = values(restarted_store.read(PRICES), "trade_date", "close_price")
    assert stored_prices == [(day(1), 10), (day(2), 12), (day(3), 10), (day(6), 13)]
    statuses = [
        status
        for _, status in values(
            restarted_store.read(JOB_HISTORY), "job_id", "job_status"
        )
    ]
    assert statuses == ["success", "failed", "failed", "success"]


def test_late_arriving_rows_on_replayed_day_trigger_new_run(spark, make_store):
    store = make_store(company=map(company, "AB"))
    early_bar = raw_bar("A", 1)
    late_bar = raw_bar("B", 1, landed_at=NOW + timedelta(hours=6))
    replay_missed_days(store, create_df(spark, RAW_BARS, [early_bar]))
    all_bars_df = create_df(spark, RAW_BARS, [early_bar, late_bar])
    assert replay_missed_days(store, all_bars_df) == {
        NOW.date(): RunSummary(2, "partial_success", 2, 1, 1)
    }
    assert values(store.read(PRICES), "ticker") == ["A", "B"]
    commits = store.folder.children("_commits")
    assert (
        replay_missed_days(store, all_bars_df) == {}
        and store.folder.children("_commits") == commits
    )


def test_replay_of_sample_data_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    tables = (
        pq.read_table(data_dir / table.file_name).to_pylist()
        for table in (RAW_BARS, COMPANY, PRICES)
    )
    assert values(
        scheduled_refresh_replay(spark, str(data_dir)), "*"
    ) == brute_force.replay_refreshes(*tables)


def test_each_delivery_is_loaded_atomically_in_its_own_run(spark, make_store):
    bars = [
        *with_landing_day(0, raw_bar("A", 1, -1), raw_bar("A", 1)),
        *with_landing_day(
            1, raw_bar("A", 2), raw_bar("A", 3, raw_low=None), raw_bar("UNKNOWN", 2, -1)
        ),
        *with_landing_day(2, raw_bar("A", 4, -1), raw_bar("A", 4, bar_date="?")),
    ]
    store = make_store(company=[company("A", False)])
    outcomes = load_deliveries(store, create_df(spark, RAW_BARS, bars))
    assert list(map(type, outcomes.values())) == [Failure, RunSummary, Failure]
    assert values(store.read(JOB_HISTORY), "job_id", "job_status") == [
        (1, "failed"),
        (2, "success"),
        (3, "failed"),
    ]
    logged_errors = values(store.read(ERROR_LOG), "job_id", "ticker", "pipeline_step")
    assert logged_errors == [(1, None, "load"), (3, None, "transform")]
    load_deliveries(store, create_df(spark, RAW_BARS, bars))
    assert values(store.read(CLEANED_DELIVERIES), "ticker", "trade_date") == [
        ("A", day(2))
    ]
