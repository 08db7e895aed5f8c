"""Test each report on a small synthetic dataset against hand-calculated expected results."""

import math
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from closebell.plans.restatements import missed_corrections
from closebell.reports import (
    checks,
    coverage,
    feed_health,
    market,
    membership,
    operations,
    refresh,
    series,
)
from tests.builders import (
    PAST_TIMESTAMP,
    TABLES,
    company,
    day,
    fetch_row,
    ledger_row,
    raw_bar,
    roster_page,
    staged_bar,
    stored_bar,
    values,
    write_tables,
)

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture
def rows_of(spark, tmp_path_factory) -> Callable[..., list]:
    """Return a function that runs a report and returns its sorted rows. Omitted input tables are empty."""

    def run_report(report: Callable, **tables) -> list:
        input_dir = write_tables(
            tmp_path_factory.mktemp("tables"), **dict.fromkeys(TABLES, []) | tables
        )
        return values(report(spark, input_dir), "*")

    return run_report


def bars(ticker: str, *closes: object) -> list[dict]:
    return [
        stored_bar(ticker, day_number, close)
        for day_number, close in enumerate(closes, 1)
    ]


def error(
    job_id: int | None = 1, ticker: str | None = "A", at=PAST_TIMESTAMP, **overrides
) -> dict:
    defaults = {
        "pipeline_step": "extract",
        "task_name": "fetch",
        "error_type": "Timeout",
        "error_msg": "slow",
    }
    return (
        {"job_id": job_id, "ticker": ticker, "occurred_at": at, "sent_at": at}
        | defaults
        | overrides
    )


def finish_message(
    job_id: int | None = 1, job_status: str | None = "success", **overrides
) -> dict:
    return {
        "msg_kind": "finish",
        "job_id": job_id,
        "job_status": job_status,
        "sent_at": PAST_TIMESTAMP,
    } | overrides


def test_price_rules_validate_rounded_values_and_skip_missing_or_out_of_range_values(
    rows_of,
):
    staged_rows = [
        staged_bar(7, "A", 1, adj_close_price=-0.00004, high_price=9.99995),
        staged_bar(7, "A", 1, adj_close_price=-0.00005, volume=-1),
        staged_bar(8, "A", 1, high_price=9.9999, ohlc_valid=False),
        staged_bar(8, "A", 1, open_price=10.0001),
        staged_bar(8, "A", 1, low_price=math.nan, close_price=-1e8, volume=None),
    ]
    assert rows_of(checks.check_price_rules, staged_prices=staged_rows) == [
        (2, "negative_adj_close", 7),
        (2, "negative_volume", 7),
        (3, "high_below_low", 8),
        (4, "flag_mismatch", 8),
    ]


def test_column_contract_measures_length_in_code_points_and_treats_nan_as_null(rows_of):
    staged_rows = [
        staged_bar(1, "😀" * 10, 1, 99999999.99994),
        staged_bar(1, "x" * 11, 1, open_price=math.nan),
    ]
    assert rows_of(
        checks.check_column_contract,
        staged_prices=[*staged_rows, staged_bar(1, "", 1, low_price=-99999999.99995)],
        pending_errors=[error(None, None, msg_id=5)] * 2,
        run_messages=[
            finish_message(job_status=None),
            finish_message(msg_kind="start", job_name="n" * 100),
        ],
        profile_fetches=[
            fetch_row("A", {"country": "c" * 51, "inner": {"sector": "s" * 101}})
        ],
    ) == [
        ("pending_errors", 5, "job_id", "not_null"),
        ("profile_fetches", 1, "country", "too_long"),
        ("run_messages", 1, "job_status", "not_null"),
        ("staged_prices", 2, "open_price", "not_null"),
        ("staged_prices", 2, "ticker", "too_long"),
        ("staged_prices", 3, "low_price", "out_of_range"),
    ]


def test_unique_key_check_finds_duplicates_across_loads_and_skips_nulls(rows_of):
    staged_rows = [
        staged_bar(load_id, ticker, 2)
        for load_id, ticker in enumerate(["A", "A", "a", None, None])
    ]
    assert rows_of(
        checks.check_unique_keys,
        staged_prices=staged_rows,
        run_messages=[finish_message(msg_id=-3)] * 3,
    ) == [
        ("run_messages", "-3", 3),
        ("staged_prices", "A|2016-01-02", 2),
    ]


def test_foreign_key_check_requires_exact_match_and_skips_nulls(rows_of):
    assert rows_of(
        checks.check_foreign_keys,
        company=[company("A", False)],
        raw_bars=[raw_bar(ticker, 1) for ticker in ("A", "A ", "A ", None)],
        etl_job_history=[ledger_row(1)],
        run_messages=[finish_message(1), finish_message(2), finish_message(None)],
    ) == [("raw_bars", "A ", "company", 2), ("run_messages", "2", "etl_job_history", 1)]


def test_audit_rules_allow_equal_timestamps_nulls_and_unknown_runs(rows_of):
    sent_before_start = {"sent_at": PAST_TIMESTAMP - TICK}
    assert rows_of(
        checks.check_audit_rules,
        etl_job_history=[ledger_row(1)],
        run_messages=[
            finish_message(1, None),
            finish_message(2, **sent_before_start),
            *[finish_message(1, "Success", msg_id=9, **sent_before_start)] * 2,
        ],
        pending_errors=[error(pipeline_step=None), error(None, pipeline_step="init")],
    ) == [
        ("pending_errors", 2, "bad_step", None),
        ("run_messages", 9, "bad_status", 1),
        ("run_messages", 9, "ends_before_start", 1),
    ]


def test_history_tail_returns_latest_121_rows_for_active_tickers_with_watermark(
    rows_of,
):
    price_rows = (
        [stored_bar("LONG", 9 * n, n) for n in range(122)]
        + bars("TWO", 1, 2)
        + bars("ONE", 1)
        + bars("OFF", 1, 2)
    )
    companies = [*map(company, ["LONG", "TWO", "ONE"]), company("OFF", False)]
    assert rows_of(
        refresh.history_tail, company=companies, daily_stock_price=price_rows
    ) == [
        *(("LONG", day(9 * n), n, n, 100) for n in range(1, 122)),
        ("TWO", day(1), 1, 1, 100),
        ("TWO", day(2), 2, 2, 100),
    ]


# A is loaded incrementally from day 4. B and C are backfilled from day -364 (2015-01-01).
REFRESH_INPUTS = {
    "company": [*map(company, "ABC")],
    "daily_stock_price": bars("A", 10, 10, 10, 10, 10),
    "raw_bars": [
        raw_bar("A", 1, raw_adj_close=5.0),
        raw_bar("A", 2, raw_open=9.0),
        raw_bar("A", 3, 10.00004, raw_volume=100.9),
        raw_bar("A", 4, 10.00005),
        raw_bar("A", 5, 99),
        raw_bar("A", 5),
        raw_bar("A", 5, 77, raw_low=None),
        raw_bar("B", -365),
        raw_bar("B", -364),
        raw_bar("C", 1, raw_volume=math.nan),
    ],
}


def test_change_set_compares_deduplicated_bars_after_rounding(rows_of):
    assert rows_of(refresh.refresh_change_set, **REFRESH_INPUTS) == [
        ("A", day(4), "update", 10, Decimal("10.0001"), 100, 100),
        ("A", day(5), "unchanged", 10, 10, 100, 100),
        ("B", day(-364), "insert", None, 10, None, 100),
    ]


def test_ingest_keeps_latest_complete_bar_on_or_after_start_date(rows_of):
    assert rows_of(refresh.daily_bar_ingest, **REFRESH_INPUTS) == [
        ("A", day(4), 4, *[10.00005] * 5, 100),
        ("A", day(5), 6, *[10] * 5, 100),
        ("B", day(-364), 9, *[10] * 5, 100),
    ]


def test_ticker_with_only_incomplete_bars_is_extracted_but_not_loaded(rows_of):
    assert rows_of(refresh.batch_counts, **REFRESH_INPUTS) == [
        ("backfill", 2, 2, 1, 1),
        ("incremental", 1, 1, 1, 2),
    ]


def test_missed_corrections_are_strictly_before_watermark(rows_of):
    expected = [
        ("A", day(1), 10, 5, 100, 100, True),
        ("A", day(2), 10, 10, 100, 100, False),
    ]
    assert rows_of(missed_corrections, **REFRESH_INPUTS) == expected


def test_feed_quality_counts_include_null_tickers_and_infinite_values(rows_of):
    row_overrides = [
        {},
        {},
        {"raw_open": math.inf},
        {"raw_open": math.nan},
        {"bar_date": ""},
        {"bar_date": "2016-02-30"},
    ]
    raw_rows = [
        raw_bar(None, 1),
        *(raw_bar("A", 1) | overrides for overrides in row_overrides),
    ]
    assert rows_of(feed_health.feed_quality_counts, raw_bars=raw_rows) == [
        (None, 1, 1, 0, 0, 0),
        ("A", 6, 1, 1, 2, 1),
    ]


def test_reverting_to_earlier_values_counts_as_revision(rows_of):
    timestamps = [
        PAST_TIMESTAMP,
        PAST_TIMESTAMP,
        PAST_TIMESTAMP + DAY - TICK,
        PAST_TIMESTAMP,
        PAST_TIMESTAMP + DAY,
    ]
    raw_rows = [
        raw_bar("A", 1, price, landed_at=ts)
        for price, ts in zip([10, 10, 11, math.nan, 10], timestamps)
    ]
    assert rows_of(feed_health.bar_revisions, raw_bars=raw_rows) == [
        (3, "A", day(1), 1, 10, 11, 100, 100, 0),
        (5, "A", day(1), 2, 11, 10, 100, 100, 1),
    ]


def test_gaps_count_trading_days_only(rows_of):
    price_rows = [stored_bar("ALL", n) for n in (1, 2, 5, 6, 9, 20)] + [
        stored_bar("A", n) for n in (2, 9)
    ]
    assert rows_of(coverage.trading_gaps, daily_stock_price=price_rows) == [
        ("A", day(2), day(9), 2)
    ]


def test_freshness_breaks_ties_by_error_id(rows_of):
    assert rows_of(
        coverage.store_freshness,
        company=[company("A"), company("NEW"), company("OFF", False)],
        daily_stock_price=[
            stored_bar("A", 1),
            stored_bar("OFF", 5),
            stored_bar("OFF", 9),
        ],
        etl_error_log=[
            error(),
            error(error_type="Refused"),
            error(at=PAST_TIMESTAMP - TICK),
        ],
    ) == [("A", day(1), 2, "Refused", PAST_TIMESTAMP), ("NEW", None, None, None, None)]


ROSTER_PAGE_ROWS = [
    roster_page("index", symbols, fetched_at=PAST_TIMESTAMP + day_offset * DAY)
    for day_offset, symbols in enumerate([["A", "A", "B"], [], ["B"], ["A", "B"]])
]


def test_membership_intervals_skip_empty_pages_and_restart_after_absence(rows_of):
    assert rows_of(
        membership.roster_membership_spells, roster_pages=ROSTER_PAGE_ROWS
    ) == [
        ("index", "A", 1, PAST_TIMESTAMP, PAST_TIMESTAMP + 2 * DAY, 1),
        ("index", "A", 4, PAST_TIMESTAMP + 3 * DAY, None, 1),
        ("index", "B", 1, PAST_TIMESTAMP, None, 3),
    ]


def test_index_returns_only_use_roster_pages_from_prior_days(rows_of):
    price_rows = bars("A", 1, 2, 4, 8, 4) + bars("B", 0, 2, 3, 3, 3)
    assert rows_of(
        membership.roster_index_returns,
        roster_pages=ROSTER_PAGE_ROWS,
        daily_stock_price=price_rows,
    ) == [
        ("index", day(2), 2, 1, 1),
        ("index", day(3), 2, 2, 0.75),
        ("index", day(4), 1, 1, 0),
        ("index", day(5), 2, 2, -0.25),
    ]


def test_profile_history_distinguishes_null_from_empty_string_and_ignores_fourth_attempt(
    rows_of,
):
    attempts = [
        (1, {}),
        (2, {"longName": "A"}),
        *[(3, None)] * 3,
        (3, {"sector": "Late"}),
        (5, {"sector": ""}),
    ]
    fetch_rows = [
        fetch_row("A", payload, round_no=round_no) for round_no, payload in attempts
    ]
    assert rows_of(membership.profile_change_history, profile_fetches=fetch_rows) == [
        ("A", 1, 5, "A", None, None, None, None),
        ("A", 5, None, "A", "", None, None, None),
    ]


def test_ma_crossover_triggers_from_equal_averages_and_requires_both_on_previous_bar(
    rows_of,
):
    price_rows = bars("A", *[10] * 20, 12, 6) + bars("YOUNG", *[10] * 19, 12)
    assert rows_of(series.ma_crossovers, daily_stock_price=price_rows) == [
        ("A", day(21), 5, 20, "up", Decimal("10.4"), Decimal("10.1")),
        ("A", day(22), 5, 20, "down", Decimal("9.6"), Decimal("9.9")),
    ]


def test_volume_spike_requires_at_least_three_times_positive_trailing_mean(rows_of):
    volumes_by_ticker = {
        "AT": [0, 20] * 10 + [30],
        "UNDER": [10] * 20 + [29],
        "IDLE": [0] * 20 + [5],
        "NEW": [1] * 19 + [99],
    }
    price_rows = [
        stored_bar(ticker, n, volume=v)
        for ticker, volumes in volumes_by_ticker.items()
        for n, v in enumerate(volumes, 1)
    ]
    assert rows_of(series.volume_spikes, daily_stock_price=price_rows) == [
        ("AT", day(21), 30, 10, 3)
    ]


def test_weekly_bars_start_on_monday_and_span_month_boundaries(rows_of):
    price_rows = [
        stored_bar("A", 0, 5, 1),
        stored_bar("A", 3, 7, 2, ohlc_valid=False),
        stored_bar("A", 4, 6, 4),
    ]
    assert rows_of(series.period_bars, daily_stock_price=price_rows) == [
        ("A", "month", date(2015, 12, 1), 5, 5, 5, 5, 5, 1, 1, 0),
        ("A", "month", date(2016, 1, 1), 7, 7, 6, 6, 6, 6, 2, 1),
        ("A", "week", date(2015, 12, 28), 5, 7, 5, 7, 7, 3, 2, 1),
        ("A", "week", date(2016, 1, 4), 6, 6, 6, 6, 6, 4, 1, 0),
    ]


def test_period_bars_raises_on_volume_overflow(rows_of):
    with pytest.raises(
        Exception, match="the volume of A overflows in the month 2016-01-01"
    ):
        rows_of(
            series.period_bars,
            daily_stock_price=[stored_bar("A", n, volume=2**62) for n in (4, 11)],
        )


def test_risk_summary_is_computed_per_year_and_skips_zero_closes(rows_of):
    price_rows = [stored_bar("A", 0, 100), *bars("A", 10, 0, 20, 5)]
    assert rows_of(series.return_risk_summary, daily_stock_price=price_rows) == [
        ("A", 2015, 1, 0, None, 0),
        ("A", 2016, 3, -0.5, approx(1.75 / math.sqrt(2)), 0.75),
    ]


def test_sector_returns_include_null_sector_and_inactive_companies(rows_of):
    assert rows_of(
        market.sector_daily_returns,
        company=[
            company("A", sector="Fuels"),
            company("B", False, sector="Fuels"),
            company("C"),
        ],
        daily_stock_price=bars("A", 2, 3) + bars("B", 0, 4) + bars("C", "0.0001"),
    ) == [
        (None, day(1), 1, 0, None, Decimal("0.01")),
        ("Fuels", day(1), 2, 0, None, 200),
        ("Fuels", day(2), 2, 1, 0.5, 700),
    ]


def test_market_breadth_requires_close_strictly_above_moving_average(rows_of):
    actual = rows_of(
        market.market_breadth,
        daily_stock_price=bars("A", *[10] * 120, 11) + bars("B", 2, 1),
    )
    assert actual[:2] == [(day(1), 0, 0, 0, 0, 0, 0), (day(2), 0, 1, 1, 0, 0, -1)]
    assert actual[118:] == [
        (day(119), 0, 0, 1, 0, 0, -1),
        (day(120), 0, 0, 1, 1, 0, -1),
        (day(121), 1, 0, 0, 1, 1, 0),
    ]


def test_top_movers_breaks_ties_by_ticker_code_point_and_keeps_top_ten(rows_of):
    tied_rows = [bar for ticker in "aBCDEFGHIJK" for bar in bars(ticker, 10, 11)]
    other_rows = (
        bars("DOWN", 3, 2)
        + bars("FLAT", 1, 1)
        + bars("ZERO", 0, 1)
        + bars("HUGE", "0.0001", 2)
    )
    assert rows_of(market.top_movers, daily_stock_price=tied_rows + other_rows) == [
        *(
            (day(2), "gainer", rank, ticker, Decimal("0.1"))
            for rank, ticker in enumerate("BCDEFGHIJK", 1)
        ),
        (day(2), "loser", 1, "DOWN", Decimal("-0.333333")),
    ]


def test_beta_requires_sixty_returns_and_constant_series_has_null_correlation(rows_of):
    short_history = [stored_bar("SHORT", 100 + n) for n in range(60)]
    price_rows = bars("A", *[10, 20] * 30, 10) + bars("FLAT", *[5] * 61) + short_history
    expected = [("A", 60, approx(2), approx(1)), ("FLAT", 60, approx(0), None)]
    assert rows_of(market.market_beta, daily_stock_price=price_rows) == expected


def test_run_health_groups_by_utc_date(rows_of):
    job_history = [
        ledger_row(1, "running", started_at=PAST_TIMESTAMP - TICK),
        ledger_row(
            2,
            "partial_success",
            ended_at=PAST_TIMESTAMP + timedelta(seconds=1.5),
            total_record=5,
            failed_record=2,
        ),
        ledger_row(3, "failed", ended_at=PAST_TIMESTAMP),
    ]
    assert rows_of(operations.run_health_daily, etl_job_history=job_history) == [
        ("stock_etl", day(0), 1, 0, 0, 0, 1, 0, 0, None, None),
        ("stock_etl", day(1), 2, 0, 1, 1, 0, 5, 2, 0.75, 1.5),
    ]


def test_error_summary_keeps_unknown_runs_and_breaks_ties_by_error_id(rows_of):
    later_ts = PAST_TIMESTAMP + HOUR
    error_log = [
        error(1, at=later_ts),
        error(2, None, later_ts, error_msg="last"),
        error(1),
        error(9),
    ]
    assert rows_of(
        operations.error_summary,
        etl_job_history=[ledger_row(1), ledger_row(2)],
        etl_error_log=error_log,
    ) == [
        (
            None,
            "extract",
            "fetch",
            "Timeout",
            1,
            1,
            1,
            0,
            PAST_TIMESTAMP,
            PAST_TIMESTAMP,
            "slow",
        ),
        (
            "stock_etl",
            "extract",
            "fetch",
            "Timeout",
            3,
            2,
            1,
            1,
            PAST_TIMESTAMP,
            later_ts,
            "last",
        ),
    ]


def test_failure_streaks_require_two_consecutive_days_of_extract_errors(rows_of):
    timestamps = [
        PAST_TIMESTAMP - TICK,
        PAST_TIMESTAMP,
        PAST_TIMESTAMP,
        PAST_TIMESTAMP + 2 * DAY,
    ]
    error_log = [error(1, ticker, ts) for ticker in ("A", None) for ts in timestamps]
    error_log.append(error(at=PAST_TIMESTAMP + DAY, pipeline_step="load"))
    assert rows_of(operations.failing_ticker_streaks, etl_error_log=error_log) == [
        ("A", "fetch", day(0), day(1), 2, 3)
    ]


def test_reconciliation_flags_run_as_abandoned_only_after_more_than_one_day(rows_of):
    job_history = [
        ledger_row(1, "running", started_at=PAST_TIMESTAMP - DAY - TICK),
        ledger_row(2, "running", started_at=PAST_TIMESTAMP - DAY),
        ledger_row(3, "failed"),
        ledger_row(4, total_record=5, success_record=2, failed_record=2),
    ]
    error_log = [error(3), error(4), error(4, None)]
    assert rows_of(
        operations.ledger_reconciliation,
        etl_job_history=job_history,
        etl_error_log=error_log,
    ) == [
        (1, "abandoned", "running", 0, 0),
        (3, "failed_without_cause", "failed", 1, 0),
        (4, "error_count_mismatch", "success", 1, 1),
        (4, "uncounted_tickers", "success", 1, 1),
    ]
