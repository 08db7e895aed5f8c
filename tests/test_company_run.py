"""Tests for the company sync and the nightly job. Roster pages and profiles are synthetic."""

import pytest

from closebell.errors import ConstraintViolation, RosterParseError
from closebell.plans.company_run import (
    OVERLONG_ENTRIES,
    preview_roster_changes,
    sync_companies,
)
from closebell.plans.ingestion import (
    PROFILE_REQUESTS,
    ROSTER_ENTRIES,
    UNREADABLE_PAGES,
    ingest_profiles,
    ingest_rosters,
)
from closebell.plans.nightly import run_night
from closebell.plans.runs import UNLOGGED_ERRORS, RunSummary, get_latest_run_with_errors
from closebell.tables import (
    COMPANY,
    ERROR_LOG,
    JOB_HISTORY,
    PRICES,
    PROFILE_FETCHES,
    RAW_BARS,
    ROSTER_PAGES,
)
from tests.builders import company, fetch_row, create_df, raw_bar, roster_page, values
from tests.comparing import assert_store_is_valid
from tests.faults import inject_write_failure


def landed(spark, pages, fetches):
    return create_df(spark, ROSTER_PAGES, pages), create_df(
        spark, PROFILE_FETCHES, fetches
    )


def test_sync_handles_combinations_of_stored_listed_and_fetched_tickers(
    spark, make_store
):
    active_companies = [
        company(ticker, sector="Old") for ticker in ("LEFT", "STUCK", "BARE", "LATE")
    ]
    store = make_store(
        company=[*active_companies, company("BACK", False), company("DORMANT", False)]
    )
    pages = [
        roster_page("one", ["LEFT"]),
        roster_page("one", ["BACK", "NEW.B", "STUCK", "DORMANT", "NEVER"]),
        roster_page("two", ["BARE", "LATE", "STUCK"]),
    ]
    fetches = [
        fetch_row("LEFT", {"longName": "Not asked for"}),
        fetch_row("BACK", {"longName": "Back plc"}),
        fetch_row("NEW-B", {"longName": "", "shortName": "New"}),
        fetch_row("BARE", {}),
        *(
            fetch_row("LATE", payload)
            for payload in (None, "[]", {"longName": "Third try"})
        ),
        *(
            fetch_row("DORMANT", payload)
            for payload in (None, None, None, {"longName": "Fourth try"})
        ),
        fetch_row("STUCK", {"longName": "Outdated"}),
        fetch_row("STUCK", None, round_no=2, error_type="Timeout"),
    ]
    assert sync_companies(store, *landed(spark, pages, fetches)) == RunSummary(
        1, "partial_success", 8, 4, 4
    )
    assert values(
        store.read(COMPANY), "ticker", "company_name", "sector", "is_active"
    ) == [
        ("BACK", "Back plc", None, True),
        ("BARE", "BARE", None, True),
        ("DORMANT", "DORMANT Works", None, False),
        ("LATE", "Third try", None, True),
        ("LEFT", "LEFT Works", "Old", False),
        ("NEW-B", "New", None, True),
        ("STUCK", "STUCK Works", "Old", True),
    ]
    assert values(store.read(ERROR_LOG), "error_id", "ticker", "error_type") == [
        (1, "STUCK", "Timeout"),
        (2, "DORMANT", "NoProfileReturned"),
        (3, "NEVER", "NoProfileReturned"),
        (4, "STUCK", "Timeout"),
    ]


@pytest.mark.parametrize(
    "symbols, status", [([], "success"), (["A"], "partial_success")]
)
def test_sync_without_profiles_does_not_deactivate_companies(
    spark, make_store, symbols, status
):
    store = make_store(company=[company("OLD")])
    assert (
        sync_companies(
            store, *landed(spark, [roster_page("one", symbols)], [])
        ).job_status
        == status
    )
    assert values(store.read(COMPANY), "is_active") == [True]
    assert store.has(ERROR_LOG) == bool(symbols)


@pytest.mark.parametrize(
    "second_page, sector, error, task",
    [
        ({"html": None}, "ok", RosterParseError, "get_company_list"),
        ({}, "x" * 101, ConstraintViolation, "load_company_info"),
    ],
)
def test_failed_sync_leaves_companies_unchanged(
    spark, make_store, second_page, sector, error, task
):
    store = make_store(company=[company("OLD")])
    pages = [roster_page("one", ["A", "SILENT"]), roster_page("two", [], **second_page)]
    with pytest.raises(error):
        sync_companies(
            store, *landed(spark, pages, [fetch_row("A", {"sector": sector})])
        )
    assert values(store.read(COMPANY), "ticker", "is_active") == [("OLD", True)]
    assert values(store.read(JOB_HISTORY), "job_status", "total_record") == [
        ("failed", None)
    ]
    assert values(store.read(ERROR_LOG), "ticker", "task_name") == [(None, task)]


def test_overlong_ticker_fails_run_and_is_quarantined_untruncated(spark, make_store):
    store = make_store(
        company=[company("OLD")], daily_stock_price=[], daily_stock_indicator=[]
    )
    with pytest.raises(ConstraintViolation):
        sync_companies(
            store,
            *landed(
                spark, [roster_page("one", ["A", "ELEVENCHARS"])], [fetch_row("A", {})]
            )
        )
    assert values(store.read(OVERLONG_ENTRIES), "ticker") == ["ELEVENCHARS"]
    assert values(store.read(ERROR_LOG), "ticker", "task_name") == [
        (None, "load_company_info")
    ]
    assert_store_is_valid(store)


def test_error_violating_log_constraints_is_quarantined_untruncated(spark, make_store):
    store, error_type = make_store(), "E" * 101
    sync_companies(
        store,
        *landed(
            spark,
            [roster_page("one", "AB")],
            [fetch_row("A", None, error_type=error_type)],
        )
    )
    assert values(store.read(ERROR_LOG), "error_id", "ticker") == [(1, "B")]
    assert values(store.read(UNLOGGED_ERRORS), "reason") == ["error_type_too_long"]
    assert values(get_latest_run_with_errors(store), "ticker", "error_type") == [
        ("A", error_type),
        ("B", "NoProfileReturned"),
    ]


def test_incomplete_roster_previews_no_changes_and_is_reported(spark, make_store):
    store = make_store(company=[company("OLD")])
    pages_df = create_df(
        spark,
        ROSTER_PAGES,
        [roster_page("one", ["A"]), roster_page("two", [], html="<p>Busy</p>")],
    )
    assert preview_roster_changes(store, pages_df).isEmpty()
    assert values(store.read(UNREADABLE_PAGES), "url", "reason") == [
        ("two", "no_table")
    ]


@pytest.mark.parametrize(
    "page, refreshed, status",
    [({}, "JOINER", "partial_success"), ({"html": ""}, "LEAVER", "failed")],
)
def test_nightly_price_refresh_uses_company_sync_result(
    spark, make_store, page, refreshed, status
):
    store = make_store(company=[company("LEAVER"), company("QUIET")])
    bars_df = create_df(spark, RAW_BARS, [raw_bar("JOINER", 1), raw_bar("LEAVER", 1)])
    run_night(
        store,
        *landed(
            spark,
            [roster_page("one", ["JOINER", "QUIET"], **page)],
            [fetch_row("JOINER", {})],
        ),
        bars_df
    )
    assert values(store.read(PRICES), "ticker") == [refreshed]
    job_history = values(store.read(JOB_HISTORY), "job_id", "job_name", "job_status")
    assert job_history == [
        (1, "company_etl", status),
        (2, "stock_etl", "partial_success"),
    ]
    assert values(store.read(ERROR_LOG), "error_id", "job_id") == [(1, 1), (2, 2)]
    assert_store_is_valid(store)


def test_prices_are_refreshed_even_if_company_write_fails(spark, make_store):
    store = make_store(company=[company("A")])
    inject_write_failure(store, COMPANY, OSError("disk full"))
    bars_df = create_df(spark, RAW_BARS, [raw_bar("A", 1)])
    with pytest.raises(OSError, match="disk full"):
        run_night(
            store,
            *landed(spark, [roster_page("one", ["B"])], [fetch_row("B", {})]),
            bars_df
        )
    assert values(store.read(PRICES), "ticker") == ["A"]
    assert values(store.read(ERROR_LOG), "task_name", "error_msg") == [
        ("load_company_info", "disk full")
    ]


def test_roster_ingest_counts_empty_rows_and_reports_unreadable_pages(
    spark, make_store
):
    store = make_store()
    wrong_header_html = "<table><tr><th>symbol</th></tr><tr><td>A</td></tr></table>"
    pages = [
        roster_page("one", ["A.B", " ", "A.B"]),
        *(roster_page("one", [], html=h) for h in (None, wrong_header_html)),
    ]
    ingest_rosters(store, create_df(spark, ROSTER_PAGES, pages))
    assert values(store.read(ROSTER_ENTRIES), "row_no", "symbol", "ticker") == [
        (1, "A.B", "A-B"),
        (3, "A.B", "A-B"),
    ]
    assert values(store.read(UNREADABLE_PAGES), "page_id", "reason") == [
        (2, "no_table"),
        (3, "no_symbol_header"),
    ]


def test_profile_ingest_writes_companies_and_errors_to_separate_partitions(
    spark, make_store
):
    store = make_store()
    fetches = [
        fetch_row(ticker, None, error_type=error_type)
        for ticker, error_type in [("A", "X"), ("B", "X"), ("B", "Y")]
    ]
    ingest_profiles(
        store,
        create_df(
            spark, PROFILE_FETCHES, [*fetches, fetch_row("A", {}), fetch_row("B", {})]
        ),
        max_attempts=2,
    )
    columns = ["ticker", "attempts", "company_name", "error_type"]
    assert values(store.read(PROFILE_REQUESTS, ["companies"]), *columns) == [
        ("A", 2, "A", None)
    ]
    assert values(store.read(PROFILE_REQUESTS, ["errors"]), *columns) == [
        ("B", 2, None, "Y")
    ]
