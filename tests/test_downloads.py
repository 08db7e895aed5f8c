"""Tests for fetching data from providers. Responses and errors are synthetic."""

import json
import os
import time

import pandas as pd
import pytest

from closebell.plans import downloads
from closebell.plans.downloads import BAR_DOWNLOADS, Service
from closebell.plans.ingestion import (
    RESPONSE_BARS,
    INCOMPLETE_RESPONSES,
    ingest_bar_answers,
)
from closebell.settings import FetchPolicy
from closebell.tables import BAR_FETCHES, COMPANY, ERROR_LOG
from tests.builders import (
    company,
    day,
    fetch_row,
    create_df,
    stored_bar,
    values,
    write_tables,
)

FIELDS = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]
HEADER = ",".join(["Date", *FIELDS])
SINGLE_BAR_CSV = f"{HEADER}\n2016-01-05,1,1,1,1,1,1\n"


def create_requests_df(spark, tickers):
    return create_df(spark, COMPANY, map(company, tickers)).select("ticker")


def test_fetches_configured_urls_with_per_ticker_start_date(
    spark, tmp_path, session_settings
):
    input_dir = write_tables(
        tmp_path,
        company=map(company, ["A B", "LOST"]),
        daily_stock_price=[stored_bar("A B", n) for n in (1, 2, 3)],
    )
    (tmp_path / f"A B-{day(2)}.csv").write_text(SINGLE_BAR_CSV)
    (tmp_path / "A B.json").write_text(json.dumps({"longName": "Spaced"}))
    (tmp_path / "LOST.json").write_text("[]")
    session_settings(
        {
            "spark.closebell.provider.barsUrl": f"{tmp_path.as_uri()}/{{ticker}}-{{start_date}}.csv",
            "spark.closebell.provider.profilesUrl": f"{tmp_path.as_uri()}/{{ticker}}.json",
            "spark.closebell.provider.callsPerSecond": "1000",
        }
    )
    assert values(downloads.live_provider_fetch(spark, input_dir), "*") == [
        ("A B", "bars", "live", 1, True, 1, None),
        ("A B", "profile", "live", 1, True, 1, None),
        ("LOST", "bars", "live", 3, False, 0, "URLError"),
        ("LOST", "profile", "live", 3, False, 0, "NoDataReturned"),
    ]


def test_responses_with_missing_fields_are_reported(spark, make_store):
    store = make_store()
    payloads = [
        SINGLE_BAR_CSV,
        None,
        "",
        SINGLE_BAR_CSV.replace("Adj Close", "Adj close"),
    ]
    ingest_bar_answers(
        store,
        create_df(
            spark, BAR_FETCHES, [fetch_row("A", payload) for payload in payloads]
        ),
    )
    assert values(store.read(RESPONSE_BARS), "fetch_id", "bar_no") == [(1, 1)]
    assert values(store.read(INCOMPLETE_RESPONSES), "fetch_id", "missing_fields") == [
        (4, ["Adj Close"])
    ]


def test_refresh_logs_missing_response_field(spark, make_store):
    store = make_store(company=map(company, "AB"))
    recorded_fetches = [
        fetch_row("A", SINGLE_BAR_CSV.replace("Adj Close", "Adj close")),
        fetch_row("B", SINGLE_BAR_CSV.replace("2016", "2001")),
    ]
    downloads.refresh_from_provider(
        store, Service.replaying(create_df(spark, BAR_FETCHES, recorded_fetches))
    )
    assert values(store.read(ERROR_LOG), "ticker", "error_type", "error_msg") == [
        ("A", "MissingColumn", "the answer lacks Adj Close"),
        ("B", "NoDataReturned", "the provider returned no usable data"),
    ]


def test_replay_is_labelled_and_uses_configured_fetch_policy(
    spark, tmp_path, session_settings, caplog
):
    input_dir = write_tables(tmp_path, company=[company("A")], daily_stock_price=[])
    with pytest.raises(ValueError, match="spark.closebell.provider.profilesUrl"):
        downloads.live_provider_fetch(spark, input_dir)

    write_tables(
        tmp_path,
        profile_fetches=[fetch_row("A", {})],
        bar_fetches=[fetch_row("A", None)] * 2 + [fetch_row("A", SINGLE_BAR_CSV)],
    )
    settings = {
        "callsPerSecond": "20",
        "connections": "2",
        "maxAttempts": "2",
        "retrySeconds": "0.25",
    }
    session_settings(
        {f"spark.closebell.provider.{name}": value for name, value in settings.items()}
    )
    assert downloads.load_fetch_policy(spark) == FetchPolicy(
        2, retry_delay=0.25, request_delay=0.1, connections=2
    )
    outcomes = values(
        downloads.live_provider_fetch(spark, input_dir),
        "request_kind",
        "source",
        "attempts",
        "succeeded",
    )
    assert outcomes == [
        ("bars", "replayed", 2, False),
        ("profile", "replayed", 1, True),
    ]
    assert "barsUrl is not set" in caplog.text
