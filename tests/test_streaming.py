"""Tests for streaming queries with multi-file input, out-of-order data and crashes around commits."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from closebell.sinks.store import Store
from closebell.sources.folder import stream_table
from closebell.streaming import companies, monitors, prices
from closebell.tables import (
    INDICATORS,
    JOB_HISTORY,
    PENDING_ERRORS,
    PRICES,
    PROFILE_FETCHES,
    RAW_BARS,
    Table,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    PAST_TIMESTAMP,
    company,
    day,
    fetch_row,
    raw_bar,
    stored_bar,
    values,
    write_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_store_is_valid
from tests.stated_queries import REFERENCE_QUERIES


def write_landing_file(
    landing_dir: str, table: Table, file_index: int, rows: list[dict]
) -> None:
    write_rows(Path(landing_dir, table.file_name, f"{file_index}.parquet"), table, rows)


def run_until_crash(run_stream: Callable, committed: bool) -> None:
    """Crash a stream just before or just after the store commits its micro-batch, before Spark checkpoints it."""
    original_commit = Store.commit

    def crashing_commit(store, base, writes, marks):
        is_micro_batch = any(name.startswith("stream:") for name in marks)
        if committed or not is_micro_batch:
            original_commit(store, base, writes, marks)
        if is_micro_batch:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", crashing_commit)
        run_stream()


@pytest.mark.parametrize(
    "query, streamed",
    [
        (prices.stream_refresh, RAW_BARS),
        (companies.stream_company_upsert, PROFILE_FETCHES),
        (monitors.stream_feed_quality, RAW_BARS),
        (monitors.stream_latest_bar, RAW_BARS),
        (monitors.stream_error_bursts, PENDING_ERRORS),
    ],
)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, tmp_path, query, streamed
):
    tables = generate_edge_case_tables(seed=2)
    rows = tables.pop(streamed.name)
    landing_dir = write_tables(tmp_path / "landed", **tables)
    store_dir = str(tmp_path / "store")

    def run_stream():
        return query(spark, landing_dir, store_dir)

    write_landing_file(landing_dir, streamed, 0, rows[0::3])
    run_until_crash(run_stream, committed=True)
    write_landing_file(landing_dir, streamed, 1, rows[1::3])
    run_until_crash(run_stream, committed=False)
    write_landing_file(landing_dir, streamed, 2, rows[2::3])
    assert_matches_sql(run_stream(), landing_dir, REFERENCE_QUERIES[query])
    new_job_count = Store(spark, store_dir).read(JOB_HISTORY).count() - len(
        tables[JOB_HISTORY.name]
    )
    assert new_job_count == (3 if query is prices.stream_refresh else 0)


def test_late_bar_recomputes_later_indicators_and_rejected_bars_are_quarantined(
    spark, tmp_path
):
    stored_bars = [stored_bar("A", day_index) for day_index in (1, 2, 3)]
    landing_dir = write_tables(
        tmp_path / "landed", company=[company("A")], daily_stock_price=stored_bars
    )
    batches = [
        [
            raw_bar("A", 5, 40, ingest_seq=9),
            raw_bar("A", 6, 40, ingest_seq=10),
            raw_bar("A", 7, -1, ingest_seq=11),
        ],
        [
            raw_bar("A", 1, 99),
            raw_bar("A", 2, 5),
            raw_bar("A", 4, 20),
            raw_bar("A", 5, 99),
            raw_bar("B", 5),
        ],
    ]
    for file_index, batch in enumerate(batches):
        write_landing_file(landing_dir, RAW_BARS, file_index, batch)
        prices.stream_refresh(spark, landing_dir, str(tmp_path / "store"))
    store = Store(spark, str(tmp_path / "store"))
    returns = values(store.read(INDICATORS), "trade_date", "daily_return")
    assert returns == [
        (day(2), -0.5),
        (day(3), 1),
        (day(4), 1),
        (day(5), 1),
        (day(6), 0),
    ]
    assert values(store.read(PRICES), "created_at").count(PAST_TIMESTAMP) == 3
    assert values(store.read(prices.REJECTED_BARS), "reason") == [
        "negative_value",
        "unknown_ticker",
    ]
    assert_store_is_valid(store)


def test_malformed_and_overlong_profiles_are_quarantined(spark, tmp_path):
    # The truncated payload is synthetic.
    fetches = [
        fetch_row("A", {"longName": "Kept"}),
        fetch_row("A", '{"longName'),
        fetch_row("A", {"country": "c" * 51}),
    ]
    landing_dir = write_tables(tmp_path / "landed", profile_fetches=fetches)
    assert values(
        companies.stream_company_upsert(spark, landing_dir, str(tmp_path / "store")),
        "company_name",
    ) == ["Kept"]
    rejected_df = Store(spark, str(tmp_path / "store")).read(
        companies.REJECTED_PROFILES
    )
    assert values(rejected_df, "fetch_id", "reason") == [
        (2, "no_json_object"),
        (3, "country_too_long"),
    ]


def test_concurrent_streams_can_share_a_store(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landed",
        company=[company("A")],
        raw_bars=[raw_bar("A", 1)],
        profile_fetches=[fetch_row("A", {})],
    )
    store_dir = str(tmp_path / "store")
    stream_sources = {
        prices.follow_bars: RAW_BARS,
        monitors.follow_feed_quality: RAW_BARS,
        monitors.follow_price_board: RAW_BARS,
        companies.follow_profiles: PROFILE_FETCHES,
    }
    active_queries = [
        start_stream(
            Store(spark, store_dir, landing_dir),
            stream_table(spark, landing_dir, table),
        )
        for start_stream, table in stream_sources.items()
    ]
    for query in active_queries:
        query.awaitTermination()
    output_tables = (
        PRICES,
        monitors.HOURLY_FEED_QUALITY,
        monitors.PRICE_BOARD,
        companies.STREAMED_PROFILES,
    )
    assert [Store(spark, store_dir).read(table).count() for table in output_tables] == [
        1,
        1,
        1,
        1,
    ]


def test_running_stream_picks_up_new_files(spark, make_store, tmp_path):
    store, landing_dir = make_store(), str(tmp_path)
    write_landing_file(landing_dir, RAW_BARS, 0, [raw_bar("A", 2, 30, ingest_seq=1)])
    query = monitors.follow_price_board(
        store, stream_table(spark, landing_dir, RAW_BARS), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(store.read(monitors.PRICE_BOARD), "daily_return") == [None]
        write_landing_file(
            str(tmp_path / "incoming"), RAW_BARS, 1, [raw_bar("A", 1, 20, ingest_seq=2)]
        )
        (tmp_path / "incoming" / RAW_BARS.file_name / "1.parquet").rename(
            tmp_path / RAW_BARS.file_name / "1.parquet"
        )
        query.processAllAvailable()
        assert values(store.read(monitors.PRICE_BOARD), "daily_return") == [0.5]
    finally:
        query.stop()
