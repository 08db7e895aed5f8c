"""Tests for staged price loads, job history messages and data quality checks on stored tables."""

from datetime import timedelta

import pytest

from closebell.operators.indicators import with_indicators
from closebell.plans import messages
from closebell.plans.indicator_jobs import rebuild_indicators
from closebell.plans.runs import open_runs
from closebell.plans.staged_loads import (
    ACCEPTED_PRICES,
    admit_loads,
    load_staged_prices,
)
from closebell.reports.checks import check_stored_tables
from closebell.tables import (
    BAR_KEY,
    ERROR_LOG,
    INDICATOR_TYPES,
    INDICATORS,
    JOB_HISTORY,
    PENDING_ERRORS,
    PRICES,
    RUN_MESSAGES,
    STAGED_PRICES,
)
from tests.builders import (
    PAST_TIMESTAMP,
    NOW,
    company,
    create_df,
    ledger_row,
    staged_bar,
    stored_bar,
    values,
    write_tables,
)
from tests.comparing import run_sql

ERROR = {
    "job_id": 1,
    "pipeline_step": "load",
    "task_name": "",
    "error_type": "Timeout",
    "error_msg": "too slow",
}


def test_invalid_row_rejects_only_its_own_load(spark, make_store):
    store = make_store(
        company=[company("A")],
        daily_stock_price=[stored_bar("A", n) for n in range(1, 30)],
    )
    rebuild_indicators(store)
    staged_rows = [
        staged_bar(1, "A", 5, 20),
        staged_bar(1, "A", 0),
        staged_bar(2, "A", 5, 30),
        staged_bar(2, "A", 6, -1),
    ]
    validation_df = admit_loads(store, create_df(spark, STAGED_PRICES, staged_rows))
    assert values(validation_df, "*") == [
        (1, 2, 0, "loaded", 1, 1),
        (2, 2, 1, "rejected", 0, 0),
    ]
    assert values(store.read(ACCEPTED_PRICES), "stage_seq") == [1, 2]
    load_staged_prices(store, create_df(spark, STAGED_PRICES, staged_rows))
    assert values(store.read(PRICES), "close_price") == [10] * 29 + [20]
    columns = [*BAR_KEY, *INDICATOR_TYPES]
    assert values(store.read(INDICATORS), *columns) == values(
        with_indicators(store.read(PRICES)), *columns
    )


def test_accepted_loads_accumulate_and_are_loaded_once(spark, make_store):
    store = make_store(company=[company("A")])
    first_bar = staged_bar(1, "A", 1, 11, stage_seq=1)
    second_bar = staged_bar(2, "A", 2, 12, stage_seq=2)
    for batch in ([first_bar], [second_bar], [second_bar]):
        admit_loads(store, create_df(spark, STAGED_PRICES, batch))
    assert values(store.read(ACCEPTED_PRICES), "load_id") == [1, 2]
    load_staged_prices(store, STAGED_PRICES.empty(spark))
    assert values(store.read(PRICES), "close_price") == [11, 12]
    assert store.read(ACCEPTED_PRICES).isEmpty()


def test_rerun_does_not_duplicate_rejected_messages(spark, make_store):
    store = make_store()
    invalid_messages_df = create_df(
        spark,
        RUN_MESSAGES,
        [{"msg_kind": kind, "sent_at": NOW} for kind in ("start", "finish")],
    )
    for _ in range(2):
        messages.start_runs(store, invalid_messages_df)
        messages.finish_runs(store, invalid_messages_df)
        messages.append_errors(
            store, create_df(spark, PENDING_ERRORS, [ERROR | {"sent_at": NOW}])
        )
    assert values(store.read(messages.REJECTED_RUN_MESSAGES), "msg_id") == [1, 2]
    assert values(store.read(messages.REJECTED_ERROR_REPORTS), "msg_id") == [1]


@pytest.mark.parametrize("job", [admit_loads, load_staged_prices])
def test_nothing_is_written_when_all_loads_are_rejected(spark, make_store, job):
    store = make_store(company=[company("A")])
    job(
        store,
        create_df(
            spark, STAGED_PRICES, [staged_bar(1, "A", 1), staged_bar(1, "UNKNOWN", 1)]
        ),
    )
    assert store.folder.children("") == []


def test_start_messages_and_jobs_share_job_id_sequence(spark, make_store):
    store = make_store(etl_job_history=[ledger_row(4094)])
    job_names = {30: "third", 10: "first", 20: None, 40: "n" * 101}
    start_messages = [
        {"msg_id": i, "msg_kind": "start", "job_name": name, "sent_at": NOW}
        for i, name in job_names.items()
    ]
    messages.start_runs(store, create_df(spark, RUN_MESSAGES, start_messages * 2))
    open_runs(store, "own")
    job_history = values(store.read(JOB_HISTORY), "job_id", "job_name")
    assert job_history == [
        (4094, "stock_etl"),
        (4095, "first"),
        (4096, "third"),
        (4097, "own"),
    ]
    rejected_messages = values(
        store.read(messages.REJECTED_RUN_MESSAGES), "msg_id", "reason"
    )
    assert rejected_messages == [(20, "job_name_not_null"), (40, "job_name_too_long")]


def test_rejected_finish_messages_are_reported_and_not_applied(spark, make_store):
    store = make_store(etl_job_history=[ledger_row(1, "running")])
    overrides = [
        {"job_id": 2},
        {"job_status": None},
        {"job_status": "done"},
        {"sent_at": PAST_TIMESTAMP - timedelta(seconds=1)},
    ]
    finish_message = {
        "msg_kind": "finish",
        "job_id": 1,
        "job_status": "success",
        "sent_at": NOW,
    }
    messages.finish_runs(
        store,
        create_df(
            spark, RUN_MESSAGES, [finish_message | override for override in overrides]
        ),
    )
    assert values(store.read(JOB_HISTORY), "job_status", "ended_at") == [
        ("running", None)
    ]
    rejection_reasons = [
        reason
        for _, reason in values(
            store.read(messages.REJECTED_RUN_MESSAGES), "msg_id", "reason"
        )
    ]
    assert rejection_reasons == [
        "unknown_run",
        "job_status_not_null",
        "bad_status",
        "ends_before_start",
    ]


def test_errors_are_appended_once_without_rewriting_existing_files(spark, make_store):
    store = make_store(
        etl_job_history=[ledger_row(1)],
        etl_error_log=[ERROR | {"error_id": 70, "occurred_at": NOW}],
    )
    existing_files = set(store.read(ERROR_LOG).inputFiles())
    messages.append_errors(
        store,
        create_df(
            spark, PENDING_ERRORS, [ERROR | {"sent_at": NOW, "pipeline_step": "init"}]
        ),
    )
    assert set(store.read(ERROR_LOG).inputFiles()) == existing_files
    assert values(store.read(messages.REJECTED_ERROR_REPORTS), "reason") == ["bad_step"]
    for msg_ids in ([5], [5, 6]):
        error_reports = [
            ERROR | {"sent_at": NOW, "msg_id": msg_id} for msg_id in msg_ids
        ]
        messages.append_errors(store, create_df(spark, PENDING_ERRORS, error_reports))
    assert set(store.read(ERROR_LOG).inputFiles()) > existing_files
    assert values(store.read(ERROR_LOG), "error_id") == [70, 71, 72]


def test_sample_store_has_no_violations_except_orphan_indicators(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    orphans = run_sql(
        input_dir,
        "FROM daily_stock_indicator ANTI JOIN daily_stock_price USING (ticker, trade_date)",
    )
    violations_df = check_stored_tables(spark, input_dir).filter("bad_rows > 0")
    assert values(violations_df, "*") == [
        ("daily_stock_indicator", "foreign_key", orphans.num_rows)
    ]


def test_violations_are_counted_in_all_five_tables(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        company=[company("A"), company("A", company_name=None, country="c" * 51)],
        daily_stock_price=[
            stored_bar("A", 1, open_price=11),
            stored_bar("B", 1, volume=-1),
        ],
        daily_stock_indicator=[stored_bar("A", 1), stored_bar("A", 2)],
        etl_job_history=[
            ledger_row(2, "done", started_at=NOW, ended_at=PAST_TIMESTAMP)
        ],
        etl_error_log=[ERROR | {"pipeline_step": "init", "occurred_at": NOW}],
    )
    assert values(
        check_stored_tables(spark, input_dir).filter("bad_rows > 0"), "*"
    ) == [
        ("company", "company_name_not_null", 1),
        ("company", "country_too_long", 1),
        ("company", "primary_key", 2),
        ("daily_stock_indicator", "foreign_key", 1),
        ("daily_stock_price", "flag_mismatch", 1),
        ("daily_stock_price", "foreign_key", 1),
        ("daily_stock_price", "negative_volume", 1),
        ("etl_error_log", "bad_step", 1),
        ("etl_error_log", "foreign_key", 1),
        ("etl_job_history", "bad_status", 1),
        ("etl_job_history", "ends_before_start", 1),
    ]
