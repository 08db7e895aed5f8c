"""End-to-end CLI tests covering input ingestion, store updates and reports."""

import inspect

import pytest
from pyspark.errors import AnalysisException

from closebell.cli import JOBS, REPORTS, STREAMS, main
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import COMPANY, ERROR_LOG, JOB_HISTORY, PRICES
from tests.builders import (
    company,
    day,
    fetch_row,
    raw_bar,
    roster_page,
    values,
    write_tables,
)
from tests.comparing import assert_store_is_valid


def test_first_nightly_run_populates_empty_store_for_reports(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "landed",
        roster_pages=[roster_page("one", ["A"])],
        profile_fetches=[fetch_row("A", {"longName": "Ace"})],
        raw_bars=[raw_bar("A", 1, 1), raw_bar("A", 2, 10), raw_bar("A", 3, 15)],
    )
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "snapshot")
    assert (
        main(
            [
                "run",
                "nightly",
                "--input",
                input_dir,
                "--store",
                store_dir,
                "--backfill-start",
                str(day(2)),
            ]
        )
        == 0
    )
    assert read_table(spark, store_dir, PRICES).count() == 2
    assert (
        main(
            ["report", "latest_snapshot", "--input", store_dir, "--output", output_dir]
        )
        == 0
    )
    assert values(spark.read.parquet(output_dir), "company_name", "daily_return") == [
        ("Ace", 0.5)
    ]


@pytest.mark.parametrize("job", ["refresh-prices", "load-deliveries"])
def test_failed_run_returns_nonzero_exit_code(spark, tmp_path, job):
    input_dir = write_tables(tmp_path / "landed", company=[company("A")])
    store_dir = str(tmp_path / "store")
    partition_dir = tmp_path / "files" / "landing_day=2017-01-02"
    partition_dir.mkdir(parents=True)
    # The unparseable date is synthetic test data.
    (partition_dir / "bars.csv").write_text(
        "ticker,Date,Open,High,Low,Close,Adj Close,Volume,ingest_seq\nA,?,1,1,1,1,1,1,1"
    )
    assert (
        main(
            [
                "run",
                job,
                "--input",
                input_dir,
                "--store",
                store_dir,
                "--bar-files",
                str(partition_dir.parent),
            ]
        )
        == 1
    )
    assert values(read_table(spark, store_dir, JOB_HISTORY), "job_status") == ["failed"]


def test_stream_stops_after_processing_available_input(spark, tmp_path):
    input_dir = write_tables(tmp_path / "landed", profile_fetches=[fetch_row("A", {})])
    store_dir = str(tmp_path / "store")
    assert (
        main(
            [
                "follow",
                "companies",
                "--input",
                input_dir,
                "--store",
                store_dir,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert values(read_table(spark, store_dir, COMPANY), "ticker") == ["A"]


@pytest.mark.parametrize(
    "command, names", [("run", JOBS), ("follow", STREAMS), ("report", REPORTS)]
)
def test_help_lists_all_jobs_streams_and_reports(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in names)


def test_missing_input_is_recorded_as_failed_run(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    with pytest.raises(AnalysisException):
        main(
            [
                "run",
                "sync-companies",
                "--input",
                str(tmp_path / "nowhere"),
                "--store",
                store_dir,
            ]
        )
    assert values(
        read_table(spark, store_dir, JOB_HISTORY), "job_name", "job_status"
    ) == [("company_etl", "failed")]
    assert values(read_table(spark, store_dir, ERROR_LOG), "task_name") == [
        "get_company_list"
    ]


@pytest.mark.parametrize(
    "job",
    [
        "account-prices",
        "load-staged",
        "quarantine-bars",
        "finish-runs",
        "publish-prices",
        "compact-store",
    ],
)
def test_maintenance_jobs_keep_reconciled_store_valid(spark, data_root, tmp_path, job):
    for name in ("reconcile-indicators", job):
        assert (
            main(
                [
                    "run",
                    name,
                    "--input",
                    str(data_root / "sf0.001"),
                    "--store",
                    str(tmp_path),
                ]
            )
            == 0
        )
    assert_store_is_valid(Store(spark, str(tmp_path)))


@pytest.mark.parametrize(
    "job", [*JOBS.values(), *STREAMS.values()], ids=[*JOBS, *STREAMS]
)
def test_job_signatures_accept_cli_arguments(job):
    inspect.signature(job.function).bind(
        "store", *job.landed, **({"policy": None} if job.takes_policy else {})
    )
