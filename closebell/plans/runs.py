"""Audit logging: record every job run and its errors in the job history and error log, regardless of outcome."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.errors import ConcurrentWriteError
from closebell.operators.constraints import first_violation, row_rules
from closebell.operators.ordering import with_global_row_number
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.sinks.store import Changes, Store
from closebell.sources.fetching import NO_DATA, NO_DATA_MESSAGE
from closebell.tables import (
    ERROR_FIELDS,
    ERROR_LOG,
    JOB_HISTORY,
    RUN_PAGE_BITS,
    RUN_PAGES,
    Table,
)

logger = logging.getLogger(__name__)


class Task(NamedTuple):
    pipeline_step: str
    task_name: str


# Job names used in the job history, and task names used in the error log.
COMPANY_JOB = "company_etl"
STOCK_JOB = "stock_etl"
READ_ROSTER = Task("extract", "get_company_list")
EXTRACT_PROFILES = Task("extract", "extract_company_info")
LOAD_COMPANIES = Task("load", "load_company_info")
PLAN_REFRESH = Task("extract", "get_refresh_start_dates")
EXTRACT_BARS = Task("extract", "extract_daily_stock_info")
CLEAN_BARS = Task("transform", "transform_daily_stock_price")
DERIVE_INDICATORS = Task("transform", "transform_daily_stock_indicator")
LOAD_BARS = Task("load", "load_stock_info")
CLOSE_RUN = Task("load", "finish_etl_job")

# Run errors that violate the error log's constraints (e.g. an `error_type` that is too long), stored untruncated.
UNLOGGED_ERRORS = define_reject_table(
    "unlogged_errors", ERROR_LOG.pick("job_id", *ERROR_FIELDS, "occurred_at")
)

_OPEN_RUNS_KEY = "open_runs"


class RunSummary(NamedTuple):
    """Final status and ticker counts of a run. A ticker may count as neither succeeded nor failed."""

    job_id: int
    job_status: str
    total_record: int | None = None
    success_record: int | None = None
    failed_record: int | None = None

    @classmethod
    def completed(
        cls, job_id: int, total: int, succeeded: int, failed: int
    ) -> "RunSummary":
        """Summarize a completed run. The status is `partial_success` if any ticker failed, even if all did."""
        return cls(
            job_id, "partial_success" if failed else "success", total, succeeded, failed
        )


class Failure(NamedTuple):
    """A fatal run error and the task in which it occurred."""

    job_id: int
    task: Task
    error_type: str
    error_msg: str


class JobRun:
    """A run in progress. The job updates `task` at each step and stages its writes in `changes`."""

    def __init__(self, store: Store, job_id: int, task: Task):
        self.store = store
        self.changes = store.changes()
        self.task = task
        self.summary = RunSummary.completed(job_id, 0, 0, 0)

    def record(
        self, total: int, succeeded: int, failed: int, errors: DataFrame
    ) -> None:
        """Set the run's counts and log `errors` under the current task.

        `errors` must have `failed` rows, with columns `ticker`, `error_type` and `error_msg`.
        A null `error_type` means no data was returned. Extra columns are used only for ordering.
        Nothing is written if `failed` is zero.
        """
        self.summary = RunSummary.completed(
            self.summary.job_id, total, succeeded, failed
        )
        if not failed:
            return
        context = {
            "job_id": self.summary.job_id,
            "occurred_at": self.store.clock(),
            **self.task._asdict(),
        }
        filled_errors = errors.fillna(
            {"error_type": NO_DATA, "error_msg": NO_DATA_MESSAGE}
        )
        log_rows = filled_errors.withColumns(
            {name: F.lit(value) for name, value in context.items()}
        )
        validated = log_rows.withColumn(
            "reason", first_violation(row_rules(ERROR_LOG, ERROR_FIELDS))
        )
        if rejected_count := validated.filter("reason IS NOT NULL").count():
            self.changes.stage_last(
                lambda changes: quarantine_rows(changes, UNLOGGED_ERRORS, validated)
            )

        def append_valid_errors(changes: Changes) -> None:
            valid_errors = validated.filter("reason IS NULL")
            append_with_new_ids(
                self.store,
                changes,
                ERROR_LOG,
                valid_errors,
                errors.columns,
                failed - rejected_count,
            )

        if rejected_count < failed:
            self.changes.stage_last(append_valid_errors)


@contextmanager
def audited_run(store: Store, job_name: str, first_task: Task) -> Iterator[JobRun]:
    """Insert a `running` row in the job history and close it when the block exits.

    The run's data, errors and final job history row are committed atomically. If the block raises,
    they are discarded, the run is recorded as failed at its current task, and the error is re-raised.
    """
    (job_id,) = open_runs(store, job_name)
    run = JobRun(store, job_id, first_task)
    try:
        yield run
        close_runs(store, run.changes, [run.summary])
        run.changes.publish()
    except Exception as error:
        record_failures(
            store, [Failure(job_id, run.task, type(error).__name__, str(error))]
        )
        raise
    logger.info("%s ended: %s", job_name, run.summary)


def open_runs(store: Store, job_name: str, count: int = 1) -> range:
    """Commit `running` rows and return their IDs.

    Different jobs may run concurrently, but each job has only one instance at a time. Any open runs
    of this job are therefore assumed to have been killed and are marked as failed first. If such a
    run was merely slow, it can no longer commit.
    """

    def append_running_rows(changes: Changes) -> None:
        ids = reserve_ids(store, changes, JOB_HISTORY, count)
        rows = [
            {
                "job_id": job_id,
                "job_name": job_name,
                "started_at": now,
                "job_status": "running",
            }
            for job_id in ids
        ]
        changes.append(JOB_HISTORY, JOB_HISTORY.rows(store.spark, rows))
        new_runs = {
            str(job_id): {"job_name": job_name, "started_at": now.isoformat()}
            for job_id in ids
        }
        changes.mark(_OPEN_RUNS_KEY, (store.mark(_OPEN_RUNS_KEY) or {}) | new_runs)

    store.refresh()
    if stale_ids := [
        job_id
        for job_id, run in (store.mark(_OPEN_RUNS_KEY) or {}).items()
        if run["job_name"] == job_name
    ]:
        message = "the run stopped before it could publish anything"
        record_failures(
            store,
            [
                Failure(int(job_id), CLOSE_RUN, "RunInterrupted", message)
                for job_id in stale_ids
            ],
        )
    now = store.clock()
    with store.changes() as changes:
        changes.stage_last(append_running_rows)
    return range(get_latest_job_id(store) - count + 1, get_latest_job_id(store) + 1)


def close_runs(store: Store, changes: Changes, summaries: Sequence[RunSummary]) -> None:
    """Stage the end time, status and counts of runs started by `open_runs`."""

    def upsert_closed_rows(changes: Changes) -> None:
        active_runs = dict(store.mark(_OPEN_RUNS_KEY))
        now = store.clock()
        rows = []
        for summary in summaries:
            run_info = active_runs.pop(str(summary.job_id), None)
            if run_info is None:
                raise ConcurrentWriteError(f"run {summary.job_id}")
            started_at = datetime.fromisoformat(run_info["started_at"])
            rows.append(
                run_info
                | summary._asdict()
                | {"started_at": started_at, "ended_at": max(started_at, now)}
            )
        _upsert_job_history(store, changes, rows)
        changes.mark(_OPEN_RUNS_KEY, active_runs)

    changes.stage_last(upsert_closed_rows)


def record_completed_run(
    store: Store,
    changes: Changes,
    job_name: str,
    started_at: datetime,
    ticker_count: int,
) -> None:
    """Stage a completed run's row, skipping the `running` state, so it commits atomically with the run's data."""

    def add_completed_row(changes: Changes) -> None:
        (job_id,) = reserve_ids(store, changes, JOB_HISTORY, 1)
        row = {
            "job_name": job_name,
            "started_at": started_at,
            "ended_at": max(started_at, store.clock()),
        }
        _upsert_job_history(
            store,
            changes,
            [
                row
                | RunSummary.completed(job_id, ticker_count, ticker_count, 0)._asdict()
            ],
        )

    changes.stage_last(add_completed_row)


def record_failures(store: Store, failures: Sequence[Failure]) -> None:
    """Mark runs as failed and log one run-level error (with a null ticker) for each.

    The two writes are attempted independently and never raise, so they cannot mask the original error.
    """

    def close_as_failed(changes: Changes) -> None:
        close_runs(
            store,
            changes,
            [RunSummary(failure.job_id, "failed") for failure in failures],
        )

    def append_run_errors(changes: Changes) -> None:
        ids = reserve_ids(store, changes, ERROR_LOG, len(failures))
        rows = [
            {"error_id": i, **failure._asdict(), **failure.task._asdict()}
            for i, failure in zip(ids, failures)
        ]
        changes.append(
            ERROR_LOG,
            ERROR_LOG.rows(
                store.spark, [row | {"occurred_at": store.clock()} for row in rows]
            ),
        )

    for failure in failures:
        logger.error(
            "run %d failed at %s: %s",
            failure.job_id,
            failure.task.task_name,
            failure.error_msg,
        )
    for write in (
        close_as_failed,
        lambda changes: changes.stage_last(append_run_errors),
    ):
        try:
            with store.changes() as changes:
                write(changes)
        except Exception:
            logger.exception("could not record a failed run")


def reserve_ids(store: Store, changes: Changes, table: Table, count: int) -> range:
    """Reserve the next `count` IDs for the job history or error log. The table is scanned only on first use."""
    last_id = store.mark(_last_id_key(table))
    if last_id is None:
        last_id = store.read(table).agg(F.max(*table.key)).first()[0] or 0
    changes.mark(_last_id_key(table), last_id + count)
    return range(last_id + 1, last_id + count + 1)


def append_with_new_ids(
    store: Store,
    changes: Changes,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    count: int,
) -> None:
    """Append the `count` rows of `df`, assigning consecutive IDs in `order_by` order."""
    ids = reserve_ids(store, changes, table, count)
    changes.append(
        table,
        with_global_row_number(
            df, order_by, *table.key, after=ids.start - 1, count=count
        ),
    )


def get_runs_with_errors(store: Store, job_ids: Sequence[int]) -> DataFrame:
    """Left join the job history rows of a few runs to the errors logged or quarantined since each run started.

    An outage skews all its errors onto one `job_id`, so the job history rows are broadcast to avoid a shuffle.
    """
    job_history = store.read(JOB_HISTORY, _get_run_partitions(job_ids)).filter(
        F.col("job_id").isin(job_ids)
    )
    errors = store.read(ERROR_LOG).unionByName(
        store.read(UNLOGGED_ERRORS).drop("reason"), allowMissingColumns=True
    )
    run_errors = errors.filter(F.col("job_id").isin(job_ids)).withColumnRenamed(
        "job_id", "logged_by"
    )
    with_errors = run_errors.join(
        F.broadcast(job_history),
        F.expr("logged_by = job_id AND occurred_at >= started_at"),
    )
    ids_with_errors = with_errors.agg(F.collect_set("job_id")).first()[0]
    return with_errors.unionByName(
        job_history.filter(~F.col("job_id").isin(ids_with_errors)),
        allowMissingColumns=True,
    )


def get_latest_run_with_errors(store: Store) -> DataFrame:
    """Return the job history row of the most recently opened run, left joined to its errors."""
    return get_runs_with_errors(store, [get_latest_job_id(store)])


def get_latest_job_id(store: Store) -> int:
    return store.mark(_last_id_key(JOB_HISTORY))


def _last_id_key(table: Table) -> str:
    return f"last_id:{table.name}"


def _get_run_partitions(job_ids: Sequence[int]) -> set[int]:
    return {(job_id >> RUN_PAGE_BITS) % RUN_PAGES for job_id in job_ids}


def _upsert_job_history(store: Store, changes: Changes, rows: Sequence[dict]) -> None:
    """Upsert a few rows by rewriting their partitions, which also compacts those partitions' small files."""
    ids = [row["job_id"] for row in rows]
    unchanged = store.read(JOB_HISTORY, _get_run_partitions(ids)).filter(
        ~F.col("job_id").isin(ids)
    )
    changes.replace(
        JOB_HISTORY,
        unchanged.unionByName(JOB_HISTORY.rows(store.spark, rows)),
        _get_run_partitions(ids),
    )
