"""Archive each daily delivery in a separate run, and record the step at which invalid deliveries fail."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from closebell.errors import ConstraintViolation, UnreadableDate
from closebell.functions.bars import bar_rejection_reason, is_complete
from closebell.functions.dates import utc_day
from closebell.operators.cleaning import to_stored_format, standardize
from closebell.operators.incremental import filter_by_tickers
from closebell.operators.lookup import lookup
from closebell.plans import runs
from closebell.plans.runs import Failure, RunSummary
from closebell.plans.trials import create_trial_store
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    BAR_KEY,
    BAR_VALUE_FIELDS,
    COMPANY,
    PRICES,
    RAW_BARS,
    RUN_COUNT_FIELDS,
    Partitioning,
    Table,
)

CLEANED_DELIVERIES = Table(
    "cleaned_deliveries",
    {
        "run_day": "date",
        "ingest_seq": "bigint",
        **PRICES.pick(*BAR_KEY, *BAR_VALUE_FIELDS, "ohlc_valid"),
    },
    partitioning=Partitioning("landing_day", "run_day"),
)

_RUN_DAY_JOBS = Table("run_days", {"run_day": "date", "job_id": "bigint"})


def load_deliveries(
    store: Store, raw_bars: DataFrame
) -> dict[date, RunSummary | Failure]:
    """Clean and store the bars of known companies, with one independent run per UTC day of `landed_at`.

    If any complete bar fails validation, its day fails and writes no bars, without affecting other
    days. Because the runs are independent, all days are validated in one pass and written in
    another. Rerunning overwrites the partition of each successful day.
    """
    company = store.read(COMPANY)
    bars = standardize(raw_bars).withColumn("run_day", utc_day("landed_at"))
    validation_results = sorted(validate_daily_deliveries(bars, company).collect())
    if not validation_results:
        return {}
    job_ids = runs.open_runs(store, runs.STOCK_JOB, len(validation_results))
    outcomes = {
        result.run_day: _build_run_outcome(job_id, result)
        for job_id, result in zip(job_ids, validation_results)
    }
    if failures := [
        outcome for outcome in outcomes.values() if isinstance(outcome, Failure)
    ]:
        runs.record_failures(store, failures)
    if successes := {
        day: outcome
        for day, outcome in outcomes.items()
        if isinstance(outcome, RunSummary)
    }:
        _write_daily_deliveries(
            store,
            lookup(
                bars, company.select("ticker"), ["ticker"], "ingest_seq", "left_semi"
            ),
            successes,
        )
    return outcomes


def validate_daily_deliveries(bars: DataFrame, company: DataFrame) -> DataFrame:
    """Per `run_day`, count known tickers and those with a complete bar, and report one ticker per error type."""
    ticker_flags = (
        bars.withColumn("fault", bar_rejection_reason())
        .groupBy("run_day", "ticker")
        .agg(
            F.expr("bool_or(fault IS DISTINCT FROM 'missing_value') AS complete"),
            F.expr("bool_or(fault = 'bad_date') AS bad_date"),
            F.expr("bool_or(fault NOT IN ('missing_value', 'bad_date')) AS bad_value"),
        )
    )
    return (
        filter_by_tickers(ticker_flags, company)
        .groupBy("run_day")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("count_if(complete) AS succeeded"),
            F.expr("min(ticker) FILTER (WHERE bad_date) AS bad_date_ticker"),
            F.expr("min(ticker) FILTER (WHERE bad_value) AS bad_value_ticker"),
        )
    )


def _build_run_outcome(job_id: int, validation: Row) -> RunSummary | Failure:
    if validation.bad_date_ticker is not None:
        message = f"a bar of {validation.bad_date_ticker} landed on {validation.run_day} has no yyyy-MM-dd date"
        return Failure(job_id, runs.CLEAN_BARS, UnreadableDate.__name__, message)
    if validation.bad_value_ticker is not None:
        message = f"a bar of {validation.bad_value_ticker} landed on {validation.run_day} breaks a rule of {PRICES.name}"
        return Failure(job_id, runs.LOAD_BARS, ConstraintViolation.__name__, message)
    return RunSummary.completed(job_id, validation.total, validation.succeeded, 0)


def _write_daily_deliveries(
    store: Store, bars: DataFrame, summaries_by_day: dict[date, RunSummary]
) -> None:
    cleaned = to_stored_format(
        bars.filter(is_complete() & F.col("run_day").isin(list(summaries_by_day)))
    )
    try:
        with store.changes() as changes:
            changes.replace(CLEANED_DELIVERIES, cleaned, partitions=summaries_by_day)
            runs.close_runs(store, changes, list(summaries_by_day.values()))
    except Exception as error:
        error_details = (runs.LOAD_BARS, type(error).__name__, str(error))
        runs.record_failures(
            store,
            [
                Failure(summary.job_id, *error_details)
                for summary in summaries_by_day.values()
            ],
        )
        raise


def failed_run_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load deliveries into a trial store and return each day's audit record and error log details."""
    store = create_trial_store(spark, data_dir, store_dir)
    outcomes = load_deliveries(store, read_table(spark, data_dir, RAW_BARS))
    daily_jobs = _RUN_DAY_JOBS.rows(
        spark,
        [
            {"run_day": day, "job_id": outcome.job_id}
            for day, outcome in outcomes.items()
        ],
    )
    run_records = runs.get_runs_with_errors(
        store, [outcome.job_id for outcome in outcomes.values()]
    )
    daily_audit = run_records.join(F.broadcast(daily_jobs), "job_id")
    return daily_audit.select(
        "run_day", "job_status", *RUN_COUNT_FIELDS, "pipeline_step", "task_name"
    )
