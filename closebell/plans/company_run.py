"""Company sync job: update the company table from the latest rosters and profiles."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.errors import ConstraintViolation, DataRejected, RosterParseError
from closebell.operators.companies import (
    deactivate_unlisted,
    diff_roster,
    upsert_companies,
)
from closebell.operators.constraints import require_valid, row_rules
from closebell.operators.lookup import lookup
from closebell.plans import runs
from closebell.plans.ingestion import ROSTER_ENTRIES, UNREADABLE_PAGES
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.plans.runs import (
    JobRun,
    RunSummary,
    audited_run,
    get_latest_run_with_errors,
)
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.settings import MAX_ATTEMPTS
from closebell.sinks.store import Store
from closebell.sources import rosters
from closebell.sources.folder import read_table
from closebell.sources.profiles import resolve_latest_profile_requests
from closebell.tables import (
    COMPANY,
    COMPANY_ATTRIBUTES,
    PROFILE_FETCHES,
    ROSTER_PAGES,
    RUN_COUNT_FIELDS,
)

# Error type logged when a listed ticker has no profile even though none of its requests raised an error.
NO_PROFILE_ERROR = "NoProfileReturned"

OVERLONG_ENTRIES = define_reject_table(
    "overlong_roster_entries", ROSTER_ENTRIES.columns, ["page_id", "row_no"]
)

_TICKER_TOO_LONG = f"length(ticker) > {COMPANY.max_lengths['ticker']}"


def sync_companies(
    store: Store, pages: DataFrame, fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> RunSummary:
    """Upsert listed tickers that have a profile and deactivate unlisted ones, in one audited run.

    A listed ticker without a profile is logged and left unchanged. An unparseable roster or a value
    that exceeds its length limit raises `DataRejected` and leaves the company table unchanged.
    """
    with audited_run(store, runs.COMPANY_JOB, runs.READ_ROSTER) as run:
        apply_profiles(
            run,
            get_current_roster(pages),
            resolve_latest_profile_requests(fetches, max_attempts),
        )
    return run.summary


def get_current_roster(pages: DataFrame) -> DataFrame:
    """Return the roster entries from the latest page of each index.

    Raises `RosterParseError` if any of these pages is unreadable, since its members would otherwise be deactivated.
    """
    latest_pages = rosters.parse_pages(rosters.get_latest_pages(pages))
    unreadable = (
        rosters.get_unreadable_pages(latest_pages)
        .selectExpr("count(*) AS pages", "min(url) AS url")
        .first()
    )
    if unreadable.pages:
        raise RosterParseError(
            f"{unreadable.pages} newest pages have no Symbol column, such as that of {unreadable.url}"
        )
    return rosters.extract_roster_entries(latest_pages)


def apply_profiles(run: JobRun, entries: DataFrame, requests: DataFrame) -> None:
    """Record counts and errors for the roster entries, including duplicates, and stage the new company table.

    If no profile was fetched, a provider failure is the likely cause, so no company is updated or
    deactivated. A ticker over the length limit fits neither the company table nor the error log:
    it fails the run, and its entries are quarantined without truncation.
    """
    run.task = runs.EXTRACT_PROFILES
    entry_counts = entries.groupBy("ticker").agg(F.count("*").alias("entries"))
    listed = materialize(entry_counts.join(requests, "ticker", "left"))
    total, succeeded, overlong_count = listed.selectExpr(
        "coalesce(sum(entries), 0)",
        "coalesce(sum(entries) FILTER (WHERE succeeded), 0)",
        f"count_if({_TICKER_TOO_LONG})",
    ).first()
    if overlong_count:
        run.task = runs.LOAD_COMPANIES
        rejected_entries = entries.filter(_TICKER_TOO_LONG).withColumn(
            "reason", F.lit("ticker_too_long")
        )
        with run.store.changes() as changes:
            quarantine_rows(changes, OVERLONG_ENTRIES, rejected_entries)
        raise ConstraintViolation(
            f"{overlong_count} listed tickers are too long; see {OVERLONG_ENTRIES.name}"
        )
    failed_tickers = listed.filter("succeeded IS NOT TRUE").select(
        "ticker", "error_type", "error_msg"
    )
    failed_entries = lookup(
        entries, failed_tickers, ["ticker"], spread_by="page_id, row_no", how="inner"
    )
    errors = failed_entries.select("page_id", "row_no", *failed_tickers.columns)
    run.record(
        total,
        succeeded,
        total - succeeded,
        errors.fillna({"error_type": NO_PROFILE_ERROR}),
    )
    if not succeeded:
        return

    run.task = runs.LOAD_COMPANIES
    profiles = listed.filter("succeeded").select("ticker", *COMPANY_ATTRIBUTES)
    require_valid(profiles, COMPANY, row_rules(COMPANY, profiles.columns))
    run.changes.replace(
        COMPANY,
        upsert_companies(
            deactivate_unlisted(run.store.read(COMPANY), listed), profiles
        ),
    )


def preview_roster_changes(store: Store, pages: DataFrame) -> DataFrame:
    """Return the changes the latest rosters would make to the company table, without applying them.

    An empty or incomplete roster produces no changes. Unreadable pages are quarantined.
    """
    latest_pages = rosters.parse_pages(rosters.get_latest_pages(pages))
    with store.changes() as changes:
        quarantine_rows(changes, UNREADABLE_PAGES, latest_pages)
    entries = rosters.extract_roster_entries(latest_pages)
    is_valid_roster = (
        rosters.get_unreadable_pages(latest_pages).isEmpty() and not entries.isEmpty()
    )
    return diff_roster(store.read(COMPANY), entries).filter(F.lit(is_valid_roster))


def roster_reconciliation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the companies that the latest rosters would add, reactivate or deactivate."""
    return preview_roster_changes(
        create_trial_store(spark, data_dir, store_dir),
        read_table(spark, data_dir, ROSTER_PAGES),
    )


def company_sync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync companies in a trial store and return the company table, unchanged if the data was rejected."""
    return _run_trial_sync(spark, data_dir, store_dir).read(COMPANY)


def company_run_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync companies in a trial store and return the run's audit record joined with its logged errors."""
    fetch_error_expr = f"if(ticker IS NULL, NULL, nullif(error_type, '{NO_PROFILE_ERROR}')) AS fetch_error"
    return get_latest_run_with_errors(
        _run_trial_sync(spark, data_dir, store_dir)
    ).selectExpr(
        "job_status",
        *RUN_COUNT_FIELDS,
        "ticker",
        "pipeline_step",
        "task_name",
        fetch_error_expr,
    )


def _run_trial_sync(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    store = create_trial_store(spark, data_dir, store_dir)
    with suppress(DataRejected):
        sync_companies(
            store,
            read_table(spark, data_dir, ROSTER_PAGES),
            read_table(spark, data_dir, PROFILE_FETCHES),
        )
    return store
