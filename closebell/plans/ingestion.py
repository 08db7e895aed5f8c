"""Ingest raw roster pages and provider responses into tables, quarantining records that cannot be parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.cleaning import BAR_FIELDS
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.plans.trials import create_trial_store
from closebell.settings import MAX_ATTEMPTS
from closebell.sinks.store import Store
from closebell.sources.bar_answers import flatten_responses, find_incomplete_responses
from closebell.sources.folder import read_table
from closebell.sources.profiles import resolve_profile_requests
from closebell.sources.rosters import parse_pages, extract_roster_entries
from closebell.tables import (
    BAR_FETCHES,
    COMPANY,
    COMPANY_ATTRIBUTES,
    PROFILE_FETCHES,
    ROSTER_PAGES,
    Partitioning,
    Table,
)

ROSTER_ENTRIES = Table(
    "roster_entries",
    {
        "page_id": "bigint",
        "row_no": "int",
        "url": "string",
        "symbol": "string",
        "ticker": "string",
    },
)
UNREADABLE_PAGES = define_reject_table(
    "unreadable_pages", ROSTER_PAGES.pick("page_id", "url", "fetched_at"), ["page_id"]
)

PROFILE_REQUESTS = Table(
    "profile_requests",
    {
        **PROFILE_FETCHES.pick("ticker", "round_no"),
        "attempts": "int",
        "succeeded": "boolean",
        **COMPANY.pick(*COMPANY_ATTRIBUTES),
        **PROFILE_FETCHES.pick("error_type", "error_msg"),
    },
    partitioning=Partitioning("outcome", "if(succeeded, 'companies', 'errors')"),
)

RESPONSE_BARS = Table(
    "answered_bars",
    {"fetch_id": "bigint", "bar_no": "int", "ticker": "string", **BAR_FIELDS},
)
INCOMPLETE_RESPONSES = define_reject_table(
    "incomplete_answers",
    {**BAR_FETCHES.pick("fetch_id", "ticker"), "missing_fields": "array<string>"},
    ["fetch_id"],
)


def ingest_rosters(store: Store, pages: DataFrame) -> None:
    """Store the roster entries of every page, and quarantine pages without a table or Symbol header."""
    parsed_pages = parse_pages(pages)
    with store.changes() as changes:
        changes.replace(ROSTER_ENTRIES, extract_roster_entries(parsed_pages))
        quarantine_rows(changes, UNREADABLE_PAGES, parsed_pages)


def ingest_profiles(
    store: Store, fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> None:
    """Store the outcome of each profile request in the `companies` or `errors` partition."""
    with store.changes() as changes:
        changes.replace(
            PROFILE_REQUESTS, resolve_profile_requests(fetches, max_attempts)
        )


def ingest_bar_answers(store: Store, fetches: DataFrame) -> None:
    """Flatten all responses into a single table of bars, and quarantine responses with missing fields."""
    responses = fetches.select("fetch_id", "ticker", "payload")
    with store.changes() as changes:
        changes.replace(RESPONSE_BARS, flatten_responses(responses))
        quarantine_rows(
            changes,
            INCOMPLETE_RESPONSES,
            find_incomplete_responses(responses).withColumn(
                "reason", F.lit("missing_field")
            ),
        )


def roster_from_html(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest rosters into a trial store and return the member tickers from every page."""
    store = create_trial_store(spark, data_dir, store_dir)
    ingest_rosters(store, read_table(spark, data_dir, ROSTER_PAGES))
    return store.read(ROSTER_ENTRIES)


def company_profile_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest profiles into a trial store and return a company row or an error for each recorded request."""
    store = create_trial_store(spark, data_dir, store_dir)
    ingest_profiles(store, read_table(spark, data_dir, PROFILE_FETCHES))
    return store.read(PROFILE_REQUESTS)


def bar_response_flatten(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest recorded bar responses into a trial store and return one row per bar line."""
    store = create_trial_store(spark, data_dir, store_dir)
    ingest_bar_answers(store, read_table(spark, data_dir, BAR_FETCHES))
    return store.read(RESPONSE_BARS)
