"""Registry of all tables that jobs can write to a store, keyed by table name."""

from closebell.plans import (
    company_run,
    deliveries,
    downloads,
    feed,
    indicator_jobs,
    ingestion,
    messages,
    price_history,
    price_run,
    publishing,
    replay,
    runs,
    staged_loads,
)
from closebell.streaming import companies, monitors, prices
from closebell.tables import STORED_TABLES

TABLES_BY_NAME = {
    table.name: table
    for table in [
        *STORED_TABLES,
        company_run.OVERLONG_ENTRIES,
        deliveries.CLEANED_DELIVERIES,
        downloads.BAR_DOWNLOADS,
        downloads.PROFILE_DOWNLOADS,
        feed.COMPACTED_BARS,
        feed.VALIDATED_BARS,
        feed.UNCONVERTIBLE_BARS,
        indicator_jobs.PROVISIONAL_INDICATORS,
        indicator_jobs.OVERFLOWING_RATIOS,
        indicator_jobs.ORPHAN_INDICATORS,
        ingestion.ROSTER_ENTRIES,
        ingestion.UNREADABLE_PAGES,
        ingestion.PROFILE_REQUESTS,
        ingestion.RESPONSE_BARS,
        ingestion.INCOMPLETE_RESPONSES,
        messages.APPLIED_MESSAGES,
        messages.REJECTED_RUN_MESSAGES,
        messages.REJECTED_ERROR_REPORTS,
        price_history.RECENT_DATES,
        price_run.BAR_ACCOUNTS,
        publishing.PUBLISHED_PRICES,
        replay.REPLAYED_BARS,
        runs.UNLOGGED_ERRORS,
        staged_loads.ACCEPTED_PRICES,
        companies.STREAMED_PROFILES,
        companies.REJECTED_PROFILES,
        monitors.HOURLY_FEED_QUALITY,
        monitors.PRICE_BOARD,
        monitors.SEEN_ERROR_REPORTS,
        monitors.ERROR_BURSTS,
        prices.STREAM_START_DATES,
        prices.STREAMED_BARS,
        prices.REJECTED_BARS,
    ]
}
