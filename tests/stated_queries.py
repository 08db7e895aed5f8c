"""Map each query that can be expressed in SQL to its reference SQL statement."""

from closebell.plans import (
    company_run,
    company_run_sql,
    deliveries,
    deliveries_sql,
    downloads,
    downloads_sql,
    feed,
    feed_sql,
    indicator_jobs,
    indicator_jobs_sql,
    ingestion,
    ingestion_sql,
    messages,
    messages_sql,
    nightly,
    nightly_sql,
    overlap,
    overlap_sql,
    restatements,
    restatements_sql,
    staged_loads,
    staged_loads_sql,
)
from closebell.reports import (
    checks,
    checks_sql,
    coverage,
    coverage_sql,
    feed_health,
    feed_health_sql,
    market,
    market_sql,
    membership,
    membership_sql,
    operations,
    operations_sql,
    peers,
    peers_sql,
    refresh,
    refresh_sql,
    series,
    series_sql,
)
from closebell.streaming import (
    companies,
    companies_sql,
    monitors,
    monitors_sql,
    prices,
    prices_sql,
)

REFERENCE_QUERIES = {
    company_run.company_sync: company_run_sql.SYNCED_COMPANIES,
    company_run.company_run_audit: company_run_sql.COMPANY_RUN_RECORD,
    company_run.roster_reconciliation: company_run_sql.ROSTER_CHANGES,
    overlap.overlapping_runs: overlap_sql.JOB_HISTORY_AFTER_OVERLAP,
    nightly.nightly_run: nightly_sql.COMPANIES_AFTER_NIGHTLY_RUN,
    deliveries.failed_run_audit: deliveries_sql.DELIVERY_OUTCOMES,
    ingestion.roster_from_html: ingestion_sql.PAGE_MEMBERS,
    ingestion.company_profile_ingest: ingestion_sql.PROFILE_OUTCOMES,
    ingestion.bar_response_flatten: ingestion_sql.FLATTENED_RESPONSES,
    downloads.keyed_fetch_retry: downloads_sql.DOWNLOAD_OUTCOMES,
    downloads.provider_price_refresh: downloads_sql.BARS_REFRESHED_FROM_RESPONSES,
    feed.clean_prices: feed_sql.CLEANED_BARS,
    feed.dedupe_keep_last: feed_sql.COMPACTED_FEED,
    feed.bar_quarantine: feed_sql.QUARANTINED_BARS,
    staged_loads.guarded_load: staged_loads_sql.LOAD_VALIDATION_RESULTS,
    staged_loads.price_upsert: staged_loads_sql.MERGED_PRICES,
    staged_loads.staged_load_repair: staged_loads_sql.INDICATORS_CHANGED_BY_LOADS,
    indicator_jobs.indicator_rebuild: indicator_jobs_sql.REBUILT_INDICATORS,
    indicator_jobs.indicator_upsert: indicator_jobs_sql.MERGED_INDICATORS,
    indicator_jobs.indicator_reconciliation: indicator_jobs_sql.INDICATOR_MISMATCHES,
    indicator_jobs.indicator_repair: indicator_jobs_sql.REPAIRED_INDICATORS,
    restatements.missed_corrections: restatements_sql.MISSED_CORRECTIONS,
    restatements.restatement_reload: restatements_sql.RELOADED_SERIES,
    messages.run_start: messages_sql.JOB_HISTORY_AFTER_STARTS,
    messages.run_finish: messages_sql.JOB_HISTORY_AFTER_FINISHES,
    messages.error_log_append: messages_sql.ERROR_LOG_AFTER_REPORTS,
    checks.check_price_rules: checks_sql.PRICE_RULE_VIOLATIONS,
    checks.check_column_contract: checks_sql.COLUMN_VIOLATIONS,
    checks.check_unique_keys: checks_sql.DUPLICATE_KEYS,
    checks.check_foreign_keys: checks_sql.ORPHAN_KEYS,
    checks.check_audit_rules: checks_sql.AUDIT_RULE_VIOLATIONS,
    refresh.fetch_plan: refresh_sql.FETCH_PLAN,
    refresh.history_tail: refresh_sql.HISTORY_TAIL,
    refresh.refresh_change_set: refresh_sql.CHANGE_SET,
    refresh.daily_bar_ingest: refresh_sql.BARS_TO_REFRESH,
    refresh.batch_counts: refresh_sql.BATCH_COUNTS,
    refresh.incremental_indicators: refresh_sql.BATCH_INDICATORS,
    feed_health.feed_quality_counts: feed_health_sql.QUALITY_COUNTS,
    feed_health.bar_revisions: feed_health_sql.REVISIONS,
    coverage.trading_gaps: coverage_sql.GAPS,
    coverage.store_freshness: coverage_sql.FRESHNESS,
    membership.roster_membership_spells: membership_sql.MEMBERSHIP_PERIODS,
    membership.profile_change_history: membership_sql.PROFILE_VERSIONS,
    membership.roster_index_returns: membership_sql.INDEX_RETURNS,
    series.latest_snapshot: series_sql.LATEST_BARS,
    series.ma_crossovers: series_sql.CROSSOVERS,
    series.volume_spikes: series_sql.VOLUME_SPIKES,
    series.period_bars: series_sql.PERIOD_BARS,
    series.return_risk_summary: series_sql.YEARLY_RISK,
    series.exponential_averages: series_sql.EXPONENTIAL_AVERAGES,
    market.sector_daily_returns: market_sql.SECTOR_RETURNS,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.top_movers: market_sql.TOP_MOVERS,
    market.market_beta: market_sql.BETAS,
    peers.industry_peer_correlations: peers_sql.BEST_PEERS,
    peers.comovement_groups: peers_sql.COMOVEMENT_GROUPS,
    operations.run_health_daily: operations_sql.DAILY_HEALTH,
    operations.error_summary: operations_sql.ERROR_SUMMARY,
    operations.failing_ticker_streaks: operations_sql.FAILURE_STREAKS,
    operations.ledger_reconciliation: operations_sql.JOB_HISTORY_FINDINGS,
    prices.stream_refresh: prices_sql.STREAMED_SERIES,
    companies.stream_company_upsert: companies_sql.STREAMED_COMPANIES,
    monitors.stream_feed_quality: monitors_sql.HOURLY_COUNTS,
    monitors.stream_latest_bar: monitors_sql.LATEST_PRICES,
    monitors.stream_error_bursts: monitors_sql.ERROR_BURST_SESSIONS,
}
