"""Command-line interface for running batch jobs, streaming jobs and reports on given input and output paths."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closebell.catalog import TABLES_BY_NAME
from closebell.errors import DataRejected
from closebell.models import anomalies, forecasts, sectors, segments
from closebell.plans import (
    company_run,
    deliveries,
    downloads,
    feed,
    indicator_jobs,
    ingestion,
    messages,
    nightly,
    price_run,
    publishing,
    replay,
    restatements,
    runs,
    staged_loads,
    upkeep,
)
from closebell.plans.runs import Failure, RunSummary, Task, audited_run
from closebell.reports import (
    checks,
    coverage,
    feed_health,
    market,
    membership,
    operations,
    peers,
    refresh,
    series,
)
from closebell.session import build_session
from closebell.settings import RefreshPolicy
from closebell.sinks.database import load_database_config
from closebell.sinks.store import Store
from closebell.sources.bar_files import to_raw_bars, read_bar_files
from closebell.sources.folder import read_table, stream_table
from closebell.streaming import companies, monitors, prices
from closebell.tables import (
    BAR_FETCHES,
    PENDING_ERRORS,
    PROFILE_FETCHES,
    RAW_BARS,
    ROSTER_PAGES,
    RUN_MESSAGES,
    STAGED_PRICES,
    Table,
)

logger = logging.getLogger(__name__)


class Job(NamedTuple):
    """A job definition whose function takes a store and one DataFrame per input table in `landed`.

    If an input cannot be opened, a failed run is recorded under the job name and task in `audit`.
    """

    function: Callable
    landed: Sequence[Table] = ()
    takes_policy: bool = False
    audit: tuple[str, Task] | None = None


_COMPANY_AUDIT = (runs.COMPANY_JOB, runs.READ_ROSTER)
_PRICE_AUDIT = (runs.STOCK_JOB, runs.EXTRACT_BARS)


def download_prices(store: Store, policy: RefreshPolicy) -> RunSummary:
    """The price run on bars downloaded from `spark.closebell.provider.barsUrl`."""
    return downloads.refresh_from_provider(
        store, downloads.load_provider_service(store.spark, "bars"), policy
    )


def download_companies(store: Store, pages: DataFrame) -> RunSummary:
    """The company run on profiles downloaded from `spark.closebell.provider.profilesUrl`."""
    return downloads.sync_from_provider(
        store, pages, downloads.load_provider_service(store.spark, "profiles")
    )


def export_database(store: Store) -> None:
    """Upsert companies, prices and indicators into the database at `spark.closebell.jdbc.url`."""
    publishing.export_store(store, load_database_config(store.spark))


def import_database(store: Store) -> None:
    """Initialize a store from the tables in the database at `spark.closebell.jdbc.url`."""
    publishing.import_store(store, load_database_config(store.spark))


JOBS = {
    "nightly": Job(
        nightly.run_night,
        [ROSTER_PAGES, PROFILE_FETCHES, RAW_BARS],
        takes_policy=True,
        audit=_COMPANY_AUDIT,
    ),
    "sync-companies": Job(
        company_run.sync_companies,
        [ROSTER_PAGES, PROFILE_FETCHES],
        audit=_COMPANY_AUDIT,
    ),
    "refresh-prices": Job(
        price_run.refresh_prices, [RAW_BARS], takes_policy=True, audit=_PRICE_AUDIT
    ),
    "account-prices": Job(
        price_run.refresh_and_account, [RAW_BARS], takes_policy=True, audit=_PRICE_AUDIT
    ),
    "replay-days": Job(
        replay.replay_missed_days, [RAW_BARS], takes_policy=True, audit=_PRICE_AUDIT
    ),
    "reload-restated": Job(restatements.reload_restated, [RAW_BARS], takes_policy=True),
    "audit-extract": Job(
        price_run.audit_extract, [RAW_BARS], takes_policy=True, audit=_PRICE_AUDIT
    ),
    "download-companies": Job(download_companies, [ROSTER_PAGES], audit=_COMPANY_AUDIT),
    "download-prices": Job(download_prices, takes_policy=True),
    "load-deliveries": Job(deliveries.load_deliveries, [RAW_BARS], audit=_PRICE_AUDIT),
    "admit-staged": Job(staged_loads.admit_loads, [STAGED_PRICES]),
    "load-staged": Job(staged_loads.load_staged_prices, [STAGED_PRICES]),
    "rebuild-indicators": Job(indicator_jobs.rebuild_indicators),
    "reconcile-indicators": Job(indicator_jobs.reconcile_indicators),
    "upsert-corrections": Job(
        indicator_jobs.upsert_corrected_indicators, [STAGED_PRICES]
    ),
    "compact-feed": Job(feed.compact_feed, [RAW_BARS]),
    "quarantine-bars": Job(feed.quarantine_bars, [RAW_BARS]),
    "ingest-rosters": Job(ingestion.ingest_rosters, [ROSTER_PAGES]),
    "ingest-profiles": Job(ingestion.ingest_profiles, [PROFILE_FETCHES]),
    "ingest-answers": Job(ingestion.ingest_bar_answers, [BAR_FETCHES]),
    "start-runs": Job(messages.start_runs, [RUN_MESSAGES]),
    "finish-runs": Job(messages.finish_runs, [RUN_MESSAGES]),
    "append-errors": Job(messages.append_errors, [PENDING_ERRORS]),
    "publish-prices": Job(publishing.publish_prices),
    "export-database": Job(export_database),
    "import-database": Job(import_database),
    "compact-store": Job(upkeep.compact_tables),
}

STREAMS = {
    "prices": Job(prices.follow_bars, [RAW_BARS], takes_policy=True),
    "companies": Job(companies.follow_profiles, [PROFILE_FETCHES]),
    "feed-quality": Job(monitors.follow_feed_quality, [RAW_BARS]),
    "price-board": Job(monitors.follow_price_board, [RAW_BARS]),
    "error-bursts": Job(monitors.follow_error_bursts, [PENDING_ERRORS]),
}

REPORTS = {
    report.__name__: report
    for report in [
        checks.check_price_rules,
        checks.check_column_contract,
        checks.check_unique_keys,
        checks.check_foreign_keys,
        checks.check_audit_rules,
        checks.check_stored_tables,
        staged_loads.guarded_load,
        refresh.fetch_plan,
        refresh.history_tail,
        refresh.refresh_change_set,
        refresh.daily_bar_ingest,
        refresh.batch_counts,
        refresh.incremental_indicators,
        restatements.missed_corrections,
        indicator_jobs.indicator_repair,
        feed.clean_prices,
        feed_health.feed_quality_counts,
        feed_health.bar_revisions,
        feed_health.approx_batch_counts,
        feed_health.approx_heavy_tickers,
        coverage.trading_gaps,
        coverage.store_freshness,
        company_run.roster_reconciliation,
        membership.roster_membership_spells,
        membership.profile_change_history,
        membership.roster_index_returns,
        series.latest_snapshot,
        series.ma_crossovers,
        series.volume_spikes,
        series.period_bars,
        series.return_risk_summary,
        series.exponential_averages,
        market.sector_daily_returns,
        market.market_breadth,
        market.top_movers,
        market.market_beta,
        market.approx_return_quantiles,
        peers.industry_peer_correlations,
        peers.comovement_groups,
        operations.run_health_daily,
        operations.error_summary,
        operations.failing_ticker_streaks,
        operations.ledger_reconciliation,
        forecasts.volume_forecast_model,
        forecasts.direction_model,
        sectors.sector_imputation_model,
        segments.ticker_clusters,
        anomalies.bar_anomaly_model,
        upkeep.unused_folders,
    ]
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a run's input data was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"closebell {options.name}"
    )
    try:
        return options.command(spark, options) or 0
    except DataRejected as error:
        logger.error("%s was refused: %s", options.name, error)
        return 1


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.name]
    store = Store(spark, options.store, options.input)
    try:
        inputs = [_read_input(spark, table, options) for table in job.landed]
    except Exception:
        with audited_run(store, *job.audit) if job.audit else nullcontext():
            raise
    result = job.function(store, *inputs, **_policy_kwargs(job, options))
    outcomes = result.values() if isinstance(result, Mapping) else []
    return int(any(isinstance(outcome, DataRejected | Failure) for outcome in outcomes))


def _read_input(
    spark: SparkSession, table: Table, options: argparse.Namespace
) -> DataFrame:
    if table is RAW_BARS and options.bar_files:
        return to_raw_bars(read_bar_files(spark, options.bar_files))
    return read_table(spark, options.input, table)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAMS[options.name]
    stream = stream_table(
        spark, options.input, *job.landed, files_per_batch=options.files_per_batch
    )
    store = Store(spark, options.store, options.input)
    job.function(
        store, stream, options.every, **_policy_kwargs(job, options)
    ).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.name in TABLES_BY_NAME:
        report_df = read_table(spark, options.input, TABLES_BY_NAME[options.name])
    else:
        report_df = REPORTS[options.name](spark, options.input)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(truncate=200)


def _policy_kwargs(job: Job, options: argparse.Namespace) -> dict[str, RefreshPolicy]:
    return (
        {"policy": RefreshPolicy(options.backfill_start, options.refresh_rows)}
        if job.takes_policy
        else {}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closebell", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        verb: str, handler: Callable, summary: str, choices: Mapping[str, str]
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(f"  {name:28}{text}" for name, text in choices.items())
        subparser = subparsers.add_parser(
            verb,
            help=summary,
            epilog=epilog,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.add_argument(
            "name", choices=choices, metavar="NAME", help="one of the names below"
        )
        subparser.add_argument(
            "--input", required=True, help="folder of <table>.parquet"
        )
        subparser.set_defaults(command=handler)
        return subparser

    def describe_jobs(jobs: Mapping[str, Job]) -> dict[str, str]:
        return {name: _docstring_summary(job.function) for name, job in jobs.items()}

    run_parser = add_command("run", _run, "run a batch job", describe_jobs(JOBS))
    run_parser.add_argument(
        "--bar-files", help="folder of delivered CSV files to read in place of raw_bars"
    )
    follow_parser = add_command(
        "follow", _follow, "run a streaming job", describe_jobs(STREAMS)
    )
    follow_parser.add_argument(
        "--every",
        help='trigger interval such as "1 minute"; without it, stop when caught up',
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    for job_parser in (run_parser, follow_parser):
        job_parser.add_argument(
            "--store",
            required=True,
            help="output store; a new one adopts the tables in --input",
        )
        job_parser.add_argument(
            "--backfill-start",
            type=date.fromisoformat,
            default=RefreshPolicy.backfill_start,
        )
        job_parser.add_argument(
            "--refresh-rows", type=int, default=RefreshPolicy.refresh_rows
        )

    report_choices = {
        name: _docstring_summary(report) for name, report in REPORTS.items()
    }
    report_choices |= dict.fromkeys(TABLES_BY_NAME, "The store's table of this name.")
    report_parser = add_command(
        "report", _report, "compute a report, a check or a model", report_choices
    )
    report_parser.add_argument(
        "--output", help="new folder for the result; without it, print the first rows"
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
