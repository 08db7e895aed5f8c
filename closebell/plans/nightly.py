"""Nightly job: sync companies, then refresh prices for the updated company list."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.errors import DataRejected
from closebell.plans.company_run import sync_companies
from closebell.plans.price_run import refresh_prices
from closebell.plans.runs import COMPANY_JOB, STOCK_JOB, RunSummary
from closebell.plans.trials import create_trial_store
from closebell.settings import RefreshPolicy
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    COMPANY,
    INDICATORS,
    PRICES,
    PROFILE_FETCHES,
    RAW_BARS,
    ROSTER_PAGES,
)


def run_night(
    store: Store,
    pages: DataFrame,
    fetches: DataFrame,
    raw_bars: DataFrame,
    policy: RefreshPolicy = RefreshPolicy(),
) -> dict[str, RunSummary | DataRejected]:
    """Run both jobs, so new companies are backfilled and removed ones stop refreshing the same night.

    Each run has its own job history row and commit. If the company run fails for any reason, prices
    are still refreshed for the existing companies. Returns each job's summary or `DataRejected`.
    """
    try:
        company_result = _run_catching_rejection(sync_companies, store, pages, fetches)
    finally:
        price_result = _run_catching_rejection(refresh_prices, store, raw_bars, policy)
    return {COMPANY_JOB: company_result, STOCK_JOB: price_result}


def _run_catching_rejection(
    job: Callable[..., RunSummary], *args: object
) -> RunSummary | DataRejected:
    try:
        return job(*args)
    except DataRejected as error:
        return error


def nightly_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the nightly job in a trial store and return row counts and the latest values per company."""
    store = create_trial_store(spark, data_dir, store_dir)
    run_night(
        store,
        *(
            read_table(spark, data_dir, table)
            for table in (ROSTER_PAGES, PROFILE_FETCHES, RAW_BARS)
        )
    )
    prices = store.read(PRICES)
    indicators = store.read(INDICATORS)
    price_stats = prices.groupBy("ticker").agg(
        F.count("*").alias("price_rows"),
        F.max("trade_date").alias("last_trade_date"),
        F.max_by("adj_close_price", "trade_date").alias("last_adj_close"),
    )
    indicator_stats = indicators.groupBy("ticker").agg(
        F.count("*").alias("rows_written"),
        F.max("trade_date").alias("last_written_date"),
        F.max_by("ma20", "trade_date").alias("ma20"),
    )
    return (
        store.read(COMPANY)
        .join(price_stats, "ticker", "left")
        .join(indicator_stats, "ticker", "left")
        .selectExpr(
            "ticker",
            "is_active",
            "coalesce(rows_written, 0) AS rows_written",
            "coalesce(price_rows, 0) AS price_rows",
            "last_trade_date",
            "last_adj_close",
            "if(last_written_date = last_trade_date, ma20, NULL) AS last_ma20",
        )
    )
