"""Simulate a company run that starts and finishes while a price run is in progress on the same store."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.errors import DataRejected
from closebell.plans import price_run, runs
from closebell.plans.company_run import sync_companies
from closebell.plans.trials import create_trial_store
from closebell.settings import RefreshPolicy
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    COMPANY,
    ERROR_LOG,
    JOB_HISTORY,
    PRICES,
    PROFILE_FETCHES,
    RAW_BARS,
    ROSTER_PAGES,
    RUN_COUNT_FIELDS,
)


def overlapping_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the overlapping jobs in a trial store and return the job history with ticker error counts.

    The two new runs also report the active company and price row counts as of their commits.
    They share only the store directory. The price run loads the tickers it planned before the
    company run started, including any that have since been deactivated.
    """
    store = create_trial_store(spark, data_dir, store_dir)
    with suppress(DataRejected), runs.audited_run(
        store, runs.STOCK_JOB, runs.PLAN_REFRESH
    ) as run:
        plan = price_run.make_plan(store, RefreshPolicy())
        company_store = create_trial_store(spark, data_dir, store.folder.root)
        with suppress(DataRejected):
            sync_companies(
                company_store,
                *(
                    read_table(spark, data_dir, table)
                    for table in (ROSTER_PAGES, PROFILE_FETCHES)
                ),
            )
        price_run.load(
            run,
            plan,
            price_run.extract(run, plan, read_table(spark, data_dir, RAW_BARS)),
        )

    snapshot_counts = _get_snapshot_counts(
        company_store, runs.get_latest_job_id(company_store)
    ).unionByName(_get_snapshot_counts(store, run.summary.job_id))
    error_counts = (
        store.read(ERROR_LOG).groupBy("job_id").agg(F.count("ticker").alias("logged"))
    )
    return (
        store.read(JOB_HISTORY)
        .join(error_counts, "job_id", "left")
        .join(snapshot_counts, "job_id", "left")
        .selectExpr(
            "job_id",
            "job_name",
            "job_status",
            *RUN_COUNT_FIELDS,
            "if(job_status = 'failed', NULL, coalesce(logged, 0)) AS ticker_errors",
            "active_companies",
            "price_rows",
        )
    )


def _get_snapshot_counts(store: Store, job_id: int) -> DataFrame:
    """Return one row with the active company and price row counts as of the last commit made by `store`."""
    companies = store.read(COMPANY).filter("is_active").selectExpr("true AS is_company")
    return companies.union(store.read(PRICES).selectExpr("false")).selectExpr(
        f"{job_id}L AS job_id",
        "count_if(is_company) AS active_companies",
        "count_if(NOT is_company) AS price_rows",
    )
