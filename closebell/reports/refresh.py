"""Dry-run reports of what the next price run would fetch, read and change. No tables are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import incremental
from closebell.operators.cleaning import get_latest_storable_bars
from closebell.operators.indicators import SERIES_COLUMNS
from closebell.session import materialize
from closebell.settings import RefreshPolicy
from closebell.sources.folder import read_table
from closebell.tables import (
    BAR_KEY,
    BAR_VALUE_FIELDS,
    COMPANY,
    INDICATOR_TYPES,
    PRICES,
    RAW_BARS,
)


def fetch_plan(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Return each active company's stored row count, load mode (backfill or refresh) and start date."""
    row_counts_df = read_table(spark, data_dir, PRICES).groupBy("ticker").count()
    return (
        _build_refresh_plan(spark, data_dir, policy)
        .join(row_counts_df, "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(count, 0) AS stored_rows",
            "refresh_start_date",
            "load_mode",
            "start_date",
        )
    )


def history_tail(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Return the stored bars used for indicator warm-up, numbered oldest first by `series_pos`."""
    active_tickers_df = incremental.active_tickers(read_table(spark, data_dir, COMPANY))
    stored_df = incremental.filter_by_tickers(
        read_table(spark, data_dir, PRICES).select(*SERIES_COLUMNS), active_tickers_df
    )
    return (
        incremental.latest_bars(stored_df, policy.history_rows)
        .selectExpr("*", "max(recency) OVER (PARTITION BY ticker) AS bars")
        .filter(f"bars >= {policy.refresh_rows}")
        .selectExpr(
            *BAR_KEY, "bars - recency + 1 AS series_pos", "adj_close_price", "volume"
        )
    )


def refresh_change_set(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Classify each storable bar on or after its ticker's start date as `insert`, `update` or `unchanged`."""
    source_df = get_latest_storable_bars(read_table(spark, data_dir, RAW_BARS))
    incoming_df = source_df.join(
        _build_refresh_plan(spark, data_dir, policy), "ticker"
    ).filter("trade_date >= start_date")
    stored_df = read_table(spark, data_dir, PRICES).select(
        *BAR_KEY, F.struct(*BAR_VALUE_FIELDS).alias("stored")
    )
    change_kind_expr = f"""CASE WHEN stored IS NULL THEN 'insert'
                      WHEN stored = struct({", ".join(BAR_VALUE_FIELDS)}) THEN 'unchanged' ELSE 'update' END"""
    return incoming_df.join(stored_df, list(BAR_KEY), "left").selectExpr(
        *BAR_KEY,
        f"{change_kind_expr} AS change_kind",
        "stored.adj_close_price AS old_adj_close",
        "adj_close_price AS new_adj_close",
        "stored.volume AS old_volume",
        "volume AS new_volume",
    )


def daily_bar_ingest(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Return the unrounded bars the run would ingest for each active ticker, from its start date onward."""
    plan_df = materialize(_build_refresh_plan(spark, data_dir, policy))
    extracted_df = incremental.extract_bars(
        read_table(spark, data_dir, RAW_BARS), plan_df
    )
    return incremental.filter_loadable_bars(extracted_df).select(
        *BAR_KEY, "ingest_seq", *BAR_VALUE_FIELDS
    )


def batch_counts(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Count the tickers the run would plan, extract and load, and the bars it would load, per `load_mode`."""
    plan_df = materialize(_build_refresh_plan(spark, data_dir, policy))
    outcomes_df = incremental.ticker_outcomes(
        plan_df,
        incremental.extract_bars(read_table(spark, data_dir, RAW_BARS), plan_df),
    )
    return outcomes_df.groupBy("load_mode").agg(
        F.expr("count(*) AS planned_tickers"),
        F.expr("count_if(delivered > 0) AS extracted_tickers"),
        F.expr("count_if(loadable > 0) AS loaded_tickers"),
        F.expr("sum(loadable) AS loaded_bars"),
    )


def incremental_indicators(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Return the indicator rows the run would compute, with `ratio_overflow` flagging those it would fail on."""
    plan_df = materialize(_build_refresh_plan(spark, data_dir, policy))
    bars_df = incremental.filter_loadable_bars(
        incremental.extract_bars(read_table(spark, data_dir, RAW_BARS), plan_df)
    )
    history_df = incremental.warm_up_history(
        read_table(spark, data_dir, PRICES), plan_df, policy
    )
    indicators_df = incremental.compute_batch_indicators(bars_df, history_df)
    return indicators_df.select(*BAR_KEY, *INDICATOR_TYPES, "ratio_overflow")


def _build_refresh_plan(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy
) -> DataFrame:
    return incremental.plan_refresh(
        read_table(spark, data_dir, COMPANY),
        read_table(spark, data_dir, PRICES),
        policy,
    )
