"""Data quality, revision and volume reports for the raw bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import utc_day
from closebell.operators.cleaning import (
    filter_dated_bars,
    quality_measures,
    standardize,
)
from closebell.operators.ordering import (
    hot_group_condition,
    with_group_row_number,
    with_lag,
)
from closebell.session import materialize
from closebell.sources.folder import read_table
from closebell.tables import BAR_KEY, BAR_VALUE_FIELDS, RAW_BARS

# Distinct-count sketches retain 2^14 hashes. Counts are exact below that and within about 1% above it.
_SKETCH_BITS = 14


def feed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, dropped, flagged and invalid-date rows and trading days per raw ticker, including null."""
    daily_df = (
        standardize(read_table(spark, data_dir, RAW_BARS))
        .groupBy(*BAR_KEY)
        .agg(*quality_measures())
    )
    return daily_df.groupBy("ticker").agg(
        *(
            F.sum(column).alias(column)
            for column in ("raw_rows", "dropped_rows", "flagged_rows")
        ),
        F.expr(
            "sum(if(trade_date IS NULL, raw_rows - dropped_rows, 0)) AS bad_date_rows"
        ),
        F.expr(
            "count(trade_date) FILTER (WHERE raw_rows > dropped_rows) AS trade_days"
        ),
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record that differs from the previous one for the same bar, and how many days late it arrived.

    The distribution of `days_late` shows whether the refresh lookback is long enough. A bar can be
    polled any number of times, so the records of such hot keys are compared and numbered in blocks.
    """
    bars_df = filter_dated_bars(read_table(spark, data_dir, RAW_BARS)).select(
        "ingest_seq",
        *BAR_KEY,
        F.struct(*BAR_VALUE_FIELDS).alias("new"),
        F.datediff(utc_day("landed_at"), "trade_date").alias("days_late"),
    )
    is_hot_key = hot_group_condition(bars_df, BAR_KEY)
    changed_df = with_lag(
        bars_df, BAR_KEY, "ingest_seq", "new", "old", is_hot_key
    ).filter("old != new")
    comparison_cols = {
        "old_adj_close": F.col("old.adj_close_price"),
        "new_adj_close": F.col("new.adj_close_price"),
        "old_volume": F.col("old.volume"),
        "new_volume": F.col("new.volume"),
    }
    revisions_df = materialize(
        changed_df.withColumns(comparison_cols).drop("old", "new")
    )
    return with_group_row_number(
        revisions_df, BAR_KEY, "ingest_seq", "number", is_hot_key
    ).selectExpr(
        "ingest_seq",
        *BAR_KEY,
        "int(number) AS revision_no",
        *comparison_cols,
        "days_late",
    )


def approx_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct tickers, distinct bars and cumulative distinct bars per landing day.

    Only sketches are shuffled, and the running total merges one sketch per day. Theta sketches depend
    only on the set of values, so duplicate rows do not affect the estimates.
    """
    hashed_df = read_table(spark, data_dir, RAW_BARS).select(
        utc_day("landed_at").alias("landing_day"),
        F.expr("if(ticker IS NULL, NULL, xxhash64(ticker)) AS ticker_hash"),
        F.expr(
            "if(ticker IS NULL OR bar_date IS NULL, NULL, xxhash64(ticker, left(bar_date, 10))) AS bar_hash"
        ),
    )
    daily_df = hashed_df.groupBy("landing_day").agg(
        F.count("*").alias("raw_rows"),
        F.theta_sketch_agg("ticker_hash", _SKETCH_BITS).alias("tickers"),
        F.theta_sketch_agg("bar_hash", _SKETCH_BITS).alias("bars"),
    )
    return daily_df.selectExpr(
        "landing_day",
        "raw_rows",
        "theta_sketch_estimate(tickers) AS ticker_count",
        "theta_sketch_estimate(bars) AS bar_count",
        f"theta_sketch_estimate(theta_union_agg(bars, {_SKETCH_BITS}) OVER (ORDER BY landing_day)) AS bars_so_far",
    )


def approx_heavy_tickers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: every ticker with at least `share` of a landing day's rows, and none below half that.

    The error of a frequent-items sketch with m counters is at most 3.5 / m of the rows. The sketch is sized
    to keep the error below a quarter of `share`, and the cutoff is three quarters of `share`.
    """
    top_k = round(2 / share)
    num_counters = round(20 / share)
    daily_df = (
        read_table(spark, data_dir, RAW_BARS)
        .filter("ticker IS NOT NULL")
        .groupBy(utc_day("landed_at").alias("landing_day"))
        .agg(
            F.count("*").alias("day_rows"),
            F.expr(f"approx_top_k(ticker, {top_k}, {num_counters}) AS top"),
        )
    )
    return (
        daily_df.selectExpr(
            "landing_day", "day_rows", "inline(top) AS (ticker, row_estimate)"
        )
        .filter(F.col("row_estimate") >= F.col("day_rows") * 0.75 * share)
        .select("landing_day", "ticker", "day_rows", "row_estimate")
    )
