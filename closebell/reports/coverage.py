"""Gap and freshness reports for the stored price series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.incremental import active_tickers
from closebell.operators.indicators import ticker_date_window
from closebell.sources.folder import read_table
from closebell.tables import COMPANY, ERROR_LOG, PRICES


def build_market_calendar(prices_df: DataFrame) -> DataFrame:
    """Return each date on which any ticker has a bar, with the number of such dates after it.

    The result is broadcast because it has at most one row per calendar day, regardless of the number of tickers.
    """
    dates_df = prices_df.select("trade_date").distinct()
    return F.broadcast(
        dates_df.selectExpr(
            "trade_date",
            "row_number() OVER (ORDER BY trade_date DESC) - 1 AS days_behind",
        )
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days between a ticker's consecutive bars. Indicators silently span these gaps."""
    prices_df = read_table(spark, data_dir, PRICES)
    intervals_df = prices_df.join(
        build_market_calendar(prices_df), "trade_date"
    ).select(
        "ticker",
        F.lag("trade_date").over(ticker_date_window()).alias("before_date"),
        F.col("trade_date").alias("after_date"),
        (
            F.lag("days_behind").over(ticker_date_window()) - F.col("days_behind") - 1
        ).alias("missing_days"),
    )
    return intervals_df.filter("missing_days > 0")


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many trading days each active company's prices are behind, and its latest logged error."""
    prices_df = read_table(spark, data_dir, PRICES)
    last_dates_df = prices_df.groupBy("ticker").agg(
        F.max("trade_date").alias("trade_date")
    )
    latest_error = F.max(F.struct("occurred_at", "error_id", "error_type")).alias(
        "error"
    )
    errors_df = (
        read_table(spark, data_dir, ERROR_LOG).groupBy("ticker").agg(latest_error)
    )
    return (
        active_tickers(read_table(spark, data_dir, COMPANY))
        .join(
            last_dates_df.join(build_market_calendar(prices_df), "trade_date"),
            "ticker",
            "left",
        )
        .join(errors_df, "ticker", "left")
        .selectExpr(
            "ticker",
            "trade_date AS last_trade_date",
            "days_behind",
            "error.error_type AS last_error_type",
            "error.occurred_at AS last_error_at",
        )
    )
