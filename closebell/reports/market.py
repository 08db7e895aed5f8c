"""Market-wide reports: sector returns, breadth, top movers and beta."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.indicators import (
    get_bar_returns,
    ticker_date_window,
    with_indicators,
    with_returns,
)
from closebell.settings import MIN_RETURNS
from closebell.sources.folder import read_table
from closebell.tables import COMPANY, PRICES


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return and exact traded value per sector and day, including the null sector."""
    bars_df = _with_sector(
        spark, data_dir, with_returns(read_table(spark, data_dir, PRICES))
    )
    return bars_df.groupBy("sector", "trade_date").agg(
        F.expr("count(*) AS bar_count"),
        F.expr("count(bar_return) AS return_count"),
        F.expr("avg(bar_return) AS mean_return"),
        F.expr("sum(close_price * volume) AS traded_value"),
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and tickers above their 120-row moving average per day.

    The advance-decline line is a running sum computed after aggregation, over one row per calendar day.
    """
    prices_df = read_table(spark, data_dir, PRICES).withColumn(
        "previous", F.lag("adj_close_price").over(ticker_date_window())
    )
    daily_df = (
        with_indicators(prices_df, windows=[120])
        .groupBy("trade_date")
        .agg(
            F.expr("count_if(adj_close_price > previous) AS advancers"),
            F.expr("count_if(adj_close_price < previous) AS decliners"),
            F.expr("count_if(adj_close_price = previous) AS unchanged"),
            F.expr("count(ma120) AS with_ma120"),
            F.expr("count_if(adj_close_price > ma120) AS above_ma120"),
        )
    )
    return daily_df.selectExpr(
        "*",
        "sum(advancers - decliners) OVER (ORDER BY trade_date) AS advance_decline_line",
    )


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` gainers and losers per day. Each task shuffles only its local top rows."""
    movers_df = with_indicators(read_table(spark, data_dir, PRICES), windows=()).filter(
        "daily_return != 0"
    )
    rank_expr = "row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, ticker)"
    return (
        movers_df.selectExpr("*", "if(daily_return > 0, 'gainer', 'loser') AS side")
        .selectExpr(
            "trade_date", "side", f"{rank_expr} AS move_rank", "ticker", "daily_return"
        )
        .filter(f"move_rank <= {count}")
    )


def market_beta(
    spark: SparkSession, data_dir: str, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each ticker's beta and correlation against the mean return of all tickers.

    The market return has one row per calendar day and is broadcast, so the returns keep the partitioning
    from the window. Constant series are detected by comparing min and max rather than by testing the variance.
    """
    returns_df = get_bar_returns(read_table(spark, data_dir, PRICES))
    market_df = returns_df.groupBy("trade_date").agg(
        F.avg("bar_return").alias("market")
    )
    moments_df = (
        returns_df.join(F.broadcast(market_df), "trade_date")
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS return_count"),
            F.expr("covar_pop(bar_return, market) AS covariance"),
            F.expr(
                "if(min(market) < max(market), var_pop(market), NULL) AS market_variance"
            ),
            F.expr(
                "if(min(bar_return) < max(bar_return), var_pop(bar_return), NULL) AS own_variance"
            ),
        )
    )
    return moments_df.filter(f"return_count >= {min_returns}").selectExpr(
        "ticker",
        "return_count",
        "try_divide(covariance, market_variance) AS beta",
        "try_divide(covariance, sqrt(market_variance * own_variance)) AS correlation",
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th return percentiles per sector and year, within 0.02% rank error."""
    returns_df = _with_sector(
        spark, data_dir, get_bar_returns(read_table(spark, data_dir, PRICES))
    )
    quantiles_df = returns_df.groupBy(
        "sector", F.year("trade_date").alias("trade_year")
    ).agg(
        F.count("*").alias("return_count"),
        F.percentile_approx("bar_return", [0.01, 0.5, 0.99], 5_000).alias("q"),
    )
    return quantiles_df.selectExpr(
        "sector",
        "trade_year",
        "return_count",
        "q[0] AS p01",
        "q[1] AS p50",
        "q[2] AS p99",
    )


def _with_sector(spark: SparkSession, data_dir: str, bars_df: DataFrame) -> DataFrame:
    return bars_df.join(
        read_table(spark, data_dir, COMPANY).select("ticker", "sector"),
        "ticker",
        "left",
    )
