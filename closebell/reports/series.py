"""Per-ticker time series signals and summaries. Bars flagged as invalid OHLC are included."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.decimals import to_ticks
from closebell.operators.incremental import filter_by_tickers, latest_bars
from closebell.operators.indicators import (
    SERIES_COLUMNS,
    ticker_date_window,
    with_indicators,
)
from closebell.operators.smoothing import compute_emas
from closebell.settings import MOVING_AVERAGE_WINDOWS
from closebell.sources.folder import read_table
from closebell.tables import BAR_KEY, COMPANY, INDICATOR_TYPES, PRICES


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active company with its latest bar and indicators, for stock screening."""
    active_df = read_table(spark, data_dir, COMPANY).filter("is_active")
    recent_bars_df = latest_bars(
        filter_by_tickers(read_table(spark, data_dir, PRICES), active_df),
        max(MOVING_AVERAGE_WINDOWS),
    )
    latest_df = with_indicators(recent_bars_df).filter("recency = 1")
    return active_df.join(latest_df, "ticker", "left").select(
        "ticker", "company_name", "sector", *SERIES_COLUMNS[1:], *INDICATOR_TYPES
    )


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where a moving average crosses above (`up`) or below (`down`) the next longer one."""
    window_pairs = list(pairwise(MOVING_AVERAGE_WINDOWS))
    spread_signs_df = with_indicators(read_table(spark, data_dir, PRICES)).withColumns(
        {
            f"side{short}": F.expr(
                f"int(ma{short} > ma{long}) - int(ma{short} < ma{long})"
            )
            for short, long in window_pairs
        }
    )
    sign_changes_df = spread_signs_df.withColumns(
        {
            f"turned{short}": F.lag(f"side{short}").over(ticker_date_window())
            != F.col(f"side{short}")
            for short, _ in window_pairs
        }
    )
    stack_args = ", ".join(
        f"{short}, {long}, side{short}, turned{short}, ma{short}, ma{long}"
        for short, long in window_pairs
    )
    unpivot_expr = f"stack({len(window_pairs)}, {stack_args}) AS (short_rows, long_rows, side, turned, short_ma, long_ma)"
    direction_expr = "if(side > 0, 'up', 'down') AS direction"
    return (
        sign_changes_df.filter(
            " OR ".join(f"turned{short}" for short, _ in window_pairs)
        )
        .selectExpr(*BAR_KEY, unpivot_expr)
        .filter("turned AND side != 0")
        .selectExpr(
            *BAR_KEY, "short_rows", "long_rows", direction_expr, "short_ma", "long_ma"
        )
    )


def volume_spikes(
    spark: SparkSession, data_dir: str, rows: int = 20, factor: int = 3
) -> DataFrame:
    """Return the bars whose volume is at least `factor` times the mean of the previous `rows` bars.

    The mean must be positive. Volumes are summed as decimals, so the comparison is exact and cannot overflow.
    """
    preceding_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    cumulative_df = read_table(spark, data_dir, PRICES).withColumn(
        "total",
        F.coalesce(
            F.sum(F.col("volume").cast("decimal(19,0)")).over(preceding_window),
            F.lit(0),
        ),
    )
    rolling_df = cumulative_df.withColumn(
        "recent", F.col("total") - F.lag("total", rows).over(ticker_date_window())
    )
    spikes_df = rolling_df.filter(
        f"recent > 0 AND volume * {rows}BD >= recent * {factor}"
    )
    avg_volume_expr = f"double(recent) / {rows}"
    return spikes_df.selectExpr(
        *BAR_KEY,
        "volume",
        f"{avg_volume_expr} AS usual_volume",
        f"volume / ({avg_volume_expr}) AS spike_ratio",
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly (starting Monday) and monthly bars in one scan and one shuffle.

    If a period's volume overflows a bigint, the query fails with an error identifying the ticker and period.
    """
    overflow_error_expr = "raise_error(concat_ws(' ', 'the volume of', ticker, 'overflows in the', period_kind, period_start))"
    periods_expr = "stack(2, 'week', trunc(trade_date, 'week'), 'month', trunc(trade_date, 'month'))"
    bars_df = read_table(spark, data_dir, PRICES).selectExpr(
        "*", f"{periods_expr} AS (period_kind, period_start)"
    )
    return bars_df.groupBy("ticker", "period_kind", "period_start").agg(
        F.expr("min_by(open_price, trade_date) AS open_price"),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr("max_by(close_price, trade_date) AS close_price"),
        F.expr("max_by(adj_close_price, trade_date) AS adj_close_price"),
        F.expr(
            f"coalesce(try_cast(sum(CAST(volume AS decimal(19,0))) AS bigint), {overflow_error_expr}) AS volume"
        ),
        F.expr("count(*) AS bar_count"),
        F.expr("count_if(NOT ohlc_valid) AS flagged_bars"),
    )


def return_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, daily volatility and max drawdown per ticker and year from positive adjusted closes."""
    over_clause = "OVER (PARTITION BY ticker, trade_year ORDER BY trade_date)"
    bars_df = (
        read_table(spark, data_dir, PRICES)
        .filter("adj_close_price > 0")
        .select(
            *BAR_KEY,
            F.year("trade_date").alias("trade_year"),
            to_ticks("adj_close_price").alias("close"),
        )
        .selectExpr(
            "*",
            f"close / lag(close) {over_clause} AS ratio",
            f"1 - close / max(close) {over_clause} AS drawdown",
        )
    )
    return bars_df.groupBy("ticker", "trade_year").agg(
        F.expr("count(*) AS bar_count"),
        F.expr(
            "max_by(close, trade_date) / min_by(close, trade_date) - 1 AS total_return"
        ),
        F.expr("stddev_samp(ratio) AS volatility"),
        F.expr("max(drawdown) AS max_drawdown"),
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) for every stored bar, one for each of the four window sizes."""
    return compute_emas(read_table(spark, data_dir, PRICES))
