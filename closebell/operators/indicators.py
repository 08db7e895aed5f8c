"""Per-ticker returns, volume changes and moving averages.

Every input has one row per ticker and date, so the number of trading days bounds each window
partition regardless of duplicates in the feed. Windows are row-based: missing dates are not filled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closebell.functions.decimals import (
    may_lose_precision,
    to_scaled_decimal,
    mean_price,
    relative_change,
    to_ticks,
    to_unrounded_price,
)
from closebell.settings import MOVING_AVERAGE_WINDOWS

SERIES_COLUMNS = ("ticker", "trade_date", "adj_close_price", "volume")

_TICKER_WINDOW_SQL = "PARTITION BY ticker ORDER BY trade_date"

# SQL types for a single price and for a sum of prices, both in ticks.
_INTEGER_TICK_TYPES = ("bigint", "bigint")
_DECIMAL_TICK_TYPES = ("decimal(28,16)", "decimal(35,16)")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def with_indicators(
    series: DataFrame,
    windows: Sequence[int] = MOVING_AVERAGE_WINDOWS,
    price: str = "adj_close_price",
) -> DataFrame:
    """Add `daily_return`, `volume_change_rate` and `ma<N>` for each N in `windows`.

    `price` names a stored decimal or an unrounded double column. All values are computed exactly and
    rounded once. Ratios are null on a ticker's first row and after a zero, and an average is null until
    N rows are available. A ratio that overflows its column type is also null and sets `ratio_overflow`.

    Each average uses the difference of two running sums, so its cost does not grow with N. All
    indicators share one shuffle and one sort.
    """
    if any(size < 1 for size in windows):
        raise ValueError("a moving average needs at least one row")
    is_unrounded = not isinstance(series.schema[price].dataType, DecimalType)
    tick_type, sum_type = _DECIMAL_TICK_TYPES if is_unrounded else _INTEGER_TICK_TYPES
    exact_prices = series.withColumn(
        "_exact", to_unrounded_price(price) if is_unrounded else F.col(price)
    )
    running_totals = exact_prices.withColumn(
        "_ticks", to_ticks("_exact", tick_type)
    ).selectExpr(
        "*",
        f"CAST(sum(_ticks) OVER ({_TICKER_WINDOW_SQL} ROWS UNBOUNDED PRECEDING) AS {sum_type}) AS _total",
        f"lag(_exact) OVER ({_TICKER_WINDOW_SQL}) AS _previous_exact",
        f"lag({price}) OVER ({_TICKER_WINDOW_SQL}) AS _previous_price",
        f"lag(volume) OVER ({_TICKER_WINDOW_SQL}) AS _previous_volume",
    )
    window_sums = running_totals.selectExpr(
        "*",
        *(
            f"CAST(_total - lag(_total - _ticks, {size - 1}) OVER ({_TICKER_WINDOW_SQL}) AS {sum_type}) AS _sum{size}"
            for size in windows
        ),
    )
    if is_unrounded:
        needs_scaling = may_lose_precision(price) | may_lose_precision(
            "_previous_price"
        )
        for name, raw_col in {
            "_exact": price,
            "_previous_exact": "_previous_price",
        }.items():
            window_sums = window_sums.withColumn(
                name,
                F.when(
                    needs_scaling, to_scaled_decimal(raw_col, "_previous_price")
                ).otherwise(F.col(name)),
            )
    indicators = {
        "daily_return": relative_change(
            "_exact", "_previous_exact", DecimalType(10, 6)
        ),
        "volume_change_rate": relative_change(
            "volume", "_previous_volume", DecimalType(12, 4)
        ),
        **{f"ma{size}": mean_price(f"_sum{size}", size) for size in windows},
    }
    overflow = "_previous_price != 0 AND daily_return IS NULL OR _previous_volume != 0 AND volume_change_rate IS NULL"
    return window_sums.withColumns(indicators).selectExpr(
        *series.columns, *indicators, f"({overflow}) IS TRUE AS ratio_overflow"
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add `bar_return`, the unrounded relative change in adjusted close; null on a first row and after a zero.

    Dividing integer ticks maps equal ratios to the same double, so steady growth gives exactly constant returns.
    """
    return (
        prices.withColumn("_ticks", to_ticks("adj_close_price"))
        .withColumn(
            "bar_return",
            F.expr(f"try_divide(_ticks, lag(_ticks) OVER ({_TICKER_WINDOW_SQL})) - 1"),
        )
        .drop("_ticks")
    )


def get_bar_returns(prices: DataFrame) -> DataFrame:
    """Return the ticker, date and `bar_return` of each stored bar with a non-null return."""
    return (
        with_returns(prices)
        .filter("bar_return IS NOT NULL")
        .select("ticker", "trade_date", "bar_return")
    )
