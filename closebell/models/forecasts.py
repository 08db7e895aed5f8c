"""One-bar-ahead volume and direction forecasts, evaluated on a chronological holdout set."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.operators.indicators import (
    ticker_date_window,
    with_indicators,
    with_returns,
)
from closebell.session import materialize
from closebell.settings import HOLDOUT_START_DATE
from closebell.sources.folder import read_table
from closebell.tables import BAR_KEY, PRICES

logger = logging.getLogger(__name__)

# Direction features as (SQL expression, clipping limit). Without clipping, bad prices
# would make a linear model overconfident.
_DIRECTION_FEATURES = {
    "last_return": ("daily_return", 0.1),
    "last_move": ("abs(daily_return)", 0.1),
    "volume_change": ("volume_change_rate", 2.0),
    "over_ma5": ("try_divide(double(adj_close_price), ma5) - 1", 0.2),
    "ma5_over_ma20": ("try_divide(double(ma5), ma20) - 1", 0.2),
    "ma20_over_ma60": ("try_divide(double(ma20), ma60) - 1", 0.3),
    "ma60_over_ma120": ("try_divide(double(ma60), ma120) - 1", 0.3),
}


class Forecast(NamedTuple):
    """Holdout predictions, their loss, and the loss of a naive baseline."""

    predictions: DataFrame
    loss: float | None
    baseline_loss: float | None


def forecast_volume(
    prices: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> Forecast:
    """Predict ln(1 + volume) by ridge regression for each bar with at least 20 prior bars.

    The target is the deviation from the ticker's rolling mean over recent days with nonzero
    volume, so one model works for tickers of any size. Losses are root mean squared errors,
    and the baseline predicts the previous bar's value.
    """

    def over_trailing_window(num_rows: int, aggregate: Column) -> Column:
        return aggregate.over(ticker_date_window().rowsBetween(-num_rows, -1))

    bars = with_returns(prices).selectExpr(
        "*", "ln(1D + volume) AS actual", "nullif(ln(1D + volume), 0) AS traded"
    )
    history = bars.select(
        *BAR_KEY,
        "actual",
        F.row_number().over(ticker_date_window()).alias("position"),
        F.lag("actual").over(ticker_date_window()).alias("naive"),
        F.lag("bar_return").over(ticker_date_window()).alias("last_return"),
        over_trailing_window(5, F.avg("traded")).alias("week"),
        F.coalesce(over_trailing_window(20, F.avg("traded")), F.lit(0.0)).alias(
            "usual"
        ),
        F.avg("traded")
        .over(ticker_date_window().rowsBetween(Window.unboundedPreceding, -1))
        .alias("ever"),
    )
    features = {
        "last_excess": F.expr("if(naive > 0, naive - usual, 0)"),
        "last_idle": F.expr("if(naive > 0, 0, usual)"),
        "week_excess": F.expr("coalesce(week, 0) - usual"),
        "ever_excess": F.expr("coalesce(ever, 0) - usual"),
        "last_move": F.expr("least(abs(coalesce(last_return, 0)), 0.1)"),
    }
    labelled = history.filter("position > 20").withColumns(
        {**features, "label": F.expr("actual - usual")}
    )
    examples = materialize(
        labelled.select(*BAR_KEY, "actual", "naive", "usual", "label", *features)
    )
    train_df = examples.filter(F.col("trade_date") < holdout_start)
    deviation = _fit_linear(
        LinearRegression(solver="normal", regParam=1e-3), train_df, list(features)
    )

    holdout_df = examples.filter(F.col("trade_date") >= holdout_start)
    predictions = holdout_df.select(
        *BAR_KEY, "actual", "naive", (F.col("usual") + deviation).alias("predicted")
    )
    losses = predictions.selectExpr(
        *(f"sqrt(avg(pow({name} - actual, 2)))" for name in ("predicted", "naive"))
    ).first()
    logger.info(
        "volume forecast: held-out RMSE %s, against %s for repeating the last bar",
        *losses,
    )
    return Forecast(predictions, *losses)


def forecast_direction(
    prices: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> Forecast:
    """Predict the probability that the next bar closes higher from each bar's indicators.

    Requires at least 19 prior bars. The logistic regression is trained only on outcomes known before
    the holdout period, and is heavily regularized because daily direction is mostly noise. Losses
    are log losses, and the baseline always predicts the positive rate of the training set.
    """
    bars = with_indicators(prices).withColumns(
        {
            "next_date": F.lead("trade_date").over(ticker_date_window()),
            "went_up": F.lead("adj_close_price").over(ticker_date_window())
            > F.col("adj_close_price"),
        }
    )
    features = (
        f"greatest(-{limit}D, least({limit}D, coalesce(double({signal}), 0))) AS {name}"
        for name, (signal, limit) in _DIRECTION_FEATURES.items()
    )
    eligible = bars.filter("ma20 IS NOT NULL AND next_date IS NOT NULL")
    examples = materialize(
        eligible.selectExpr(
            *BAR_KEY, "next_date", "went_up", "double(went_up) AS label", *features
        )
    )
    train_df = examples.filter(F.col("next_date") < holdout_start)
    log_odds = _fit_linear(
        LogisticRegression(regParam=0.2, tol=1e-4), train_df, list(_DIRECTION_FEATURES)
    )

    probability = 1 / (
        1 + F.exp(-F.greatest(F.lit(-10.0), F.least(F.lit(10.0), log_odds)))
    )
    holdout_df = examples.filter(F.col("trade_date") >= holdout_start)
    predictions = holdout_df.select(
        *BAR_KEY, "went_up", probability.alias("up_probability")
    )
    eval_df = predictions.withColumn("share", train_df.agg(F.avg("label")).scalar())
    losses = eval_df.selectExpr(
        *(f"-avg(ln(if(went_up, {p}, 1 - {p})))" for p in ("up_probability", "share"))
    ).first()
    logger.info(
        "direction forecast: held-out log loss %s, against %s for the training share",
        *losses,
    )
    return Forecast(predictions, *losses)


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: list[str],
) -> Column:
    """Fit the estimator and return its linear predictor as a column, or 0 if labels are missing or constant."""
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return F.lit(0.0)
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def volume_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout volume forecasts with the actual values and naive forecasts."""
    return forecast_volume(read_table(spark, data_dir, PRICES)).predictions


def direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout probabilities that the next bar closes higher, with the actual outcomes."""
    return forecast_direction(read_table(spark, data_dir, PRICES)).predictions
