"""Detect landed bars that pass validation but are anomalous relative to their ticker's history."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.cleaning import get_latest_storable_bars
from closebell.operators.incremental import merge_with_history
from closebell.operators.indicators import ticker_date_window
from closebell.session import materialize
from closebell.sources.folder import read_table
from closebell.tables import BAR_KEY, BAR_VALUE_FIELDS, PRICE_FIELDS, PRICES, RAW_BARS

logger = logging.getLogger(__name__)

# Log differences, which are near 0 on a typical day regardless of price level.
_FEATURES = {
    "close_move": "close_price - last_close_price",
    "overnight_gap": "open_price - last_close_price",
    "day_range": "high_price - low_price",
    "adjustment_change": "adj_close_price - close_price - (last_adj_close_price - last_close_price)",
    "volume_change": "volume - last_volume",
}

# Shrink each ticker's feature scales toward the market's, using a prior worth this many bars.
_PRIOR_BARS = 20
_MIN_SCALE = 0.002

# Stored bars also contain errors, so clip scaled features to this magnitude during training.
_TRAINING_CLIP = 5


def score_bars(
    raw_bars: DataFrame, prices: DataFrame, contamination: float = 0.005
) -> DataFrame:
    """Compute an `anomaly_score` for the latest storable delivery of each bar, skipping flagged bars.

    Features describe a bar relative to the previous one, scaled by their typical magnitude for the ticker.
    The score is the Mahalanobis distance from the distribution of stored bars. `is_suspect` marks scores above
    the `1 - contamination` quantile of stored bars; `main_cause` names the most extreme feature.
    """
    history = materialize(
        _build_features(prices)
        .filter("ohlc_valid AND has_previous")
        .select(*BAR_KEY, *_FEATURES)
    )
    market_scales = history.selectExpr(
        *(f"coalesce(avg(abs({name})), 1) AS {name}" for name in _FEATURES)
    ).first()
    ticker_scales = history.groupBy("ticker").agg(
        *(
            F.expr(
                f"(sum(abs({name})) + {_PRIOR_BARS * market_scales[name]}D) / (count(*) + {_PRIOR_BARS}) AS own_{name}"
            )
            for name in _FEATURES
        )
    )
    scaled_features = {
        name: F.expr(
            f"coalesce({name}, 0) / greatest(coalesce(own_{name}, {market_scales[name]}D), {_MIN_SCALE}D)"
        )
        for name in _FEATURES
    }
    train_df = history.join(ticker_scales, "ticker").withColumns(scaled_features)
    distance = _fit_mahalanobis_distance(train_df)
    threshold = train_df.agg(
        F.percentile_approx(distance, 1 - contamination, round(10 / contamination))
    ).first()[0]
    logger.info("bar anomalies: scores above %s are suspect", threshold)

    new_bars = _build_features(
        merge_with_history(prices, get_latest_storable_bars(raw_bars))
    ).filter("is_new AND ohlc_valid")
    scored = (
        new_bars.join(ticker_scales, "ticker", "left")
        .withColumns(scaled_features)
        .withColumn("anomaly_score", distance)
    )
    magnitudes_sql = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in _FEATURES
    )
    is_suspect = F.coalesce(
        F.col("anomaly_score") > F.lit(threshold), F.lit(False)
    ).alias("is_suspect")
    main_cause = F.expr(f"greatest({magnitudes_sql}).name AS main_cause")
    return scored.select(
        "ingest_seq", *BAR_KEY, "anomaly_score", is_suspect, main_cause
    )


def _build_features(bars: DataFrame) -> DataFrame:
    log_cols = {
        name: F.expr(f"ln(double({name}) + 0.0001)") for name in PRICE_FIELDS
    } | {"volume": F.log1p("volume")}
    lag_cols = {
        f"last_{name}": F.lag(name).over(ticker_date_window())
        for name in BAR_VALUE_FIELDS
    }
    feature_cols = {name: F.expr(formula) for name, formula in _FEATURES.items()}
    features_df = (
        bars.withColumns(log_cols).withColumns(lag_cols).withColumns(feature_cols)
    )
    return features_df.withColumn("has_previous", F.expr("last_volume IS NOT NULL"))


def _fit_mahalanobis_distance(train_df: DataFrame) -> Column:
    """Return an expression for the Mahalanobis distance from the mean of `train_df`, with regularized covariance."""
    clipped = train_df.selectExpr(
        *(
            f"greatest(-{_TRAINING_CLIP}, least({_TRAINING_CLIP}, {name})) AS {name}"
            for name in _FEATURES
        )
    )
    means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in _FEATURES)
    products_sql = ", ".join(
        f"coalesce(avg({x} * {y}), 0)" for x in _FEATURES for y in _FEATURES
    )
    mean, second_moments = map(
        np.array,
        clipped.selectExpr(f"array({means_sql})", f"array({products_sql})").first(),
    )
    covariance = (
        second_moments.reshape(len(mean), -1)
        - np.outer(mean, mean)
        + 0.1 * np.eye(len(mean))
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    components = (
        " + ".join(
            f"{weight}D * ({name} - {centre}D)"
            for weight, name, centre in zip(weights, _FEATURES, mean)
        )
        for weights in whitening
    )
    return F.expr(
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )


def bar_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores, relative to stored prices, for landed bars that pass validation."""
    return score_bars(
        read_table(spark, data_dir, RAW_BARS), read_table(spark, data_dir, PRICES)
    )
